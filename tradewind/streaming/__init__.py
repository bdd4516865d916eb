"""Structured Streaming jobs: incremental ingest, log copy, live marts and signals.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted (or re-run with ``availableNow``) without losing or repeating rows.
"""
