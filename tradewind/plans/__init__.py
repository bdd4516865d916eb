"""Whole jobs: read a folder of raw tables, run operators, write or return results."""
