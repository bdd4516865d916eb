"""Scans and sinks: table folders, CSV, JDBC, text files, JSON feeds."""
