"""Readers and writers: typed table scans, event and error-log files, history tables."""
