"""Readers and writers: declared-schema table scans, CSV results, stored tables."""
