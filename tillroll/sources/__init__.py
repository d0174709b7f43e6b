"""Readers and writers: the shop's tables, raw CSV export files, stage tables and CSV hand-offs."""
