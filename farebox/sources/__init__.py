"""Readers and writers for trip files, the processed table, and CSV and JSON records."""
