"""Readers and writers: tables, CSV files, checkouts and saved JSON state."""
