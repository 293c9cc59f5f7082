"""Readers and writers: feed tables, append-only part tables and CSV files."""
