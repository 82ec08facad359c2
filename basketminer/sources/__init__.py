"""Readers for the review tables, raw pair lines and comma-separated pair files."""
