"""Readers: recorded tables, landed files, CSV exports and HTTP sources."""
