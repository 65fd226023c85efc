"""Readers for tables, raw text files and zip archives, and sinks for writing results."""
