"""Readers for the input directory and landing tables, and parsers that turn lines into records."""
