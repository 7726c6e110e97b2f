"""Readers and parsers for the raw feeds."""
