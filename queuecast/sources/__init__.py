"""Readers for input sources: tables, text files and JSON Lines."""
