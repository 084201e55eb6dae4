"""Loaders: typed staging of parsed records, raw JSON lines and files, and table reads."""
