"""Readers for landed match files, the given tables and the raw document table."""
