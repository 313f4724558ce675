"""Readers for tables, broker messages, documents and load cursors."""
