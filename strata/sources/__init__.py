"""Readers: lake tables, bronze CSV uploads, object files and web fetches."""
