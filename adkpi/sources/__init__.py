"""Readers for the landing tables and for CSV export files."""
