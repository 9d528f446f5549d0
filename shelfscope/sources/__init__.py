"""Readers and writers for the warehouse, landed provider responses and CSV files."""
