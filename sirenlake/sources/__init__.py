"""Readers and writers for external data: input tables, message topics and CSV files."""
