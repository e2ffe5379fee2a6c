"""Schemas, readers and writers for tables, CSV directories and scratch data."""
