"""Readers and writers for raw source data, CSV, catalog tables, SQL databases and scratch storage."""
