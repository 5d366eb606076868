"""Readers and writers for CSV files, named tables, mergeable tables and scratch storage."""
