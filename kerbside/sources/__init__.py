"""Readers and writers for input tables, incoming JSON, result directories and shared storage."""
