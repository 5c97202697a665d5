"""Readers and writers for input tables, landed files, CSV datasets and persisted state."""
