"""Readers and writers: input tables, raw JSON files, layer folders, catalog."""
