"""Readers and writers: landed link rows, edge-list text, rank files and generated graphs."""
