"""Readers and writers: landed tables, payloads and the stored history."""
