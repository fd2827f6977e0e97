"""Readers and writers: landed tables, response bodies, raw feeds, staging CSV, warehouse."""
