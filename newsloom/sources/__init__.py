"""Readers and writers for the input tables, snapshots, logs and search index files."""
