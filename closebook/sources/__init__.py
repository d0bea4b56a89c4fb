"""Readers and writers for declared tables, JSON bundles and persisted results."""
