"""Readers and writers for the sales tables and the feature store."""
