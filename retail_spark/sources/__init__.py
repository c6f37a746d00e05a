"""Schemas, readers and writers of the store's tables."""
