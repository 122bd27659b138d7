"""Connectors: files, the warehouse, the track topic, the search service and databases."""
