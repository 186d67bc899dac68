"""Ingest the product, customer and return CSV feeds into incrementally updated tables."""
