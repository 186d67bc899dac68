"""Aggregations, joins and window functions over the skewed orders table."""
