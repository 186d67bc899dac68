"""Detect and mitigate data skew in the orders."""
