"""Skew-resistant DataFrame operators that return the same rows as the equivalent plain query."""
