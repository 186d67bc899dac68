"""Exact order analytics and table loads on Spark for data with heavily skewed keys."""

__version__ = "0.1.0"
