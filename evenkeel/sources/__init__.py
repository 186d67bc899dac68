"""Readers, writers and the shared scratch directory."""
