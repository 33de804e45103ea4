"""Reusable DataFrame transformations that process all symbols in a single query plan."""
