"""Reusable DataFrame transformations that are robust to heavily skewed keys."""
