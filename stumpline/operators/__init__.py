"""Reusable DataFrame operators: nested flattening, surrogate keys, leaders and counts."""
