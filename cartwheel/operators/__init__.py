"""Reusable DataFrame operators: distributed ranking, keys, merges, rule counts, publication."""
