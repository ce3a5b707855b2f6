"""Reusable DataFrame operators: dictionary matching, keyed merges, snapshot tables."""
