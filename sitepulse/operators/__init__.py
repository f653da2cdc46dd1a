"""Reusable DataFrame operators: range lookup, per-key picks, merges, runs."""
