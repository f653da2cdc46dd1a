"""Bound on what is broadcast to every executor."""

# Largest number of rows a side may have to be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
