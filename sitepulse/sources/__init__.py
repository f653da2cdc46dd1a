"""Readers of the raw inputs: log lines, IP ranges, channels and snapshots."""
