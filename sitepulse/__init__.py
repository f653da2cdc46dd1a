"""sitepulse: a Spark warehouse for website-builder activity logs.

The package cleans three pipe-delimited logs (logins, editor actions and
page timeouts), locates logins by IP range, keeps a registry of sites and
when they were first seen, and builds daily and monthly channel reports.
Every step is a DataFrame transformation in which ``day`` is an ordinary
grouping column, so one code path serves a single day or a whole backfill.
"""

__all__ = ["constants"]
