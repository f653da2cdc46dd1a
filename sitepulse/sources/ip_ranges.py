"""The IP range file: ``start_ip|start|end|end_ip|city|province|isp`` lines.

Fields are split at every '|', keeping empty ones, so a range whose city and
later fields are empty still has its (empty) city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.fields import as_integer, is_integer
from sitepulse.operators.range_lookup import MalformedRangeError, validate_ranges

# A range line lacks a field or has a non-integer bound.
BadRangeLineError = MalformedRangeError


def parse_range_lines(lines: DataFrame) -> DataFrame:
    """``(start_value, end_value, city, bad)`` for every range line."""
    fields = F.split(F.col("line"), r"\|", -1)
    start, end = F.get(fields, 1), F.get(fields, 2)
    return lines.select(
        as_integer(start).alias("start_value"),
        as_integer(end).alias("end_value"),
        F.get(fields, 4).alias("city"),
        (~((F.size(fields) >= 5) & is_integer(start) & is_integer(end))).alias("bad"),
    )


def load_ip_ranges(lines: DataFrame) -> DataFrame:
    """``(start_value, end_value, city, bad)``, lazily.

    Malformed lines are flagged, not dropped: the lookup that uses the
    ranges checks them together with overlaps in one job and fails on either.
    """
    return parse_range_lines(lines)


def parse_ip_ranges(lines: DataFrame) -> DataFrame:
    """Inclusive numeric ranges with their city, in any input order.

    The job fails on a line with fewer than five fields, a non-integer bound,
    or two ranges that share a value.
    """
    ranges = load_ip_ranges(lines)
    validate_ranges(ranges, malformed_flag="bad")
    return ranges.select("start_value", "end_value", "city")
