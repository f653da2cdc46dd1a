"""Inclusive range lookup as an equi-join.

A bare ``value BETWEEN start AND end`` join plans as a nested loop. Instead
every range is exploded into the fixed-width buckets (``value >> bits``) it
touches, and rows join on the bucket plus the bounds check. The exploded
table is broadcast only when its measured size is within a bound; otherwise
both sides shuffle on the bucket, where adaptive execution splits a hot
bucket (many users behind one office address) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.operators.joins import DEFAULT_BROADCAST_ROWS

BUCKET_BITS = 16


class OverlappingRangesError(ValueError):
    """Two ranges share a value, so a lookup would duplicate rows."""


class MalformedRangeError(ValueError):
    """A range row is flagged as malformed (a missing or non-integer bound)."""


def explode_ranges(ranges: DataFrame, start: str = "start_value", end: str = "end_value", bits: int = BUCKET_BITS) -> DataFrame:
    """One row per range and bucket it touches, with a ``bucket`` column."""
    return ranges.withColumn(
        "bucket",
        F.explode(F.sequence(F.shiftright(F.col(start), bits), F.shiftright(F.col(end), bits))),
    )


def check_ranges(exploded: DataFrame, start: str = "start_value", end: str = "end_value", malformed: DataFrame | None = None) -> int:
    """Raise when a range is malformed or two ranges overlap; return the exploded row count.

    Two ranges that share a value share that value's bucket, so it suffices to
    look within buckets: sorted by start, a range overlaps an earlier one when
    its start is at most the largest earlier end. ``malformed`` holds rows
    flagged as malformed. One job computes the checks and the size used for
    the broadcast decision.
    """
    earlier = Window.partitionBy("bucket").orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    rows = exploded.withColumn("_max_end", F.max(end).over(earlier)).select(
        F.lit(1).alias("_row"), (F.col("_max_end") >= F.col(start)).cast("int").alias("_overlap"), F.lit(0).alias("_bad")
    )
    if malformed is not None:
        rows = rows.unionByName(malformed.select(F.lit(0).alias("_row"), F.lit(0).alias("_overlap"), F.lit(1).alias("_bad")))
    stats = rows.agg(
        F.coalesce(F.sum("_row"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_overlap"), F.lit(0)).alias("overlaps"),
        F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad"),
    ).first()
    if stats["bad"]:
        raise MalformedRangeError(f"{stats['bad']} range rows lack a bound or have a non-integer bound")
    if stats["overlaps"]:
        raise OverlappingRangesError(f"{stats['overlaps']} IP ranges overlap an earlier range")
    return int(stats["rows"])


def validate_ranges(ranges: DataFrame, start: str = "start_value", end: str = "end_value", malformed_flag: str | None = None) -> int:
    """Check ``ranges`` once (see ``check_ranges``) and return the exploded size."""
    good = ranges.where(~F.col(malformed_flag)) if malformed_flag else ranges
    bad = ranges.where(F.col(malformed_flag)) if malformed_flag else None
    return check_ranges(explode_ranges(good.select(start, end), start, end), start, end, bad)


def range_lookup(
    rows: DataFrame,
    value: Column,
    ranges: DataFrame,
    payload: list[str],
    start: str = "start_value",
    end: str = "end_value",
    bits: int = BUCKET_BITS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    validate: bool = True,
    malformed_flag: str | None = None,
) -> DataFrame:
    """Left-join each row to the range containing ``value`` (bounds inclusive).

    Adds the ``payload`` columns of the matching range, NULL when no range
    contains the value. With disjoint ranges (checked unless ``validate`` is
    off) every input row yields exactly one output row. ``malformed_flag``
    names a boolean column of ``ranges`` marking malformed rows, which fail
    the check and are never joined.
    """
    good = ranges.where(~F.col(malformed_flag)) if malformed_flag else ranges
    bad = ranges.where(F.col(malformed_flag)) if malformed_flag else None
    exploded = explode_ranges(good.select(start, end, *payload), start, end, bits)
    size = check_ranges(exploded, start, end, bad) if validate else exploded.count()
    right = exploded.select(
        F.col("bucket").alias("_r_bucket"),
        F.col(start).alias("_r_start"),
        F.col(end).alias("_r_end"),
        *[F.col(p).alias(f"_r_{p}") for p in payload],
    )
    if size <= max_broadcast_rows:
        right = F.broadcast(right)
    left = rows.withColumn("_l_value", value).withColumn("_l_bucket", F.shiftright(F.col("_l_value"), bits))
    cond = (
        (F.col("_l_bucket") == F.col("_r_bucket"))
        & (F.col("_l_value") >= F.col("_r_start"))
        & (F.col("_l_value") <= F.col("_r_end"))
    )
    joined = left.join(right, cond, "left")
    return joined.select(
        *[F.col(c) for c in rows.columns],
        *[F.col(f"_r_{p}").alias(p) for p in payload],
    )
