"""Filtering on a computed column without recomputing it.

Catalyst pushes a filter below the projection that computes its column,
substituting the column's expression into the predicate. For line parsing
that means splitting and matching every line once for the filter and again
for the projection, once per reference. Filtering through a generator (the
rows are wrapped in a one-element array, filtered, and exploded back) keeps
the projection below the filter, so each row is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_computed(frame: DataFrame, condition) -> DataFrame:
    """Rows of ``frame`` for which ``condition(row struct)`` holds, evaluated after the projection."""
    cols = frame.columns
    wrapped = F.filter(F.array(F.struct(*[F.col(c) for c in cols])), condition)
    return frame.select(F.explode(wrapped).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose reject reason is NULL."""
    return keep_computed(parsed, lambda row: row["reason"].isNull())


def unwrap_accepted(marked: DataFrame, beside: list[str]) -> DataFrame:
    """Rows whose ``reason`` is NULL, without that column.

    The columns ``beside`` do not pass through the generator, so later filters
    on them can move below it.
    """
    inside = [c for c in marked.columns if c not in beside]
    wrapped = F.filter(F.array(F.struct(*inside)), lambda row: row["reason"].isNull())
    unwrapped = marked.select(*beside, F.explode(wrapped).alias("_row"))
    return unwrapped.select(*beside, *[F.col(f"_row.{c}").alias(c) for c in inside if c != "reason"])
