"""Pick one row per key by an ordering, as a skew-safe aggregation.

Ranking every row with a window and keeping rank 1 sends all rows of a key
to one task, which stalls when one site holds a large share of the rows.
Here the pick is a ``min``/``max`` over a struct whose leading fields are
the sort keys: Spark computes it with a partial aggregation before the
shuffle, so a hot key contributes one row per input partition.

Sort keys order NULLs last: each key is preceded by its ``isNull`` flag.
The pick is deterministic whenever the sort keys and payload determine the
row, independent of input order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sort_fields(order: list[str], prefix: str) -> list:
    out = []
    for i, c in enumerate(order):
        out += [F.col(c).isNull().alias(f"{prefix}n{i}"), F.col(c).alias(f"{prefix}o{i}")]
    return out


def first_per_key(frame: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Per key, the payload of the row that is smallest in ``order`` (NULLs last)."""
    pick = F.min(
        F.struct(*_sort_fields(order, "_"), *[F.col(p).alias(f"_p{j}") for j, p in enumerate(payload)])
    ).alias("_pick")
    grouped = frame.groupBy(*keys).agg(pick)
    return grouped.select(*keys, *[F.col("_pick").getField(f"_p{j}").alias(p) for j, p in enumerate(payload)])


def latest_per_key(frame: DataFrame, keys: list[str], latest: str, ties: list[str], payload: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``latest`` value; ties go to the row
    smallest in ``ties`` (NULLs last).

    Two partial aggregations: first the tie-break within each
    ``(key, latest)`` group, then the greatest ``latest`` per key.
    """
    rest = [p for p in payload if p != latest]
    within = first_per_key(frame, keys + [latest], ties, rest)
    top = F.max(
        F.struct(F.col(latest).isNotNull().alias("_nn"), F.col(latest).alias("_l"), *[F.col(p).alias(f"_p{j}") for j, p in enumerate(rest)])
    ).alias("_pick")
    grouped = within.groupBy(*keys).agg(top)
    cols = {latest: F.col("_pick").getField("_l")}
    cols.update({p: F.col("_pick").getField(f"_p{j}") for j, p in enumerate(rest)})
    return grouped.select(*keys, *[cols[p].alias(p) for p in payload if p in cols])
