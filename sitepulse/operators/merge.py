"""Snapshot merges where, per column, a non-null newer value wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_snapshot(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Full outer merge of two snapshots on ``keys`` (NULL keys match NULL keys).

    Keys from both sides are kept; every other column takes the new value
    when it is non-null and the old one otherwise.
    """
    o = old.select(*[F.col(c).alias(f"_o_{c}") for c in keys + columns])
    n = new.select(*[F.col(c).alias(f"_n_{c}") for c in keys + columns])
    cond = None
    for k in keys:
        term = F.col(f"_n_{k}").eqNullSafe(F.col(f"_o_{k}"))
        cond = term if cond is None else cond & term
    joined = n.join(o, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"_n_{c}"), F.col(f"_o_{c}")).alias(c) for c in keys + columns]
    )


def fold_latest_non_null(frame: DataFrame, keys: list[str], order: str, columns: list[str], last_col: str) -> DataFrame:
    """Fold a sequence of snapshots into one: per key and column, the value
    from the latest ``order`` where it was non-null, plus the latest ``order``.

    Equal to merging the snapshots one by one in ``order``, computed as a single
    aggregation: ``max_by`` ignores rows whose value is NULL after the filter.
    """
    aggs = [F.max(order).alias(last_col)]
    for c in columns:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c))
    return frame.groupBy(*keys).agg(*aggs)
