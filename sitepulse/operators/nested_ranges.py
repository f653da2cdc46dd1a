"""Cutting ranges that lie inside each other into disjoint ones, the narrowest winning."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.range_lookup import explode_ranges

# Values swept by one task at a time share all but so many bits.
BUCKET_BITS = 20


def _sweep(ranges: pd.DataFrame) -> pd.DataFrame:
    """Disjoint pieces of one bucket's ranges, from left to right.

    Open ranges wait in a heap by preference. At every bound the best one that is
    still open takes the stretch up to the next bound.
    """
    ranges = ranges.sort_values("low", kind="stable")
    lows, highs = ranges["low"].tolist(), ranges["high"].tolist()
    order = list(zip(ranges["width"].tolist(), (-ranges["start_value"]).tolist(), ranges["city"].str.encode("utf-8").tolist()))
    bounds = sorted({*lows, *[high + 1 for high in highs]})
    waiting, pieces, at = [], [], 0
    for low, following in zip(bounds, bounds[1:]):
        while at < len(lows) and lows[at] == low:
            heapq.heappush(waiting, (*order[at], highs[at]))
            at += 1
        while waiting and waiting[0][3] < low:
            heapq.heappop(waiting)
        if not waiting:
            continue
        best = waiting[0][:3]
        if pieces and pieces[-1][1] == low - 1 and pieces[-1][2] == best:
            pieces[-1][1] = following - 1
        else:
            pieces.append([low, following - 1, best])
    rows = [(low, high, best[2].decode()) for low, high, best in pieces]
    return pd.DataFrame(rows, columns=["start_value", "end_value", "city"])


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Disjoint (start_value, end_value, city) pieces of ``ranges``, which may overlap or contain each other.

    A value belongs to the narrowest range that contains it; of equally wide ones the
    greater start wins, then the smaller city in binary order. A null city counts as
    empty. Ranges whose end lies before their start hold nothing. The order of ranges does
    not matter. Each task handles the ranges that touch one bucket of neighbouring values.
    """
    known = ranges.where("end_value >= start_value").select("start_value", "end_value", F.coalesce("city", F.lit("")).alias("city")).distinct()
    low = F.shiftleft("bucket", BUCKET_BITS)
    clipped = explode_ranges(known, bits=BUCKET_BITS).select(
        "bucket",
        "start_value",
        (F.col("end_value") - F.col("start_value")).alias("width"),
        "city",
        F.greatest("start_value", low).alias("low"),
        F.least("end_value", low + (1 << BUCKET_BITS) - 1).alias("high"),
    )
    return clipped.groupBy("bucket").applyInPandas(_sweep, "start_value bigint, end_value bigint, city string")
