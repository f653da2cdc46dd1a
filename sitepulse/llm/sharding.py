"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents start in even shards. Groups of copies that fill a noticeable part of
a shard start whole, in shards with room for them; all others are dealt in the
order of their content, so only groups at a border start apart. In each round a
document moves to the shard where most of the linked documents before it are, as
far as linked documents leave room there. Following only earlier documents,
linked ones cannot keep changing places. At the end shards that are too large
give unlinked rows to those that are too small, until counts differ by one at
most.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.tables import numbered
from sitepulse.storage import ScratchTables

ROUNDS = 4
# Documents that want the same shard are admitted in this many steps.
STEPS = 4096
# Groups of at least this part of a shard are given a shard as a whole.
LARGE = 1 / 100


class Ranges(NamedTuple):
    """Ranges of consecutive nodes, each in one shard; ``whole`` ones are groups of copies or parts of them."""

    starts: np.ndarray
    shards: np.ndarray
    whole: np.ndarray


def _shares(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _packed(groups: list[tuple[int, int]], shares: list[int], fullest: bool) -> list[tuple[int, int, int]]:
    """(first node, size, shard) of ``groups`` (first node, size), the largest first, each in the fullest or emptiest shard with room.

    A group that no shard has room for fills the emptiest one, and its rest is
    placed like another group.
    """
    free = sorted((n, s) for s, n in enumerate(shares))
    waiting = [(-n, first) for first, n in groups]
    heapify(waiting)
    found = []
    while waiting:
        n, first = heappop(waiting)
        at = bisect_left(free, (-n, 0)) if fullest else len(free)
        room, shard = free.pop(min(at, len(free) - 1))
        part = min(-n, room)
        insort(free, (room - part, shard))
        found.append((first, part, shard))
        if part < -n:
            heappush(waiting, (n + part, first + part))
    return found


def _deal(groups: list[tuple[int, int]], rows: int, shards: int) -> Ranges:
    """Deal the nodes 0 to ``rows`` - 1 to shards of equal size, keeping ``groups`` (first node, size) whole where possible."""
    free = _shares(rows, shards)
    # Filling the emptiest shards leaves room for other documents everywhere, but may split more groups.
    found = min((_packed(groups, free, fullest) for fullest in (False, True)), key=len)
    for _, n, shard in found:
        free[shard] -= n
    # All other nodes fill what is left, in their order.
    ranges, node, shard = [], 0, 0
    for first, n, own in [*sorted(found), (rows, 0, 0)]:
        while node < first:
            while free[shard] == 0:
                shard += 1
            part = min(first - node, free[shard])
            ranges.append((node, shard, False))
            free[shard] -= part
            node += part
        if n:
            ranges.append((first, own, True))
        node += n
    starts, own, whole = zip(*ranges, strict=True) if ranges else ((), (), ())
    return Ranges(np.array(starts, dtype=np.int64), np.array(own, dtype=np.int32), np.array(whole, dtype=bool))


def _dealt(rows: DataFrame, ranges: Ranges) -> DataFrame:
    """``rows`` with the ``shard`` of each ``node`` and, in whole ranges, the range's first node as ``head``."""

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(ranges.starts, batch.column("node").to_numpy(), side="right") - 1
            head = pa.array(ranges.starts[at], mask=~ranges.whole[at])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranges.shards[at]), head], names=[*batch.schema.names, "shard", "head"])

    added = {"shard": F.lit(None).cast("int"), "head": F.lit(None).cast("bigint")}
    return rows.mapInArrow(located, rows.withColumns(added).schema)


def _counts(placed: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _per_shard(frame: DataFrame, values: list[int], name: str) -> DataFrame:
    """A table of one row per shard."""
    return frame.sparkSession.createDataFrame(list(enumerate(values)), f"shard int, {name} bigint")


def _propagate(placed: DataFrame, links: DataFrame, shards: int, rows: int, turn: int) -> DataFrame:
    """One round of moves; ``links`` (node, before) name earlier documents."""
    labels = links.join(placed.select(F.col("node").alias("before"), "shard"), "before")
    votes = labels.groupBy("node", "shard").agg(F.count(F.lit(1)).alias("votes"), F.min("before").alias("leader"))
    best = votes.groupBy("node").agg(F.max_by(F.struct("shard", "leader"), F.struct("votes", -F.col("shard"))).alias("best"))
    best = best.select("node", F.col("best.shard").alias("wanted"), F.col("best.leader").alias("leader"))
    # Documents that follow the same one are admitted together.
    step = F.pmod(F.xxhash64("leader", F.lit(turn)), F.lit(STEPS))
    movers = placed.join(best, "node").where("wanted <> shard").select("node", "wanted", step.alias("step"))
    # Unlinked documents make room.
    room = [max(share - n, 0) for share, n in zip(_shares(rows, shards), _counts(placed.where("linked"), shards), strict=True)]
    # At most STEPS rows per shard.
    demand = movers.groupBy("wanted", "step").agg(F.count(F.lit(1)).alias("n"))
    demand = demand.withColumn("n", F.sum("n").over(Window.partitionBy("wanted").orderBy("step")))
    admitted = demand.join(_per_shard(placed, room, "room"), F.col("wanted") == F.col("shard")).where("n <= room")
    last = admitted.groupBy("wanted").agg(F.max("step").alias("last"))
    moved = movers.join(F.broadcast(last), "wanted").where("step <= last").select("node", "wanted")  # one row per shard
    return placed.join(moved, "node", "left").select("node", F.coalesce("wanted", "shard").alias("shard"), "linked")


def _even_out(placed: DataFrame, shards: int, rows: int) -> DataFrame:
    """Move as few rows as make counts differ by one at most, unlinked ones first."""
    counts = _counts(placed, shards)
    shares = _shares(rows, shards)
    excess = [max(n - share, 0) for n, share in zip(counts, shares, strict=True)]
    lacking = [max(share - n, 0) for n, share in zip(counts, shares, strict=True)]
    ranked = placed.select("node", "shard", "linked", F.xxhash64("node").alias("turn"))
    ranked = numbered(ranked, ["shard", "linked", "turn", "node"], "position")
    firsts = _per_shard(placed, [0, *accumulate(counts)][:shards], "first")
    given = _per_shard(placed, [0, *accumulate(excess)][:shards], "before").join(_per_shard(placed, excess, "excess"), "shard")
    leaving = (
        ranked.join(F.broadcast(firsts.join(given, "shard")), "shard")  # one row per shard
        .where(F.col("position") - F.col("first") < F.col("excess"))
        .select("node", (F.col("before") + F.col("position") - F.col("first")).alias("seat"))
    )
    # Free seats are counted through all shards; a shard's end after its last one.
    ends = F.array(*(F.lit(end).cast("bigint") for end in accumulate(lacking)))
    moved = leaving.select("node", F.size(F.filter(ends, lambda end: end <= F.col("seat"))).alias("wanted"))
    return placed.join(moved, "node", "left").select("node", F.coalesce("wanted", "shard").alias("shard"))


def shard_nodes(nodes: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """(node, shard) for ``nodes`` (node, shard), which start in the shards that they name, 0 to ``shards`` - 1.

    ``links`` (a, b) name pairs of nodes that should share a shard. Loops,
    repeats and null ends are ignored.
    """
    tables = ScratchTables(nodes.sparkSession, "sharding")
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("before"))
    pairs = tables.store(pairs.distinct())
    linked = pairs.select("node").union(pairs.select("before")).distinct().withColumn("linked", F.lit(True))
    placed = nodes.select("node", "shard").join(linked, "node", "left")
    placed = tables.store(placed.withColumn("linked", F.coalesce("linked", F.lit(False))))
    rows = placed.count()
    for turn in range(ROUNDS):
        moved = tables.store(_propagate(placed, pairs, shards, rows, turn))
        tables.drop(placed)
        placed = moved
    return tables.store(_even_out(placed, shards, rows))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``documents`` (doc_id, digest, ...) with ``shard`` and ``slot``, keeping rows of equal ``digest`` together.

    Shards differ by one row at most; ``slot`` counts a shard's rows from 0 in
    the order of doc_id. Copies that are too many for one shard fill whole shards
    and a part of another. Existing columns of the two names are replaced.
    """
    tables = ScratchTables(documents.sparkSession, "shard-documents")
    rows = tables.store(numbered(documents.drop("shard", "slot"), ["digest", "doc_id"], "_node"))
    count = rows.count()
    groups = rows.groupBy("digest").agg(F.min("_node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = tables.store(groups)
    # At most shards / LARGE rows.
    large = groups.where(F.col("n") >= count / shards * LARGE).select("first", "n").collect()
    ranges = _deal([(r["first"], r["n"]) for r in large], count, shards)
    dealt = tables.store(_dealt(rows.select("digest", F.col("_node").alias("node")), ranges))
    links = dealt.join(groups, "digest").select(F.col("node").alias("a"), F.coalesce("head", "first").alias("b"))
    placed = rows.join(shard_nodes(dealt, links, shards).withColumnRenamed("node", "_node"), "_node").drop("_node")
    placed = numbered(placed, ["shard", "doc_id"], "slot")
    firsts = placed.groupBy("shard").agg(F.min("slot").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("slot") - F.col("_first")).drop("_first")
