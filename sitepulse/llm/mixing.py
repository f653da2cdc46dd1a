"""Mixing sources to target weights by pivotal dependent rounding.

A source that should contribute ``target`` of its ``source_size`` takes each
of its documents ``target / source_size`` times on average. The whole part of
that rate is taken from every document; the fraction is rounded so that the
source's total stays put: two documents at a time exchange probability,
weighted by size, until one of them is settled at 0 or 1. The other one goes
on to the next pair. Blocks of documents are settled side by side, and what
each block leaves over is settled in blocks again, level by level, until one
document is left to chance. This is done for a source's large documents first;
its small ones then take what is left of the target. A source therefore misses
its target by less than the mean size of its documents, unless small documents
are too few to make up for a large one.

All steps are DataFrame expressions. Random choices are hashes of ids, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.tables import stored

# Mean number of documents settled together.
BLOCK = 64

CARRY = "struct<id:{id}, size:double, p:double>"


def source_targets(sources: DataFrame, max_repeats: float, total: float | None = None) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size, weight).

    Targets share ``total`` (all sizes, if None) by weight. No target exceeds
    ``max_repeats`` times its source's size; what is cut off is shared again by
    weight among the others, until no target is above its limit.
    """
    limit = max_repeats * F.col("source_size")
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        share = F.col("weight") * F.lit(level)
        fixed, free = sources.agg(F.sum(F.when(share >= limit, limit)), F.sum(F.when(share < limit, F.col("weight")))).first()
        raised = max(total - (fixed or 0), 0) / free if free else level
        if raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit).cast("double"))
        level = raised


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle(state: Column, item: Column, seed: int) -> Column:
    """Let ``item`` exchange probability with the carried document; one of both is settled."""
    carry = state["carry"]
    a, b, ratio = carry["p"], item["p"], carry["size"] / item["size"]
    rise = F.least(1 - a, b / ratio)
    fall = F.least(a, (1 - b) / ratio)
    rises = _chance(carry["id"], item["id"], F.lit(seed)) * (rise + fall) < fall
    # The comparisons repeat those of rise and fall, so that the settled document gets exactly 0 or 1.
    a_settles = F.when(rises, 1 - a <= b / ratio).otherwise(a <= (1 - b) / ratio)
    a_after = F.when(rises, a + rise).otherwise(a - fall)
    b_after = F.when(rises, b - rise * ratio).otherwise(b + fall * ratio)

    def settled(who: Column, taken: Column) -> Column:
        return F.concat(state["settled"], F.array(F.struct(who.alias("id"), taken.cast("int").alias("extra"))))

    def carried(who: Column, p: Column) -> Column:
        return F.struct(who["id"].alias("id"), who["size"].alias("size"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)).alias("p"))

    def after(carry: Column, settled: Column) -> Column:
        return F.struct(carry.alias("carry"), settled.alias("settled"))

    return (
        F.when(carry["size"].isNull(), after(item, state["settled"]))
        .when(a_settles, after(carried(item, b_after), settled(carry["id"], rises)))
        .otherwise(after(carried(carry, a_after), settled(item["id"], ~rises)))
    )


def _round_fractions(items: DataFrame, id_type: str, blocks: int, seed: int) -> DataFrame:
    """Settle ``items`` (source, block, item) and return (source, id, extra), ``extra`` being 0 or 1."""
    empty = F.struct(
        F.lit(None).cast(CARRY.format(id=id_type)).alias("carry"),
        F.array().cast(f"array<struct<id:{id_type}, extra:int>>").alias("settled"),
    )
    levels = []
    while True:
        fold = F.aggregate(F.array_sort("_items"), empty, lambda state, item: _settle(state, item, seed))
        level = stored(
            items.groupBy("source", "block").agg(F.collect_list("item").alias("_items")).select("source", "block", fold.alias("state")),
            "mix-level",
        )
        levels.append(level.select("source", F.explode("state.settled").alias("s")).select("source", "s.id", "s.extra"))
        if blocks <= 1:
            break
        blocks = -(-blocks // BLOCK)
        items = level.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("state.carry").alias("item"))
    last = level.select("source", "state.carry.id", (_chance(F.col("state.carry.id"), F.lit(seed + 1)) < F.col("state.carry.p")).cast("int").alias("extra"))
    for settled in levels:
        last = last.unionByName(settled)
    return last


def _copies(rows: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """How often each of ``rows`` (source, id, size) is taken at its source's rate in ``rates`` (source, rate)."""
    rows = stored(
        rows.join(rates.select(F.col("source").alias("_source"), "rate"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        "mix-rates",
    )
    counts = rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_blocks"))
    counts = stored(counts.withColumnRenamed("source", "_source"), "mix-blocks")
    part = F.col("rate") - F.floor("rate")
    items = rows.where((F.col("size") > 0) & (part > 0)).join(counts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source",
        F.pmod(F.xxhash64("id", F.lit(seed)), F.col("_blocks")).alias("block"),
        F.struct("id", F.col("size").cast("double").alias("size"), part.alias("p")).alias("item"),
    )
    extra = _round_fractions(items, dict(rows.dtypes)["id"], counts.agg(F.max("_blocks")).first()[0] or 1, seed)
    whole = rows.select("source", "id", "size", F.floor("rate").alias("copies"))
    return (
        whole.unionByName(extra.select("source", "id", F.lit(0).cast("bigint").alias("size"), F.col("extra").cast("bigint").alias("copies")))
        .groupBy("source", "id")
        .agg(F.max("size").alias("size"), F.sum("copies").alias("copies"))
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, max_repeats: float = 3, total: float | None = None, seed: int = 1
) -> DataFrame:
    """``documents`` (doc_id, source, size, ...) with how often the mix takes each: ``copies``.

    ``weights`` has one ``weight`` above 0 per ``source``; a source without one is
    not taken. Also adds ``source_size`` and ``target``, in the unit of ``size``;
    existing columns of these three names are replaced. A null source is a source
    like others, a null size counts as 0. Rows that share source and doc_id are
    taken equally often. Documents of size 0 are taken at the rounded-down rate.
    """
    documents = documents.drop("source_size", "target", "copies")
    rows = stored(
        documents.select("source", F.col("doc_id").alias("id"), F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
        .groupBy("source", "id")
        .agg(F.sum("size").alias("size")),
        "mix-documents",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    sizes = sizes.join(
        weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")
    targets = stored(source_targets(stored(sizes.fillna(0, ["weight"]), "mix-sources"), max_repeats, total), "mix-targets")

    def rate(target: Column, size: Column) -> Column:
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(target / size, F.lit(float(max_repeats))))).otherwise(F.lit(0.0))

    # A large document can miss by its whole size. So those above the mean go first, and the others make up for them.
    means = targets.select(F.col("source").alias("_source"), "mean_size")
    split = rows.join(means, F.col("source").eqNullSafe(F.col("_source"))).withColumn("large", F.col("size") > F.col("mean_size"))
    split = stored(split.select("source", "id", "size", "large"), "mix-split")
    large = stored(
        _copies(split.where("large").drop("large"), targets.select("source", rate(F.col("target"), F.col("source_size")).alias("rate")), seed),
        "mix-large",
    )
    taken = large.groupBy(F.col("source").alias("_source")).agg(
        F.sum("size").alias("_large"), F.sum(F.col("size") * F.col("copies")).alias("_taken")
    )
    left = targets.join(taken, F.col("source").eqNullSafe(F.col("_source")), "left").fillna(0, ["_large", "_taken"])
    rest = left.select("source", rate(F.col("target") - F.col("_taken"), F.col("source_size") - F.col("_large")).alias("rate"))
    small = _copies(split.where("not large").drop("large"), stored(rest, "mix-rest"), seed + 2)

    # References to the tables themselves, so that columns of ``documents`` may have any names.
    copies = large.unionByName(small).select(F.col("source").alias("_source"), F.col("id").alias("_id"), "copies")
    copies = stored(copies, "mix-copies")
    same = documents["source"].eqNullSafe(copies["_source"]) & documents["doc_id"].eqNullSafe(copies["_id"])
    taken_documents = documents.join(copies, same).drop(copies["_source"], copies["_id"])
    per_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return taken_documents.join(per_source, documents["source"].eqNullSafe(per_source["_source"])).drop(per_source["_source"])
