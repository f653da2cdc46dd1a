"""Removal of lines that repeat across many sites.

Each line's sites are counted with a HyperLogLog sketch; sketches of parts of the
data merge during aggregation, so a line that fills a third of all rows costs no
more than any other. Only lines whose estimate is too close to the threshold are
counted exactly.

The widespread lines are then sent to the documents, a bounded number at a time,
so whole texts are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.storage import ScratchTables

# 2 ** SKETCH_BITS registers give a standard error of about 1.6 %.
SKETCH_BITS = 12
# Estimates within this share of the threshold, or within one site of it, are counted exactly.
MARGIN = 0.1
# Widespread lines sent to every task at once, 20 bytes each.
LINES_PER_PASS = 2_000_000
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _widespread(lines: DataFrame, min_sites: int, tables: ScratchTables) -> DataFrame:
    """The ``line`` values that occur on at least ``min_sites`` sites."""
    often = tables.store(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites).select("line"))
    lines = lines.join(often, "line")
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    margin = max(MARGIN * min_sites, 1)
    spread = tables.store(spread.where(F.col("sites") >= min_sites - margin))
    unsure = spread.where(F.col("sites") <= min_sites + margin).select("line")
    counted = lines.join(unsure, "line").select("line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
    return spread.where(F.col("sites") > min_sites + margin).select("line").union(counted.where(F.col("sites") >= min_sites).select("line"))


def _is_kept(first: DataFrame, row: Column, lines: Column, kept: Column) -> Column:
    """Per line of a text, whether it stays: those in ``first`` (line, row, place) stay only there."""
    known = first.toPandas().sort_values("line")  # LINES_PER_PASS rows at most, but for chance
    sent = first.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("line", "row", "place")])

    @F.arrow_udf("array<boolean>")
    def check(row: pa.Array, lines: pa.Array, kept: pa.Array) -> pa.Array:
        line, first_row, first_place = sent.value
        offsets = lines.offsets.to_numpy()
        hashes, lengths = lines.flatten().to_numpy(), np.diff(offsets)
        at = np.minimum(np.searchsorted(line, hashes), len(line) - 1)
        place = np.arange(len(hashes)) - np.repeat(offsets[:-1] - offsets[0], lengths)
        here = (first_row[at] == np.repeat(row.to_numpy(), lengths)) & (first_place[at] == place)
        stays = (line[at] != hashes) | here
        if kept.null_count < len(kept):
            stays &= kept.flatten().to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pa.array(stays))

    return check(row, lines, kept)


def remove_widespread_lines(documents: DataFrame, min_sites: int) -> DataFrame:
    """``documents`` (doc_id, source, text, ...) without lines found on ``min_sites`` sources or more.

    Lines are compared without the white space around them; blank ones stay. The
    first occurrence of a line, by doc_id and place, stays too, so no content is
    lost altogether. ``n_removed`` counts a document's removed lines; an existing
    column of that name is replaced. Rows without a source count as one source.
    Null texts stay null.
    """
    tables = ScratchTables(documents.sparkSession, "line-dedup")
    documents = documents.drop("n_removed")
    row = F.xxhash64("doc_id", "source", "text")
    split = documents.select(
        row.alias("row"), "doc_id", F.coalesce(F.xxhash64("source"), F.lit(0)).alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "content")
    )
    split = split.withColumn("content", F.btrim("content", F.lit(WHITE_SPACE)))
    lines = split.where("content <> ''").select("row", "doc_id", "site", "place", F.xxhash64("content").alias("line"))
    lines = tables.store(lines)
    widespread = tables.store(_widespread(lines.select("line", "site"), min_sites, tables))
    places = lines.join(widespread, "line").groupBy("line").agg(F.min(F.struct("doc_id", "row", "place")).alias("first"))
    first = tables.store(places.select("line", "first.row", "first.place"))

    passes = -(-first.count() // LINES_PER_PASS)
    hashes = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE))))
    kept_lines = F.lit(None).cast("array<boolean>")
    for number in range(passes):
        kept_lines = _is_kept(first.where(F.pmod("line", F.lit(passes)) == number), row, hashes, kept_lines)
    mark = "kept_lines"
    while mark in documents.columns:
        mark += "_"
    marked = documents.withColumn(mark, kept_lines)
    left = F.filter(F.split("text", "\n"), lambda line, i: F.get(F.col(mark), i))
    n_removed = F.coalesce(F.size(F.filter(mark, lambda stays: ~stays)), F.lit(0))
    text = F.when(n_removed > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    return marked.withColumn("n_removed", F.when(F.col(mark).isNull(), 0).otherwise(n_removed)).withColumn("text", text).drop(mark)
