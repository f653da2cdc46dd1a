"""Documents linked by the Jaccard similarity of their word shingles, found by parity sketches.

A sketch deals a document's shingles to numbered blocks and keeps the XOR of
the hashes in each block. A shingle that only one of two documents has can
change one block, so the number of differing blocks never exceeds the size of
the symmetric difference. Similar documents differ in few shingles: with more
occupied blocks than that, at least one block must be equal. The join therefore
looks for equal blocks, and loses no pair. The number of blocks follows the size
band of the documents; a document whose partners may lie in the band below is
sketched for both.

Equal blocks only name candidates. A second sketch with one parity bit per
block rules out most of them by its Hamming distance, and the shingle sets
decide about the rest. Groups of similar documents are joined into components
without comparing all their pairs: each block's group is first compared with one
of its members, and only what is not yet connected is compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.batches import bounded, map_texts, text_buffer
from sitepulse.llm.shingles import mix, shingle_sets
from sitepulse.operators.connected import connected_components
from sitepulse.storage import ScratchTables

# Two documents link when 100 * intersection >= PERCENT * union.
PERCENT = 80

TEXT_BYTES = 1 << 20
PARITY_WORDS = 8
# Shingles per block of the largest documents of a band.
BLOCK_LOAD = 2.6
KEY_BUCKETS = 4096
KEYS_AT_ONCE = 1 << 18

# Largest set size of each band. A band reaches half as far again as the one below, so that partners lie in
# the same band or in neighbouring ones.
BANDS = np.unique((1.5 ** np.arange(1, 52)).astype(np.int64))
BLOCKS = np.maximum(np.ceil(BANDS / BLOCK_LOAD), np.minimum(4 * BANDS, 64)).astype(np.uint64)

SET_SCHEMA = (
    "row bigint, doc_id bigint, n_shingles bigint, set_id bigint, parity array<bigint>, band int, spare int, lower_spare int"
)


def _set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles; equal for equal sets."""
    return int(mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)])).view(np.int64)[0])


def _parity(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles in each of 64 * PARITY_WORDS blocks."""
    counts = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits(counts & 1).view(np.int64)


def _sketch(shingles: np.ndarray, band: int, differing: int) -> tuple[np.ndarray, int]:
    """Keys of the sketch's blocks for ``band``, and how many equal blocks a partner has at least.

    ``differing`` bounds the symmetric difference with any partner. Empty
    blocks have keys only if the occupied ones could all differ.
    """
    blocks = ((shingles >> np.uint64(32)) * BLOCKS[band]) >> np.uint64(32)  # ascending, as the shingles are
    starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
    content = np.bitwise_xor.reduceat(shingles, starts)
    equal = len(starts) - differing
    at = blocks[starts]
    if equal < 1:
        every = np.zeros(int(BLOCKS[band]), dtype=np.uint64)
        every[at.astype(np.int64)] = content
        content, at = every, np.arange(len(every), dtype=np.uint64)
    keys = mix(content ^ mix(at * np.uint64(64) + np.uint64(band)))
    # The lowest bits name the band.
    return keys & ~np.uint64(63) | np.uint64(band), equal


def _sketches(shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """(band, keys, equal blocks) for the document's own band and, if partners may be there, the one below."""
    n = len(shingles)
    band = int(np.searchsorted(BANDS, n))
    # Partners have at most n * 100 / PERCENT shingles; a pair of sizes a and b differs in (a + b) / 9 at most.
    yield band, *_sketch(shingles, band, (n + n * 100 // PERCENT) * (100 - PERCENT) // (100 + PERCENT))
    if band and -(-n * PERCENT // 100) <= BANDS[band - 1]:
        yield band - 1, *_sketch(shingles, band - 1, 2 * n * (100 - PERCENT) // (100 + PERCENT))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity, parity bits and bands of every document's shingle set."""
    for batch in bounded(batches, "text", TEXT_BYTES):
        rows = []
        sets = shingle_sets(*text_buffer(batch.column("text")))
        for row, doc_id, shingles in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), sets, strict=True):
            if len(shingles) == 0:
                rows.append((row, doc_id, 0, None, None, None, 0, 0))
                continue
            # Each partner may leave out fewer than half of the blocks that they must share.
            spare = [max(equal - 1, 0) // 2 for _, _, equal in _sketches(shingles)]
            band = int(np.searchsorted(BANDS, len(shingles)))
            rows.append((row, doc_id, len(shingles), _set_id(shingles), _parity(shingles).tolist(), band, spare[0], spare[-1]))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.int32()]
        names = ["row", "doc_id", "n_shingles", "set_id", "parity", "band", "spare", "lower_spare"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The block keys of all sketches, gathered by the key's bucket: (bucket, keys, sets).

    Documents with the same shingles count once, so copies add nothing.
    """
    keys: list[np.ndarray] = []
    sets: list[np.ndarray] = []
    seen: set[int] = set()

    def gathered() -> pa.RecordBatch:
        key, owner = np.concatenate(keys), np.concatenate(sets)
        order = np.argsort(key)
        key, owner = key[order], owner[order]
        bucket = (key >> np.uint64(52)).astype(np.int32)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(starts[1:], len(key))
        # 40 bits and the bucket's 12 tell keys apart; a chance match is only one more candidate.
        short = (key >> np.uint64(12)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(bucket[starts]),
                pa.array([short[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                pa.array([(key[a:b] & np.uint64(63)).astype(np.uint8).tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                pa.array([owner[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            ],
            names=["bucket", "keys", "bands", "sets"],
        )

    size = 0
    for batch in bounded(batches, "text", TEXT_BYTES):
        for shingles in shingle_sets(*text_buffer(batch.column("text"))):
            if len(shingles) == 0 or (own := _set_id(shingles)) in seen:
                continue
            seen.add(own)
            for _, found, _ in _sketches(shingles):
                keys.append(found)
                sets.append(np.full(len(found), own, dtype=np.int64))
                size += len(found)
        if size > KEYS_AT_ONCE:
            yield gathered()
            keys, sets, size = [], [], 0
            seen.clear()
    if size:
        yield gathered()


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, band, set_id, owners) of the keys that more than one set has; rows of a bucket lie side by side.

    A few whole buckets are compared at a time, so memory does not grow with what a task gets.
    """
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    size, last = 0, None
    for batch in batches:
        for i in range(batch.num_rows):
            bucket, keys, bands, sets = (batch.column(name)[i] for name in ("bucket", "keys", "bands", "sets"))
            if size >= KEYS_AT_ONCE and bucket != last:
                yield _shared_among(parts)
                parts, size = [], 0
            last = bucket
            band = np.frombuffer(bands.as_buffer(), dtype=np.uint8)
            short = np.zeros((len(band), 8), dtype=np.uint8)
            short[:, :5] = np.frombuffer(keys.as_buffer(), dtype=np.uint8).reshape(-1, 5)
            key = short.view("<u8").reshape(-1) | np.uint64(bucket.as_py()) << np.uint64(40)
            parts.append((key, band, np.frombuffer(sets.as_buffer(), dtype=np.int64)))
            size += len(band)
    if parts:
        yield _shared_among(parts)


def _shared_among(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    key, band, owner = (np.concatenate(p) for p in zip(*parts, strict=True))
    order = np.lexsort((owner, key))
    key, band, owner = key[order], band[order], owner[order]
    first = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))
    key, band, owner = key[first], band[first], owner[first]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    many = np.diff(np.append(starts, len(key)))
    owners = np.repeat(many, many)
    shared = owners > 1
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key[shared].view(np.int64)),
            pa.array(band[shared].astype(np.int32)),
            pa.array(owner[shared]),
            pa.array(owners[shared]),
        ],
        names=["key", "band", "set_id", "owners"],
    )


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text", TEXT_BYTES):
        sets = shingle_sets(*text_buffer(batch.column("text")))
        ends = np.cumsum([0, *map(len, sets)])
        values = pa.array(np.concatenate(sets).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["set_id", "shingles"]
        )


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and parity bits leave it possible that sets ``a`` and ``b`` link."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    distance = sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_WORDS))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT) & (distance * (100 + PERCENT) <= (n + m) * (100 - PERCENT))


def _links(pairs: DataFrame, sets: DataFrame, documents: DataFrame, tables: ScratchTables) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough.

    Only the texts of sets that occur in a pair are fetched.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = tables.store(wanted.join(sets, "set_id").select("set_id", F.col("first.row").alias("row")))
    texts = documents.join(wanted, "row").select("set_id", "text")
    shingles = tables.store(map_texts(texts, _sets_of, "set_id bigint, shingles array<bigint>"))
    for end in ("a", "b"):
        pairs = pairs.join(shingles.select(F.col("set_id").alias(end), F.col("shingles").alias(f"_{end}")), end)
    both = F.size(F.array_intersect("_a", "_b"))
    return pairs.where(both * 100 >= PERCENT * (F.size("_a") + F.size("_b") - both)).select("a", "b")


def similar_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached by links, the
    document itself included. Texts without words, null ones too, have no
    shingle and link with nothing. Rows without an id and rows that share one
    take part like others; a group in which no row has an id has a null
    ``component_id``. Other columns are ignored.
    """
    tables = ScratchTables(documents.sparkSession, "jaccard-join")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    grouped = _grouped(tables.store(rows.withColumn("row", F.monotonically_increasing_id())), tables)
    return grouped.select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def one_of_similar(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, ...) with one row of each group of similar ones, the one with the smallest doc_id.

    Of rows that share that id, or have none, one stays too. Rows without words
    all stay.
    """
    tables = ScratchTables(documents.sparkSession, "one-of-similar")
    rows = tables.store(documents.withColumn("_row", F.monotonically_increasing_id()))
    grouped = _grouped(rows.select(F.col("_row").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text"), tables)
    others = tables.store(grouped.where("row <> first.row").select(F.col("row").alias("_row")))
    return rows.join(others, "_row", "left_anti").drop("_row")


def _grouped(documents: DataFrame, tables: ScratchTables) -> DataFrame:
    """(row, doc_id, n_shingles, first) of stored ``documents`` (row, doc_id, text), each with its own ``row``.

    ``first`` has the doc_id and row of the group's first row by doc_id, those without one last; null without words.
    """
    described = tables.store(map_texts(documents, _describe, SET_SCHEMA))
    sets = tables.store(
        described.where("set_id is not null")
        .groupBy("set_id")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
            *(F.min(c).alias(c) for c in ("n_shingles", "parity", "band", "spare", "lower_spare")),
        )
    )
    blocks = map_texts(documents.select("text"), _block_keys, "bucket int, keys binary, bands binary, sets binary")
    blocks = blocks.repartition("bucket").sortWithinPartitions("bucket")
    shared = tables.store(map_texts(blocks, _shared_keys, "key bigint, band int, set_id bigint, owners bigint"))

    # A set leaves out its most common blocks, as many as it can spare: passages that many documents share.
    common = Window.partitionBy("set_id", "band").orderBy(F.desc("owners"), "key")
    spares = sets.select("set_id", F.col("band").alias("_own"), "spare", "lower_spare")
    spare = F.when(F.col("band") == F.col("_own"), F.col("spare")).otherwise(F.col("lower_spare"))
    ranked = shared.withColumn("_nth", F.row_number().over(common)).join(spares, "set_id")
    kept = tables.store(ranked.where(F.col("_nth") > spare).select("key", "set_id"))

    # First, each block's owners are compared with one of them.
    chosen = kept.groupBy("key").agg(F.min_by("set_id", F.xxhash64("key", "set_id")).alias("_one"), F.count(F.lit(1)).alias("_owners"))
    chosen = tables.store(chosen.where("_owners > 1").select("key", "_one"))
    with_one = kept.join(chosen, "key").where("set_id <> _one")
    met = with_one.select(F.least("set_id", "_one").alias("a"), F.greatest("set_id", "_one").alias("b")).distinct()
    traits = sets.select("set_id", "n_shingles", "parity")
    possible = met.join(traits.alias("x"), F.col("a") == F.col("x.set_id")).join(traits.alias("y"), F.col("b") == F.col("y.set_id"))
    pairs = tables.store(possible.where(_may_link("x", "y")).select("a", "b"))

    links = tables.store(_links(pairs, sets, documents, tables))

    # Then those that are not connected with most of a block's owners are compared with all that they are not connected with.
    roots = connected_components(links)
    placed = kept.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    placed = tables.store(placed)
    parts = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("_n"))
    largest = parts.groupBy("key").agg(F.max_by("root", F.struct("_n", "root")).alias("_most"), F.count(F.lit(1)).alias("_parts"))
    largest = tables.store(largest.where("_parts > 1").select("key", "_most"))
    unsettled = tables.store(placed.join(largest, "key").join(traits, "set_id"))
    outside = unsettled.where("root <> _most").alias("x")
    apart = outside.join(unsettled.alias("y"), "key").where((F.col("x.root") != F.col("y.root")) & _may_link("x", "y"))
    x, y = F.col("x.set_id"), F.col("y.set_id")
    apart = apart.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()
    more = _links(tables.store(apart.join(pairs, ["a", "b"], "left_anti")), sets, documents, tables)

    roots = connected_components(links.union(tables.store(more)))
    grouped = sets.select("set_id", "first").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = tables.store(grouped.withColumn("root", F.coalesce("root", "set_id")))
    smallest = tables.store(grouped.groupBy("root").agg(F.min("first").alias("first")))
    components = tables.store(grouped.drop("first").join(smallest, "root").select("set_id", "first"))
    return described.join(components, "set_id", "left").select("row", "doc_id", "n_shingles", "first")

