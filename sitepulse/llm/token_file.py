"""Documents as token ids in bit-packed blocks.

A token file is a Parquet folder with one row per block:

====================  =====================================================
partition, block      the block's place; ascending order is document order
first                 ids before the block in its partition
n_ids, width          ids in the block, and bits per id
doc_ids, ends         its documents, and where each one's ids end in it
packed                the ids, ``width`` bits each
====================  =====================================================

A block holds whole documents and is closed once it has ``BLOCK_IDS`` ids, so
only a single very long document makes a larger one. Because every id has the
same width, a reader finds any position of a block by arithmetic.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.batches import bounded
from sitepulse.llm.bit_packing import bits_needed, pack, unpack
from sitepulse.llm.encoding import TokenizerFile, encoder

BLOCK_IDS = 1 << 16
TEXT_BYTES = 4 << 20

BLOCK_SCHEMA = (
    "partition int, block int, first bigint, n_ids bigint, width int, doc_ids array<bigint>, ends array<bigint>, packed binary"
)


def write_token_file(documents: DataFrame, tokenizer: TokenizerFile, end_id: int, folder: str) -> None:
    """Encode ``documents`` (doc_id, text) and write them in ascending doc_id order, ``end_id`` after each.

    A null text is an empty one and consists of ``end_id`` alone. Documents
    without an id come first. Repeated ids stay, ordered by text. Other
    columns are ignored. ``folder`` must not exist yet.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        width = bits_needed(max(ids_of.vocabulary_size, end_id + 1))
        end = np.array([end_id], dtype="<u4").tobytes()
        partition, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ends: list[int] = []
        parts: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            row = [partition, block, first, len(ids), width, doc_ids, ends, pack(ids, width)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["partition", "block", "first", "n_ids", "width", "doc_ids", "ends", "packed"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

        for batch in bounded(batches, "text", TEXT_BYTES):
            encoded = ids_of.ids(batch.column("text").fill_null("").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                parts += (ids, end)
                doc_ids.append(doc_id)
                ends.append((ends[-1] if ends else 0) + len(ids) // 4 + 1)
                if ends[-1] >= BLOCK_IDS:
                    yield close()
                    block, first = block + 1, first + ends[-1]
                    doc_ids, ends, parts = [], [], []
        if ends:
            yield close()

    ordered = (
        documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(folder)


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of a token file with ``start``, the ids before each in the whole file."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    sizes = blocks.groupBy("partition").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("partition", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_start"))
    # One row per partition of the writing job.
    return blocks.join(F.broadcast(starts), "partition").withColumn("start", F.col("_start") + F.col("first")).drop("_start")


def read_ids(blocks: DataFrame, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of the file on, reading only the blocks that hold them."""
    hit = blocks.where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    found = []
    for row in hit.orderBy("start").toLocalIterator():
        low, high = max(start, row["start"]), min(start + count, row["start"] + row["n_ids"])
        found.append(unpack(row["packed"], row["width"], low - row["start"], high - low))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


def stored_documents(blocks: DataFrame) -> DataFrame:
    """Each document as the file holds it: doc_id, start, n_tokens and the checksum of its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], 0, row["n_ids"]).astype("<u4")
                starts = [0, *row["ends"][:-1]]
                spans = list(zip(starts, row["ends"], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["start"] + a for a in starts], pa.int64()),
                        pa.array([b - a for a, b in spans], pa.int64()),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.select("start", "n_ids", "width", "doc_ids", "ends", "packed").mapInArrow(
        unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
