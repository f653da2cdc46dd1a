"""Token counts from a cache that is keyed by content.

The cache is a Parquet folder with one row per tokenizer version and text: the
version's digest, the text's digest and its number of tokens. Only texts that it
lacks are encoded, each once however many documents share it, and their counts
are appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import bounded
from sitepulse.llm.encoding import TokenizerFile, encoder
from sitepulse.llm.tables import stored

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
TEXT_BYTES = 4 << 20


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)
    return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents`` (doc_id, text), filling the folder ``cache``.

    Counts are those of the tokenizer's library without added special tokens.
    A null text counts as an empty one. That is all the normalisation there is:
    anything else that makes texts equal could change their counts. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    described = stored(documents.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), digest.alias("digest")), "digests")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", TEXT_BYTES):
            counts = encoder(tokenizer).counts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts)), batch.column("digest"), pa.array(counts, pa.int64())],
                names=["tokenizer", "digest", "n_tokens"],
            )

    version = tokenizer.version
    known = _read_cache(spark, cache).where(F.col("tokenizer") == version).select("digest")
    missing = documents.select(digest.alias("digest"), text.alias("text")).dropDuplicates(["digest"]).join(known, "digest", "left_anti")
    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)

    # Two runs that fill the cache at the same time may both add a text.
    counts = _read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return described.join(stored(counts, "counts"), "digest").select("doc_id", "n_bytes", "n_tokens")
