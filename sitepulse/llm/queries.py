"""Training-data jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import token_file
from sitepulse.llm.decontamination import find_benchmark_items
from sitepulse.llm.encoding import read_tokenizer
from sitepulse.llm.jaccard_join import similar_groups
from sitepulse.llm.license_scan import NOTICES, PHRASES, find_licenses, text_hash
from sitepulse.llm.line_dedup import remove_widespread_lines
from sitepulse.llm.mixing import mix_sources
from sitepulse.llm.quality import fit_quality, score_quality
from sitepulse.llm.ranked_search import rank_documents
from sitepulse.llm.sharding import shard_documents
from sitepulse.llm.tables import numbered, read_table, stored
from sitepulse.llm.terms import TERM
from sitepulse.llm.token_counts import count_tokens
from sitepulse.storage import scratch_folder

ID_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
COUNT_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 40
MIN_SITES = 5
KEEP_SCORE = 0.3
# A word: a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def _tokenizer(name: str):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_id_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids and return what the file holds of each."""
    folder = scratch_folder(spark, "token-file")
    token_file.write_token_file(read_table(spark, tables_dir, "documents"), _tokenizer(ID_TOKENIZER), END_ID, folder)
    return token_file.stored_documents(token_file.read_blocks(spark, folder))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a network fitted on labelled documents outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    net = fit_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(documents.select("doc_id", "text"), net)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document; sources weigh 5, 2, 1 in turn."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = stored(read_table(spark, tables_dir, "documents").select("doc_id", "source", words.alias("size")), "document-sizes")
    names = sized.select("source").distinct().select("source", F.col("source").isNull().alias("unnamed"))
    turn = F.pmod(F.col("turn"), F.lit(3))
    weights = numbered(names, ["unnamed", "source"], "turn").select(
        "source", F.when(turn == 0, 5).when(turn == 1, 2).otherwise(1).alias("weight")
    )
    mixed = mix_sources(sized, weights, max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``CONTEXT_TOKENS``."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer(COUNT_TOKENIZER), scratch_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    described = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"),
    )
    return shard_documents(stored(described, "described"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of similar documents that it belongs to."""
    return similar_groups(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document contains."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat across ``MIN_SITES`` sources or more."""
    return remove_widespread_lines(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"), MIN_SITES)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licenses that it names or quotes.

    ``base_labels`` come from the phrases of ``PHRASES`` alone, whose places are counted
    in ``n_base``; ``labels`` also from the notices. ``score`` is how much of the best
    match agrees, 0 without any.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = find_licenses(documents, PHRASES + NOTICES)
    place = F.when(F.col("template") < len(PHRASES), F.col("first_word"))
    named = F.when(F.col("template") < len(PHRASES), F.col("label"))
    found = spans.groupBy("doc_id", F.col("text_hash").alias("_hash")).agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("covered").alias("score"),
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(TERM)), F.lit(0)).cast("bigint")
    every = documents.select("doc_id", text_hash().alias("text_hash"), n_words.alias("n_words"))
    found = stored(found.withColumnRenamed("doc_id", "_id"), "license-labels")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return every.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
