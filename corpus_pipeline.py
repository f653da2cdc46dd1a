"""From raw documents to token ids: a corpus pipeline of five stages.

Every stage works on all rows that the one before it kept, stored as Parquet
in between. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import token_file
from sitepulse.llm.decontamination import without_benchmark_items
from sitepulse.llm.encoding import read_tokenizer
from sitepulse.llm.jaccard_join import one_of_similar
from sitepulse.llm.mixing import mix_sources
from sitepulse.llm.places import PLACE, with_places, with_small_numbers
from sitepulse.llm.quality import fit_quality, score_quality
from sitepulse.llm.tables import read_table, stored
from sitepulse.storage import scratch_folder

KEEP_SCORE = 0.3
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Sources are weighed by their size to this power: below 1, large ones give way to small ones.
SIZE_POWER = 0.7
MAX_REPEATS = 3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects; null texts are judged as empty ones."""
    net = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, net, "_score").where(F.col("_score") >= KEEP_SCORE).drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones.

    Exactly one row stays of a group, also where ids are null or repeated. Documents without words all stay.
    """
    return one_of_similar(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that contain a benchmark item. Null and empty texts contain none and stay."""
    return without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources wants it; the total size stays.

    A null source is a source like others. Rows that share source and id are taken equally often.
    """
    size = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    docs = with_places(docs)
    sized = stored(docs.select("doc_id", "source", size.alias("size"), *PLACE), "sizes")
    weights = sized.groupBy("source").agg(F.pow(F.sum("size") + 1, F.lit(SIZE_POWER)).alias("weight"))
    copies = mix_sources(sized, stored(weights, "weights"), MAX_REPEATS)
    taken = with_small_numbers(docs, copies, "copies", MAX_REPEATS).where("copies > 0")
    times = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_taken_copy")
    return taken.select("*", times).drop("copies", "_taken_copy", *PLACE)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the mix as bit-packed token ids and returns what the file holds of each document."""
    folder = scratch_folder(spark, "corpus-tokens")
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    token_file.write_token_file(docs, tokenizer, END_ID, folder)
    return token_file.stored_documents(token_file.read_blocks(spark, folder))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
