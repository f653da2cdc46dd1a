"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LANDED_LINES_DDL = "file_name string, line string"


def read_landed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(file_name, line)`` rows from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(LANDED_LINES_DDL).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch_partitions(frame: DataFrame, folder: str, batch_id: int, partition_columns: list[str]) -> None:
    """Replace exactly this batch's partitions under ``folder`` (idempotent on replay)."""
    (
        frame.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns, "batch_id")
        .parquet(folder)
    )


def run_until_caught_up(writer) -> StreamingQuery:
    """Start with an available-now trigger and wait until every landed file is processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
