"""Continuous per-day, per-channel fault rates from the action and timeout streams.

State is the set of distinct ``(kind, day, channel, site_domain)`` keys seen
(streaming deduplication) and the distinct-site count per kind, day and
channel. Each micro-batch stores the counts it changed and recomputes the
rates of the changed day-channel pairs, so downstream readers see updated
rows for exactly the days whose files arrived. An optional file-day
watermark bounds the state once a day's files stop arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.constants import ACTION_KIND, TIMEOUT_KIND
from sitepulse.functions.fields import day_to_date
from sitepulse.operators.filters import accepted_rows
from sitepulse.plans import cleaning, metrics
from sitepulse.streaming.common import read_landed_lines, run_until_caught_up, write_batch_partitions

COUNTS_DDL = "kind string, channel string, n bigint, day string, batch_id bigint"


def _sites(frame: DataFrame, kind: str) -> DataFrame:
    return accepted_rows(frame).select(F.lit(kind).alias("kind"), "day", "channel", "site_domain")


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current distinct-site counts per kind, day and channel (counts only grow)."""
    counts = spark.read.schema(COUNTS_DDL).option("basePath", f"{output}/counts").parquet(f"{output}/counts")
    return counts.groupBy("kind", "day", "channel").agg(F.max("n").alias("n"))


def rates_from_counts(counts: DataFrame) -> DataFrame:
    operated = counts.where(F.col("kind") == ACTION_KIND).select("day", "channel", F.col("n").alias("operate_cnt"))
    errored = counts.where(F.col("kind") == TIMEOUT_KIND).select("day", "channel", F.col("n").alias("error_cnt"))
    return metrics.fault_rates_from_counts(operated, errored)


def fault_rates_stream(
    spark: SparkSession,
    action_landing: str,
    timeout_landing: str,
    output: str,
    checkpoint: str,
    late_days: int | None = None,
    max_files_per_trigger: int | None = None,
):
    actions = cleaning.parse_action_lines(read_landed_lines(spark, action_landing, max_files_per_trigger))
    timeouts = cleaning.parse_timeout_lines(read_landed_lines(spark, timeout_landing, max_files_per_trigger))
    keys = _sites(actions, ACTION_KIND).unionByName(_sites(timeouts, TIMEOUT_KIND))
    keys = keys.withColumn("file_day", day_to_date(F.col("day")).cast("timestamp"))
    if late_days is not None:
        keys = keys.withWatermark("file_day", f"{late_days} days")
    counts = (
        keys.dropDuplicates(["kind", "day", "channel", "site_domain", "file_day"])
        .groupBy("kind", "day", "channel", "file_day")
        .agg(F.count(F.lit(1)).alias("n"))
        .drop("file_day")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partitions(batch.select("kind", "channel", "n", "day"), f"{output}/counts", batch_id, ["day"])
        changed = batch.select("day", "channel").distinct()
        rates = rates_from_counts(latest_counts(batch.sparkSession, output)).join(changed, ["day", "channel"], "left_semi")
        write_batch_partitions(rates, f"{output}/rates", batch_id, ["day"])

    return counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def current_fault_rates(spark: SparkSession, output: str) -> DataFrame:
    """The latest emitted rate row of every day and channel."""
    ddl = "channel string, month string, error_cnt bigint, operate_cnt bigint, fault_rate_day double, day string, batch_id bigint"
    rates = spark.read.schema(ddl).option("basePath", f"{output}/rates").parquet(f"{output}/rates")
    latest = Window.partitionBy("day", "channel").orderBy(F.col("batch_id").desc())
    return rates.withColumn("_rk", F.row_number().over(latest)).where("_rk = 1").select(*metrics.FAULT_RATE_COLUMNS)


def run_fault_rates(spark: SparkSession, action_landing: str, timeout_landing: str, output: str, checkpoint: str, **kw) -> DataFrame:
    run_until_caught_up(fault_rates_stream(spark, action_landing, timeout_landing, output, checkpoint, **kw))
    return current_fault_rates(spark, output)
