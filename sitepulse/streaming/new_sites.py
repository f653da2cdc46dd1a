"""Continuous site registration from the login stream.

The registry of seen domains is streaming state: per domain, the earliest
login (by day, timestamp, then user, ip, city, channel) among logins that no
seed registry row dated before their day already covers. The minimum only
moves earlier, so the state gives the same registrations as the day-ordered
batch even when files arrive out of order, and a domain ends with exactly one
registration however often the stream restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.filters import accepted_rows
from sitepulse.plans import cleaning
from sitepulse.plans.registry import REGISTRY_COLUMNS
from sitepulse.sources.ip_ranges import load_ip_ranges
from sitepulse.streaming.common import read_landed_lines, run_until_caught_up, write_batch_partitions

_ORDER = ["day", "timestamp", "user_name", "ip", "city", "channel"]


def new_sites_stream(
    spark: SparkSession,
    landing: str,
    ip_range_lines: DataFrame,
    seed_registry: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    ranges = load_ip_ranges(ip_range_lines)
    parsed = cleaning.parse_login_lines(read_landed_lines(spark, landing, max_files_per_trigger))
    accepted = accepted_rows(parsed).drop("file_name", "line", "reason")
    logins = cleaning.geolocate(accepted, ranges)
    seen = seed_registry.groupBy(F.col("site_domain").alias("_seen_domain")).agg(F.min("day").alias("_seen_day"))
    cond = (F.col("site_domain") == F.col("_seen_domain")) & (F.col("_seen_day") < F.col("day"))
    candidates = logins.join(seen, cond, "left_anti")
    fields = []
    for i, c in enumerate(_ORDER):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    earliest = candidates.groupBy("site_domain").agg(F.min(F.struct(*fields)).alias("_first"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f"_first.{c}").alias(c) for c in _ORDER if c != "timestamp"], F.col("_first.timestamp").alias("timestamp"), "site_domain")
        write_batch_partitions(rows, f"{output}/registrations", batch_id, [])

    return earliest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def registered_sites(spark: SparkSession, output: str) -> DataFrame:
    """One registration per domain: the earliest state emitted for it."""
    ddl = "day string, user_name string, ip string, city string, channel string, timestamp string, site_domain string, batch_id bigint"
    rows = spark.read.schema(ddl).option("basePath", f"{output}/registrations").parquet(f"{output}/registrations")
    fields = []
    for i, c in enumerate(_ORDER):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    first = rows.groupBy("site_domain").agg(F.min(F.struct(*fields)).alias("_f"))
    return first.select(*[F.col(f"_f.{c}").alias(c) for c in _ORDER], "site_domain").select(*REGISTRY_COLUMNS)


def run_new_sites(spark: SparkSession, landing: str, ip_range_lines: DataFrame, seed_registry: DataFrame, output: str, checkpoint: str, **kw) -> DataFrame:
    run_until_caught_up(new_sites_stream(spark, landing, ip_range_lines, seed_registry, output, checkpoint, **kw))
    return registered_sites(spark, output)
