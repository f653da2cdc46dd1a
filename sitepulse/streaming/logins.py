"""Continuous login ingestion: the cleaned login table as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse import schemas
from sitepulse.constants import LOGIN_KIND
from sitepulse.plans import cleaning
from sitepulse.operators.range_lookup import validate_ranges
from sitepulse.sources.ip_ranges import load_ip_ranges
from sitepulse.streaming.common import read_landed_lines, run_until_caught_up, write_batch_partitions


def ingest_logins_stream(
    spark: SparkSession,
    landing: str,
    ip_range_lines: DataFrame,
    output: str,
    checkpoint: str,
    process_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """A stream writer: accepted logins to ``output/logins`` by day, rejects to ``output/rejected``.

    IP ranges are loaded and checked once when the stream is defined; each
    micro-batch joins them as a static side. Batches hold the lines as they came, so
    each of the two writes takes out of a line only what it needs.
    """
    ranges = load_ip_ranges(ip_range_lines)
    validate_ranges(ranges, malformed_flag="bad")
    lines = read_landed_lines(spark, landing, max_files_per_trigger)
    stamp = cleaning.processing_time(process_time)

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = cleaning.accepted_lines(batch, LOGIN_KIND, stamp)
        located = cleaning.geolocate(accepted, ranges, validate=False).select(*cleaning.LOGIN_COLUMNS)
        write_batch_partitions(located, f"{output}/logins", batch_id, ["day"])
        rejected = cleaning.rejected_lines(cleaning.parse_login_lines(batch, stamp), LOGIN_KIND)
        write_batch_partitions(rejected, f"{output}/rejected", batch_id, ["day"])

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def ingested_logins(spark: SparkSession, output: str) -> DataFrame:
    """The cleaned logins written so far by ``ingest_logins_stream``."""
    ddl = schemas.TABLE_DDL["ingest_logins"] + ", batch_id bigint"
    return spark.read.schema(ddl).option("basePath", f"{output}/logins").parquet(f"{output}/logins").select(*cleaning.LOGIN_COLUMNS)


def run_login_ingest(spark: SparkSession, landing: str, ip_range_lines: DataFrame, output: str, checkpoint: str, **kw) -> DataFrame:
    run_until_caught_up(ingest_logins_stream(spark, landing, ip_range_lines, output, checkpoint, **kw))
    return ingested_logins(spark, output)
