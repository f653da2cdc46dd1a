"""Everything that happened on a site, stored so that one site is found without reading the others.

Events of a month are sorted by site over all files, so each file holds a short range of
sites, and every file has a filter of the sites in it. A look-up reads the files whose
range and filter have the site. A busy site is spread over several files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.constants import ACTION_KIND, LOGIN_KIND, TIMEOUT_KIND
from sitepulse.functions.fields import epoch_millis, month_of_day
from sitepulse.plans.analytics import page_load_duration, union_all
from sitepulse.warehouse import Warehouse

EVENTS_TABLE = "site_events"
TIMELINE_COLUMNS = ["event_time", "kind", "activity", "duration_ms", "day", "channel", "user_name", "ip"]
EVENTS_DDL = (
    "site_domain string, event_time timestamp, kind string, activity string, duration_ms bigint, day string, channel string, "
    "user_name string, ip string, month string"
)


def site_events(logins: DataFrame, actions: DataFrame, timeouts: DataFrame) -> DataFrame:
    """The rows of the three cleaned tables in one shape, repeats included."""

    def events(frame: DataFrame, kind: str, activity: str, duration: Column) -> DataFrame:
        time = F.timestamp_millis(epoch_millis(F.col("timestamp"))).alias("event_time")
        told = [F.lit(kind).alias("kind"), F.col(activity).alias("activity"), duration.alias("duration_ms")]
        return frame.select("site_domain", time, *told, "day", "channel", "user_name", "ip", month_of_day(F.col("day")).alias("month"))

    return union_all(
        [
            events(logins, LOGIN_KIND, "login_method", F.col("load_time")),
            events(actions, ACTION_KIND, "method_name", F.col("method_time")),
            events(timeouts, TIMEOUT_KIND, "page_link", page_load_duration(F.col("error_info"))),
        ]
    )


def store_events(wh: Warehouse, events: DataFrame, months: Iterable[str] | None = None) -> None:
    """Store the events of ``months``, or of all months among them, in place of earlier ones."""
    if months is not None:
        events = events.where(F.col("month").isin(sorted(set(months))))
    order = ["month", "site_domain", "event_time"]
    (
        events.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.bloom.filter.enabled#site_domain", "true")
        .partitionBy("month")
        .parquet(wh.path(EVENTS_TABLE))
    )


def site_timeline(wh: Warehouse, site_domain: str) -> DataFrame:
    """All stored events of exactly this site; none for an unknown one."""
    return wh.read(EVENTS_TABLE, EVENTS_DDL).where(F.col("site_domain") == site_domain).select(*TIMELINE_COLUMNS)
