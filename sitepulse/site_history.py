"""The history of each site's attributes, so that any past day shows a site as it was then.

A period lasts from the first day on which a site is listed with certain attributes
to the day before it is listed with others. The stored table is partitioned by the day
that ended the period, so a new day writes the periods that it ends and the open ones,
and a look at one day reads only periods that ended later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.fields import date_to_day, day_to_date
from sitepulse.storage import ScratchTables
from sitepulse.warehouse import Warehouse

HISTORY_TABLE = "site_history"
ATTRIBUTES = ["channel", "site_create_name", "page_num", "backup_num", "theme"]
HISTORY_DDL = (
    "site_domain string, valid_from string, valid_to string, channel string, site_create_name string, "
    "page_num int, backup_num int, theme string, ended_by string"
)
OPEN = "open"


def _changed(over) -> Column:
    before = [F.lag(name).over(over) for name in ATTRIBUTES]
    return reduce(lambda a, b: a | b, [~F.col(name).eqNullSafe(old) for name, old in zip(ATTRIBUTES, before, strict=True)])


def _periods(listed: DataFrame) -> DataFrame:
    """Periods of equal attributes from rows of (site_domain, day, attributes), one per site and day."""
    by_day = Window.partitionBy("site_domain").orderBy("day")
    starts = listed.withColumn("_starts", F.lag("day").over(by_day).isNull() | _changed(by_day)).where("_starts")
    following = F.lead("day").over(by_day)
    return starts.select(
        "site_domain",
        F.col("day").alias("valid_from"),
        date_to_day(F.date_sub(day_to_date(following), 1)).alias("valid_to"),
        *ATTRIBUTES,
        F.coalesce(following, F.lit(OPEN)).alias("ended_by"),
    )


def add_to_history(wh: Warehouse, site_list: DataFrame) -> DataFrame:
    """Add the days of ``site_list`` to the stored history and return all of it.

    What the history says from the first of these days on is made anew, so
    ``site_list`` must hold every listed day from then on. A day may be added again,
    and a late one together with the days after it. Start dates do not count: a site
    that was registered twice has one set of attributes a day.
    """
    scratch = ScratchTables(wh.spark, "site-history")
    fresh = scratch.store(site_list.select("site_domain", "day", *ATTRIBUTES).dropDuplicates(["site_domain", "day"]))
    first = fresh.agg(F.min("day").alias("day")).first()["day"]
    history = wh.read(HISTORY_TABLE, HISTORY_DDL)
    if first is not None:
        # Periods that were open when the first of these days began.
        going_on = history.where((F.col("valid_from") < first) & (F.col("ended_by") >= first))  # "open" sorts behind every day
        points = going_on.select("site_domain", F.col("valid_from").alias("day"), *ATTRIBUTES)
        periods = scratch.store(_periods(points.unionByName(fresh)))
        ends = {row["ended_by"] for row in periods.select("ended_by").distinct().collect()}
        ends |= {end for end in wh.existing_partitions(HISTORY_TABLE, "ended_by") if end >= first}
        wh.replace_partitions(periods, HISTORY_TABLE, ends, HISTORY_DDL, "ended_by")
        scratch.drop(periods)
    scratch.drop(fresh)
    return wh.read(HISTORY_TABLE, HISTORY_DDL).drop("ended_by")


def sites_as_of(wh: Warehouse, day: str) -> DataFrame:
    """(site_domain, attributes) of every site known by ``day``, as they were on it."""
    valid = (F.col("ended_by") > day) & (F.col("valid_from") <= day)
    return wh.read(HISTORY_TABLE, HISTORY_DDL).where(valid).select("site_domain", *ATTRIBUTES)
