"""Stored summaries that tell how channels were used over any range of days.

Per day and channel the warehouse keeps a bitmap of the sites that logged in and a
quantile sketch of their load times. Both merge: the bitmaps of several days give the
exact number of distinct sites, the sketches close quantiles, and the logs are not read
again. For the bitmaps every site has a number, which it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.fields import date_to_day, day_to_date
from sitepulse.warehouse import Warehouse

SITES_TABLE, BITMAPS_TABLE, LOAD_TIMES_TABLE = "usage_sites", "usage_site_bitmaps", "usage_load_times"
SITES_DDL = "site_domain string, number bigint"
BITMAPS_DDL = "channel string, bucket bigint, sites binary, day string"
LOAD_TIMES_DDL = "channel string, logins bigint, load_times binary, day string"
# Sites are numbered in so many parts at once; each part uses every NUMBERING_PARTS-th number.
NUMBERING_PARTS = 256
# Values kept by a quantile sketch: a rank error of about 0.25%, and none for groups up to this size.
SKETCH_VALUES = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _number_new_sites(wh: Warehouse, login_facts: DataFrame) -> None:
    """Give the sites that have no number yet the next free ones."""
    known = wh.read(SITES_TABLE, SITES_DDL)
    part = F.pmod(F.hash("site_domain"), F.lit(NUMBERING_PARTS)).cast("bigint").alias("part")
    fresh = login_facts.where("site_domain is not null").select("site_domain").distinct().join(known, "site_domain", "left_anti")
    last = known.groupBy((F.col("number") % NUMBERING_PARTS).alias("part")).agg(F.max("number").alias("last"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("site_domain"))
    numbered = fresh.select("site_domain", part).withColumn("place", place).join(last, "part", "left")
    number = F.coalesce("last", F.col("part") - NUMBERING_PARTS) + F.col("place") * NUMBERING_PARTS
    numbered.select("site_domain", number.alias("number")).write.mode("append").parquet(wh.path(SITES_TABLE))


def store_usage(wh: Warehouse, login_facts: DataFrame) -> None:
    """Summarize the days of ``login_facts`` and store them, replacing earlier summaries of those days."""
    _number_new_sites(wh, login_facts)
    days = [row["day"] for row in login_facts.select("day").distinct().collect()]
    sites = login_facts.select("day", "channel", "site_domain").distinct().join(wh.read(SITES_TABLE, SITES_DDL), "site_domain")
    bitmaps = sites.groupBy("day", "channel", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("sites")
    )
    wh.replace_partitions(bitmaps, BITMAPS_TABLE, days, BITMAPS_DDL, "day")
    load_times = login_facts.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("logins"), F.kll_sketch_agg_bigint("load_time", F.lit(SKETCH_VALUES)).alias("load_times")
    )
    wh.replace_partitions(load_times, LOAD_TIMES_TABLE, days, LOAD_TIMES_DDL, "day")


def usage_of_ranges(wh: Warehouse, ranges: DataFrame) -> DataFrame:
    """Logins, distinct active sites and load-time quantiles per channel for ``ranges`` (from_day, to_day).

    Both days are included and may lie outside the stored ones. Reads the stored
    summaries only. A range without logins of a channel gives no row for it.
    """
    dates = F.sequence(day_to_date(F.col("from_day")), day_to_date(F.col("to_day")))
    days = ranges.select("from_day", "to_day", F.explode(dates).alias("date")).withColumn("day", date_to_day(F.col("date"))).drop("date")
    keys = ["channel", "from_day", "to_day"]
    bitmaps = wh.read(BITMAPS_TABLE, BITMAPS_DDL).join(days, "day").groupBy(*keys, "bucket").agg(F.bitmap_or_agg("sites").alias("sites"))
    sites = bitmaps.groupBy(*keys).agg(F.sum(F.bitmap_count("sites")).alias("active_sites"))
    load_times = wh.read(LOAD_TIMES_TABLE, LOAD_TIMES_DDL).join(days, "day").groupBy(*keys).agg(
        F.sum("logins").alias("logins"), F.kll_merge_agg_bigint("load_times").alias("load_times")
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("load_times", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    sites = sites.withColumnRenamed("channel", "_channel")
    same = F.col("channel").eqNullSafe(F.col("_channel"))
    joined = load_times.alias("t").join(sites.alias("s"), same & F.expr("t.from_day = s.from_day and t.to_day = s.to_day"), "left")
    return joined.select("channel", "t.from_day", "t.to_day", "logins", F.coalesce("active_sites", F.lit(0)).alias("active_sites"), *quantiles)


def trailing_ranges(days: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """(from_day, to_day): for each calendar day from the first to the last of ``days``, the last 7 and 30 days up to it."""
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence(day_to_date(F.col("first")), day_to_date(F.col("last")))).alias("date"))
    length = F.explode(F.array(*[F.lit(n) for n in lengths]))
    return dates.select("date", length.alias("length")).select(
        date_to_day(F.date_sub("date", F.col("length") - 1)).alias("from_day"), date_to_day(F.col("date")).alias("to_day")
    )
