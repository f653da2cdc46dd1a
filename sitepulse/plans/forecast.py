"""A forecast of each channel's daily active sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.fields import date_to_day, day_to_date

HORIZON = 14
# Whole weeks, so that every weekday counts equally often: the recent ones, and as many before them to see the trend.
RECENT = 14


def forecast_active_sites(active_sites: DataFrame, known_to: str, horizon: int = HORIZON) -> DataFrame:
    """(known_to, channel, day, expected_sites) for the ``horizon`` days after ``known_to``.

    A channel's mean over the last two weeks, times the growth since the two weeks
    before and the part that each weekday has. Growth and weekdays are those of all
    channels together, which are steadier than one. Days without a row count as 0. With
    less than four weeks of history there is neither growth nor rhythm. Rows after
    ``known_to`` play no part. Every channel seen until then has a forecast.
    """
    last = day_to_date(F.lit(known_to))
    known = active_sites.where(F.col("day") <= known_to).select("channel", day_to_date(F.col("day")).alias("date"), "activity_count_day")
    age, sites = F.date_diff(last, F.col("date")), F.col("activity_count_day")
    levels = known.groupBy("channel").agg(F.coalesce(F.sum(F.when(age < RECENT, sites)), F.lit(0)).alias("recent"))
    # One row: all channels together.
    whole = known.agg(
        (F.max(age) + 1).alias("days"),
        F.coalesce(F.sum(F.when(age < RECENT, sites)), F.lit(0)).alias("now"),
        F.coalesce(F.sum(F.when((age >= RECENT) & (age < 2 * RECENT), sites)), F.lit(0)).alias("before"),
    )
    days, now, before = (whole.select(name).scalar() for name in ("days", "now", "before"))
    steady = (days >= 2 * RECENT) & (now > 0)
    weekdays = known.where(age < 2 * RECENT).groupBy(F.weekday("date").alias("weekday")).agg(F.sum(sites).alias("of_weekday"))

    dates = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon)))
    expected = levels.select("channel", (F.col("recent") / F.least(days, F.lit(RECENT))).alias("level"), dates.alias("date"))
    expected = expected.withColumn("weekday", F.weekday("date")).join(weekdays, "weekday", "left")
    growth = F.when(steady, F.greatest(2 - before / now, F.lit(0.0))).otherwise(1.0)
    rhythm = F.when(steady, F.coalesce("of_weekday", F.lit(0)) * 7 / (now + before)).otherwise(1.0)
    sites = (F.col("level") * growth * rhythm).alias("expected_sites")
    return expected.select(F.lit(known_to).alias("known_to"), "channel", date_to_day(F.col("date")).alias("day"), sites)
