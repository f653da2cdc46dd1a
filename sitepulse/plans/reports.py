"""Daily and monthly channel reports.

Every report attaches channel names with a left join on the exact channel
code: an unknown code keeps its row with a NULL name, and a code listed
twice in the dimension doubles its rows. The dimension is small and is
broadcast behind a checked row bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.constants import DISPLAY_MINUTE_FORMAT, RESOURCE_KEYS
from sitepulse.functions.fields import day_to_date, date_to_day, display_time, month_of_day
from sitepulse.sources.snapshots import COUNT_COLUMNS

NEW_SITES_BY_CITY_COLUMNS = ["channel", "channel_name", "city", "user_dis_count", "day"]
SITE_ERRORS_COLUMNS = ["channel", "channel_name", "site_domain", "page_link", "error_info", "error_time", "day"]
PAGE_DELETIONS_COLUMNS = ["channel", "channel_name", "site_domain", "page_name", "delete_time", "day"]
DAILY_ACTIVITY_COLUMNS = ["channel", "channel_name", "month", "activity_count_day", "day"]
DAILY_FAULT_RATE_COLUMNS = ["channel", "channel_name", "month", "error_cnt", "operate_cnt", "fault_rate_day", "day"]
DAILY_SITE_TOTAL_COLUMNS = ["channel", "channel_name", "month", "site_count_day", "day"]
SITE_LIST_REPORT_COLUMNS = [
    "channel", "channel_name", "site_domain", "site_create_name", "load_time_mark", "load_error_mark", "browser_type",
    "browser_version", "page_num", "backup_num", "last_login", "theme", "start_date", "day",
]
MONTHLY_SITE_TOTAL_COLUMNS = ["channel", "channel_name", "site_count_mth", "month"]
MONTHLY_ACTIVITY_COLUMNS = ["channel", "channel_name", "activity_count_mth", "month"]
MONTHLY_FAULT_RATE_COLUMNS = ["channel", "channel_name", "fault_rate_mth", "month"]
RESOURCE_SHARE_COLUMNS = [
    "operation_info", "unitcountnum", "contentgroupcountnum", "contentcountnum", "appgroupcountnum", "sitetmplcountnum",
    "unitcountrate", "contentgroupcountrate", "contentcountrate", "appgroupcountrate", "sitetmplcountrate", "month",
]


def channel_names(channels: DataFrame) -> DataFrame:
    """The ``(channel, channel_name)`` pairs of the dimension."""
    return channels.select("channel", "channel_name")


def with_channel_names(frame: DataFrame, names: DataFrame, columns: list[str]) -> DataFrame:
    return frame.join(names, "channel", "left").select(*columns)


def report_new_sites_by_city(registrations: DataFrame, names: DataFrame) -> DataFrame:
    counts = registrations.groupBy("day", "channel", "city").agg(F.count(F.lit(1)).alias("user_dis_count"))
    return with_channel_names(counts, names, NEW_SITES_BY_CITY_COLUMNS)


def report_site_errors(error_facts: DataFrame, names: DataFrame) -> DataFrame:
    rows = error_facts.withColumn("error_time", display_time(F.col("timestamp"), DISPLAY_MINUTE_FORMAT))
    return with_channel_names(rows, names, SITE_ERRORS_COLUMNS)


def report_page_deletions(deletions: DataFrame, names: DataFrame) -> DataFrame:
    return with_channel_names(deletions, names, PAGE_DELETIONS_COLUMNS)


def report_daily_activity(active: DataFrame, names: DataFrame) -> DataFrame:
    return with_channel_names(active, names, DAILY_ACTIVITY_COLUMNS)


def report_daily_fault_rate(rates: DataFrame, names: DataFrame) -> DataFrame:
    return with_channel_names(rates, names, DAILY_FAULT_RATE_COLUMNS)


def report_site_list(site_list: DataFrame, names: DataFrame) -> DataFrame:
    return with_channel_names(site_list, names, SITE_LIST_REPORT_COLUMNS)


def cumulative_site_totals(counts: DataFrame, run_days: DataFrame) -> DataFrame:
    """Cumulative registrations per channel on each run day.

    ``counts`` holds ``(day, channel, month, site_count_day)`` for every day up
    to the last run day (earlier history included); ``run_days`` holds the
    ``day`` values to report. A channel appears on every run day from its
    first registration on; ``month`` is the latest month with a registration,
    so it can lag the day.

    The calendar is built per channel with ``sequence`` from its first day
    and restricted to report and count days by an equi-join; the running sum
    is a window per channel over that small aggregated calendar.
    """
    last_day = run_days.agg(F.max("day")).scalar()
    days = run_days.select("day").unionByName(counts.select("day")).distinct()
    firsts = counts.groupBy("channel").agg(F.min("day").alias("_first"))
    first_date = day_to_date(F.col("_first"))
    calendar = (
        firsts.select("channel", F.explode(F.sequence(first_date, F.greatest(first_date, day_to_date(last_day)))).alias("_date"))
        .select("channel", date_to_day(F.col("_date")).alias("day"))
        .join(days, "day", "left_semi")
    )
    running = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (
        calendar.join(counts.select("day", "channel", "month", "site_count_day"), ["day", "channel"], "left")
        .withColumn("site_total", F.sum(F.coalesce(F.col("site_count_day"), F.lit(0))).over(running))
        .withColumn("latest_month", F.max("month").over(running))
    )
    return totals.join(run_days.select("day").distinct(), "day", "left_semi").select(
        "channel", F.col("latest_month").alias("month"), F.col("site_total").alias("site_count_day"), "day"
    )


def report_daily_site_total(totals: DataFrame, names: DataFrame) -> DataFrame:
    return with_channel_names(totals, names, DAILY_SITE_TOTAL_COLUMNS)


def last_run_day_per_month(run_days: DataFrame) -> DataFrame:
    return run_days.groupBy(month_of_day(F.col("day")).alias("month")).agg(F.max("day").alias("day"))


def report_monthly_site_total(daily_totals: DataFrame, run_days: DataFrame) -> DataFrame:
    """The cumulative report of each month's last run day, summed per name.

    A code listed twice under one name counts twice; NULL names form their
    own group.
    """
    last = last_run_day_per_month(run_days)
    return (
        daily_totals.drop("month")
        .join(last, "day", "inner")
        .groupBy("month", "channel", "channel_name")
        .agg(F.sum("site_count_day").alias("site_count_mth"))
        .select(*MONTHLY_SITE_TOTAL_COLUMNS)
    )


def report_monthly_activity(daily_activity: DataFrame) -> DataFrame:
    """Mean daily active sites, truncated toward zero; missing days do not count."""
    return (
        daily_activity.groupBy(month_of_day(F.col("day")).alias("month"), "channel", "channel_name")
        .agg(F.avg("activity_count_day").cast("bigint").alias("activity_count_mth"))
        .select(*MONTHLY_ACTIVITY_COLUMNS)
    )


def report_monthly_fault_rate(daily_rates: DataFrame) -> DataFrame:
    """Mean of the daily fault rates (not a pooled ratio); missing days do not count."""
    return (
        daily_rates.groupBy(month_of_day(F.col("day")).alias("month"), "channel", "channel_name")
        .agg(F.avg("fault_rate_day").alias("fault_rate_mth"))
        .select(*MONTHLY_FAULT_RATE_COLUMNS)
    )


def report_resource_shares(parsed_snapshots: DataFrame) -> DataFrame:
    """Accepted documents with their five counts and each count's share.

    All shares are NULL when the counts sum to zero.
    """
    accepted = parsed_snapshots.where(F.col("reject_reason").isNull())
    total = None
    for c in COUNT_COLUMNS:
        total = F.col(c) if total is None else F.try_add(total, F.col(c))
    nums = [k.lower() + "num" for k in RESOURCE_KEYS]
    rates = [k.lower() + "rate" for k in RESOURCE_KEYS]
    return accepted.select(
        F.col("payload").alias("operation_info"),
        *[F.col(c).alias(n) for c, n in zip(COUNT_COLUMNS, nums)],
        *[F.try_divide(F.col(c).cast("double"), total.cast("double")).alias(r) for c, r in zip(COUNT_COLUMNS, rates)],
        "month",
    ).select(*RESOURCE_SHARE_COLUMNS)
