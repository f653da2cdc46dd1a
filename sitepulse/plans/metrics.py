"""Daily per-channel metrics: active sites and fault rates.

Distinct counts are written as a distinct projection followed by a count,
so Spark deduplicates partially on the map side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.fields import month_of_day

ACTIVE_SITE_COLUMNS = ["channel", "month", "activity_count_day", "day"]
FAULT_RATE_COLUMNS = ["channel", "month", "error_cnt", "operate_cnt", "fault_rate_day", "day"]


def distinct_sites(facts: DataFrame, name: str) -> DataFrame:
    """Number of distinct exact site domains per day and channel."""
    return (
        facts.select("day", "channel", "site_domain")
        .distinct()
        .groupBy("day", "channel")
        .agg(F.count(F.lit(1)).alias(name))
    )


def count_active_sites(login_facts: DataFrame) -> DataFrame:
    return (
        distinct_sites(login_facts, "activity_count_day")
        .withColumn("month", month_of_day(F.col("day")))
        .select(*ACTIVE_SITE_COLUMNS)
    )


def fault_rates_from_counts(operated: DataFrame, errored: DataFrame) -> DataFrame:
    """Join per-channel distinct-site counts of actions and errors into rates.

    Driven by the action side: a channel-day with timeouts but no actions has
    no row, and one without timeouts has an error count of 0. The rate is not
    clamped and can exceed 1.
    """
    return (
        operated.join(errored, ["day", "channel"], "left")
        .withColumn("error_cnt", F.coalesce(F.col("error_cnt"), F.lit(0).cast("bigint")))
        .withColumn("fault_rate_day", F.try_divide(F.col("error_cnt").cast("double"), F.col("operate_cnt").cast("double")))
        .withColumn("month", month_of_day(F.col("day")))
        .select(*FAULT_RATE_COLUMNS)
    )


def compute_fault_rates(action_facts: DataFrame, error_facts: DataFrame) -> DataFrame:
    return fault_rates_from_counts(distinct_sites(action_facts, "operate_cnt"), distinct_sites(error_facts, "error_cnt"))
