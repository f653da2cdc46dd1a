"""Fact tables derived from the cleaned logs, and the page-deletion history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.constants import DELETE_PAGE_METHOD, DISPLAY_SECOND_FORMAT, SLOW_LOAD_MS
from sitepulse.functions.fields import display_time, page_name
from sitepulse.plans.cleaning import ACTION_COLUMNS, ERROR_COLUMNS, LOGIN_COLUMNS

LOGIN_FACT_COLUMNS = [c for c in LOGIN_COLUMNS if c not in ("process_timestamp", "day")] + ["load_time_mark", "day"]
ACTION_FACT_COLUMNS = [c for c in ACTION_COLUMNS if c != "process_timestamp"]
ERROR_FACT_COLUMNS = [c for c in ERROR_COLUMNS if c != "process_timestamp"]
DELETION_COLUMNS = [
    "timestamp", "browser_type", "browser_version", "ip", "user_name", "site_id", "channel", "site_domain",
    "site_create_name", "page_name", "method_time", "delete_time", "day",
]


def load_time_mark(load_time):
    """0 for no load time, 1 below the slow threshold (negatives too), else 2."""
    return F.when(load_time == 0, F.lit(0)).when(load_time < SLOW_LOAD_MS, F.lit(1)).otherwise(F.lit(2))


def build_login_facts(logins: DataFrame) -> DataFrame:
    return logins.withColumn("load_time_mark", load_time_mark(F.col("load_time"))).select(*LOGIN_FACT_COLUMNS)


def build_action_facts(actions: DataFrame) -> DataFrame:
    return actions.select(*ACTION_FACT_COLUMNS)


def build_error_facts(errors: DataFrame) -> DataFrame:
    return errors.select(*ERROR_FACT_COLUMNS)


def build_page_deletions(action_facts: DataFrame) -> DataFrame:
    """Every call of the page-deletion method, with page name and display time."""
    return (
        action_facts.where(F.col("method_name") == DELETE_PAGE_METHOD)
        .withColumn("page_name", page_name(F.col("method_params")))
        .withColumn("delete_time", display_time(F.col("timestamp"), DISPLAY_SECOND_FORMAT))
        .select(*DELETION_COLUMNS)
    )
