"""The site registry, the daily site list and new-site counts.

A site is identified by its exact ``site_domain`` across channels. It is
registered on the first day it logs in, unless a registry row dated before
that day already holds it, with the user, IP, city and channel of its
earliest login that day.

All functions take any set of days at once. For days processed in order,
the set-based result equals a day-by-day run: a site's first login day is
the only day on which it can be new, because after it the site is in the
registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.constants import DISPLAY_MINUTE_FORMAT
from sitepulse.functions.fields import display_time, month_of_day
from sitepulse.operators.merge import merge_snapshot
from sitepulse.operators.per_key import first_per_key, latest_per_key

REGISTRY_COLUMNS = ["user_name", "ip", "city", "channel", "site_domain", "day"]
SITE_LIST_COLUMNS = [
    "channel", "site_domain", "site_create_name", "load_time_mark", "load_error_mark", "browser_type",
    "browser_version", "page_num", "backup_num", "last_login", "theme", "start_date", "day",
]
NEW_SITE_COUNT_COLUMNS = ["channel", "month", "site_count_day", "day"]

# Columns copied from a site's latest login of the day, in site-list order;
# they also break ties between logins with the same timestamp.
_LATEST_COPIED = [
    "channel", "site_create_name", "load_time_mark", "browser_type", "browser_version", "page_num", "backup_num", "theme",
]


def register_new_sites(logins: DataFrame, registry: DataFrame) -> DataFrame:
    """Registrations for the days of ``logins``.

    ``registry`` holds the registry rows known before those days (at least
    ``site_domain`` and ``day``). The earliest login is the smallest
    ``(day, timestamp)``; ties go to user_name, ip, city, channel ascending,
    NULLs last.
    """
    order = ["day", "timestamp", "user_name", "ip", "city", "channel"]
    first = first_per_key(logins, ["site_domain"], order, ["day", "user_name", "ip", "city", "channel"])
    seen = registry.select(F.col("site_domain").alias("_seen_domain"), F.col("day").alias("_seen_day"))
    cond = (F.col("site_domain") == F.col("_seen_domain")) & (F.col("_seen_day") < F.col("day"))
    return first.join(seen, cond, "left_anti").select(*REGISTRY_COLUMNS)


def count_new_sites(registrations: DataFrame) -> DataFrame:
    """Registrations per day and channel; no row where there are none."""
    return (
        registrations.groupBy("day", "channel")
        .agg(F.count(F.lit(1)).alias("site_count_day"))
        .withColumn("month", month_of_day(F.col("day")))
        .select(*NEW_SITE_COUNT_COLUMNS)
    )


def latest_logins(login_facts: DataFrame) -> DataFrame:
    """Each site's latest login per day with the columns the site list copies."""
    return latest_per_key(
        login_facts, ["day", "site_domain"], "timestamp", _LATEST_COPIED, ["timestamp"] + _LATEST_COPIED
    )


def build_site_list(
    login_facts: DataFrame,
    error_facts: DataFrame,
    registry: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Per day, every site that logged in, from its latest login of the day.

    ``load_error_mark`` is 1 when the site had a page timeout that day in any
    channel. ``start_date`` is the day of each registry row of the site dated
    on or before the day, so a site registered twice has two rows.
    ``existing`` is the stored site list of the same days; it is merged in,
    keyed on day, site and start date, with non-null new values winning.
    """
    latest = latest_logins(login_facts)
    errors = error_facts.select("day", "site_domain").distinct().withColumn("_error", F.lit(1))
    flagged = latest.join(errors, ["day", "site_domain"], "left").withColumn(
        "load_error_mark", F.coalesce(F.col("_error"), F.lit(0))
    )
    fresh = (
        _with_start_dates(flagged, registry)
        .withColumn("last_login", display_time(F.col("timestamp"), DISPLAY_MINUTE_FORMAT))
        .select(*SITE_LIST_COLUMNS)
    )
    return fresh if existing is None else merge_site_list(existing, fresh)


def merge_site_list(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored site list with the rows of ``fresh``, per column a non-null new value winning."""
    keys = ["day", "site_domain", "start_date"]
    others = [c for c in SITE_LIST_COLUMNS if c not in keys]
    return merge_snapshot(existing, fresh, keys, others).select(*SITE_LIST_COLUMNS)


def redate_site_list(site_list: DataFrame, registry: DataFrame) -> DataFrame:
    """``site_list`` with the start dates that ``registry`` gives now; a site has one row per registration."""
    once = site_list.drop("start_date").dropDuplicates(["day", "site_domain"])
    return _with_start_dates(once, registry).select(*SITE_LIST_COLUMNS)


def _with_start_dates(sites: DataFrame, registry: DataFrame) -> DataFrame:
    starts = registry.select(F.col("site_domain").alias("_r_domain"), F.col("day").alias("start_date"))
    return sites.join(starts, (F.col("site_domain") == F.col("_r_domain")) & (F.col("start_date") <= F.col("day")), "left")
