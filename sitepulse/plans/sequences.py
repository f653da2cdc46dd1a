"""What follows what: working sessions, city jumps and actions before timeouts.

These need log rows in order of time, within one user or site. A busy user or
site can hold a large part of all rows, so no window orders all rows of one:
windows run within periods of fixed length, and what reaches across a border
is either carried into the next period or joined up afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.constants import ACTION_KIND, LOGIN_KIND, TIMEOUT_KIND, UNKNOWN_CITY
from sitepulse.functions.fields import epoch_millis
from sitepulse.plans.analytics import union_all

HALF_HOUR_MS = 30 * 60 * 1000
HOUR_MS = 2 * HALF_HOUR_MS


def _period(length_ms: int):
    return F.floor(F.col("_ms") / F.lit(length_ms))


def _merge_spans(spans: DataFrame, keys: list[str], gap_ms: int, counts: list[str]) -> DataFrame:
    """Join up spans (``_start``, ``_end``) of equal keys that lie at most ``gap_ms`` apart.

    Spans of one key may overlap.
    """
    ordered = Window.partitionBy(*keys).orderBy("_start", "_end")
    ended = F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("_start") - ended > gap_ms, F.lit(True))
    numbered = spans.withColumn("_new", starts.cast("int")).withColumn("_session", F.sum("_new").over(ordered))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), *[F.sum(c).alias(c) for c in counts]
    ).drop("_session")


SESSION_COUNTS = {LOGIN_KIND: "logins", ACTION_KIND: "actions", TIMEOUT_KIND: "timeouts"}


def session_rows(logins: DataFrame, actions: DataFrame, errors: DataFrame) -> DataFrame:
    """The rows of the three cleaned tables that belong to a session: user, site, time and one count each.

    Rows without a user, a site or a whole-number timestamp belong to none.
    """
    frames = {LOGIN_KIND: logins, ACTION_KIND: actions, TIMEOUT_KIND: errors}
    rows = union_all(
        [
            frame.select(
                "user_name", "site_domain", epoch_millis(F.col("timestamp")).alias("_ms"),
                *[F.lit(int(k == kind)).cast("bigint").alias(c) for k, c in SESSION_COUNTS.items()],
            )
            for kind, frame in frames.items()
        ]
    )
    return rows.where(F.col("_ms").isNotNull() & (F.col("user_name") != "") & ~F.col("site_domain").isin("", "null"))


def session_spans(rows: DataFrame, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Sessions (``_start``, ``_end`` and counts) of ``session_rows``.

    Rows are first merged within each hour, which leaves a few spans per hour,
    and then across hours.
    """
    names = list(SESSION_COUNTS.values())
    moments = rows.groupBy("user_name", "site_domain", "_ms").agg(*[F.sum(c).alias(c) for c in names])
    spans = moments.select(
        "user_name", "site_domain", _period(HOUR_MS).alias("_hour"), F.col("_ms").alias("_start"), F.col("_ms").alias("_end"), *names
    )
    hourly = _merge_spans(spans, ["user_name", "site_domain", "_hour"], gap_ms, names)
    return merge_sessions(hourly.drop("_hour"), gap_ms)


def merge_sessions(spans: DataFrame, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Join up sessions of one user and site that a pause of at most ``gap_ms`` parts."""
    return _merge_spans(spans, ["user_name", "site_domain"], gap_ms, list(SESSION_COUNTS.values()))


def session_table(spans: DataFrame) -> DataFrame:
    times = [F.timestamp_millis("_start").alias("session_start"), F.timestamp_millis("_end").alias("session_end")]
    return spans.select("user_name", "site_domain", *times, *SESSION_COUNTS.values())


def editor_sessions(logins: DataFrame, actions: DataFrame, errors: DataFrame, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Working sessions per user and site; a pause longer than ``gap_ms`` ends one."""
    return session_table(session_spans(session_rows(logins, actions, errors), gap_ms))


def login_city_jumps(logins: DataFrame, within_ms: int = HOUR_MS) -> DataFrame:
    """Neighbouring logins of one user from different cities, at most ``within_ms`` apart.

    Each login also stands, as a copy, in the period after its own, so that the
    first login of a period finds the one before it.
    """
    seen = (
        logins.select("user_name", "city", epoch_millis(F.col("timestamp")).alias("_ms"))
        .where(F.col("_ms").isNotNull() & (F.col("user_name") != "") & ~F.col("city").isin("", UNKNOWN_CITY))
        .distinct()
    )
    placed = seen.select("*", F.posexplode(F.array(_period(within_ms), _period(within_ms) + 1)).alias("_copy", "_period"))
    ordered = Window.partitionBy("user_name", "_period").orderBy("_ms", "city")
    return (
        placed.withColumn("_from", F.lag(F.struct("_ms", "city")).over(ordered))
        .withColumn("gap_ms", F.col("_ms") - F.col("_from._ms"))
        .where((F.col("_copy") == 0) & (F.col("city") != F.col("_from.city")) & (F.col("gap_ms") <= within_ms))
        .select(
            "user_name",
            F.timestamp_millis(F.col("_from._ms")).alias("from_time"),
            F.col("_from.city").alias("from_city"),
            F.timestamp_millis("_ms").alias("to_time"),
            F.col("city").alias("to_city"),
            "gap_ms",
        )
    )


def actions_before_timeouts(actions: DataFrame, errors: DataFrame, within_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Per editor method, its calls and the page timeouts that it came right before.

    A timeout belongs to the latest action on its site up to ``within_ms``
    earlier; of several at that moment, to the smallest method name. Timeouts
    without one are counted under a NULL method. ``sites`` are those of the
    timeouts. Calls are summed per moment first, and each also stands, uncounted,
    in the period after its own.
    """
    rows = union_all(
        [
            actions.select("site_domain", "timestamp", "method_name", F.lit(False).alias("_timeout")),
            errors.select("site_domain", "timestamp", F.lit(None).cast("string").alias("method_name"), F.lit(True).alias("_timeout")),
        ]
    ).withColumn("_ms", epoch_millis(F.col("timestamp")))
    moments = rows.groupBy("site_domain", "_ms", "method_name", "_timeout").agg(F.count(F.lit(1)).alias("_rows"))
    period = _period(within_ms)
    periods = F.when(F.col("_timeout") | F.col("_ms").isNull(), F.array(period)).otherwise(F.array(period, period + 1))
    placed = moments.select("*", F.posexplode(periods).alias("_copy", "_period"))
    # At one moment the smallest method comes last of the actions, and timeouts after it.
    ordered = (
        Window.partitionBy("site_domain", "_period")
        .orderBy("_ms", "_timeout", F.desc("method_name"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    action = F.when(~F.col("_timeout") & F.col("_ms").isNotNull(), F.struct("_ms", "method_name"))
    matched = placed.withColumn("_before", F.last(action, ignorenulls=True).over(ordered)).where("_copy = 0")
    near = F.col("_ms") - F.col("_before._ms") <= within_ms
    method = F.when(~F.col("_timeout"), F.col("method_name")).when(near, F.col("_before.method_name"))
    per_site = matched.groupBy(method.alias("method_name"), "site_domain").agg(
        F.sum(F.when(F.col("_timeout"), 0).otherwise(F.col("_rows"))).alias("actions"),
        F.sum(F.when(F.col("_timeout"), F.col("_rows")).otherwise(0)).alias("timeouts"),
    )
    return (
        per_site.groupBy("method_name")
        .agg(F.sum("actions").alias("actions"), F.sum("timeouts").alias("timeouts"), F.count_if(F.col("timeouts") > 0).alias("sites"))
        .withColumn("timeouts_per_action", F.col("timeouts") / F.nullif(F.col("actions"), F.lit(0)))
    )
