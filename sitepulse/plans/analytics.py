"""Operational and product analytics over the cleaned and derived tables.

Data-quality views (rejects, repeats, late lines, unknown cities, channel
codes), per-site and per-user profiles, daily mixes, dashboards, cohorts and
anomaly flags. All are aggregations or joins of aggregated rows; windows are
used only over per-site or per-channel day sequences, whose length is bounded
by the calendar rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sitepulse.constants import ACTION_KIND, LOGIN_KIND, TIMEOUT_KIND, UNKNOWN_CITY
from sitepulse.functions.fields import (
    date_to_day,
    day_to_date,
    epoch_millis,
    is_json_object,
    split_fields,
    agent_tokens,
    browser_type,
    browser_version,
    month_of_day,
    utc_date_of_millis,
    utc_hour_of_millis,
)
from sitepulse.operators.per_key import first_per_key, latest_per_key


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# data quality ----------------------------------------------------------------

def reject_summary(parsed_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Input, accepted and rejected lines per kind and file day."""
    frames = [
        p.select(F.lit(kind).alias("kind"), "day", F.col("reason").isNull().alias("_ok"))
        for kind, p in parsed_by_kind.items()
    ]
    return (
        union_all(frames)
        .groupBy("kind", "day")
        .agg(F.count(F.lit(1)).alias("input_lines"), F.count_if("_ok").alias("accepted_lines"))
        .withColumn("rejected_lines", F.col("input_lines") - F.col("accepted_lines"))
    )


def duplicate_line_counts(tagged_lines: DataFrame) -> DataFrame:
    """Rows, distinct ``(file_name, line)`` pairs and repeats per kind and day.

    The first aggregation collapses repeats per exact line (partially, on the
    map side); the second counts per kind and day.
    """
    per_line = tagged_lines.groupBy("kind", "day", "file_name", "line").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_line.groupBy("kind", "day")
        .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines"))
    )


def late_line_report(cleaned_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Accepted lines whose own UTC date differs from their file day."""
    frames = [c.select(F.lit(k).alias("kind"), "day", "timestamp") for k, c in cleaned_by_kind.items()]
    ms = epoch_millis(F.col("timestamp"))
    lag = F.datediff(day_to_date(F.col("day")), utc_date_of_millis(ms))
    return (
        union_all(frames)
        .select("kind", "day", lag.alias("lag_days"))
        .where(F.col("lag_days").isNotNull() & (F.col("lag_days") != 0))
        .groupBy("kind", "day", "lag_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def unknown_city_rate(logins: DataFrame) -> DataFrame:
    return (
        logins.groupBy("day")
        .agg(F.count(F.lit(1)).alias("logins"), F.count_if(F.col("city") == UNKNOWN_CITY).alias("unknown"))
        .withColumn("unknown_share", F.col("unknown") / F.col("logins"))
    )


def unnamed_channels(cleaned: list[DataFrame], channels: DataFrame) -> DataFrame:
    """Channel codes with no dimension row, several rows, or several names."""
    logs = union_all([c.select("channel") for c in cleaned]).groupBy("channel").agg(F.count(F.lit(1)).alias("log_rows"))
    dims = channels.groupBy("channel").agg(
        F.count(F.lit(1)).alias("dim_rows"), F.count_distinct("channel_name").alias("distinct_names")
    )
    return (
        logs.join(dims, logs["channel"].eqNullSafe(dims["channel"]), "full_outer")
        .select(
            F.coalesce(logs["channel"], dims["channel"]).alias("channel"),
            F.coalesce(F.col("log_rows"), F.lit(0)).alias("log_rows"),
            F.coalesce(F.col("dim_rows"), F.lit(0)).alias("dim_rows"),
            F.coalesce(F.col("distinct_names"), F.lit(0)).alias("distinct_names"),
        )
        .where((F.col("dim_rows") != 1) | (F.col("distinct_names") != 1))
    )


def duplicate_registrations(registry: DataFrame) -> DataFrame:
    return (
        registry.groupBy("site_domain")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct("day").alias("_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("_days") >= 2)
        .select("site_domain", "registrations", "first_day", "last_day")
    )


def parse_user_agents(tagged_lines: DataFrame) -> DataFrame:
    """Browser type and version of every distinct user agent, as cleaning derives them."""
    fields = split_fields(F.col("line"))
    agents = tagged_lines.select(fields.alias("_f")).where(F.size("_f") >= 2).select(F.get("_f", 1).alias("agent")).distinct()
    tokens = agent_tokens(F.col("agent"))
    return agents.select(
        "agent",
        F.size(tokens).cast("int").alias("token_count"),
        browser_type(tokens).alias("browser_type"),
        browser_version(tokens).alias("browser_version"),
    )


# daily mixes -----------------------------------------------------------------

def browser_mix_daily(logins: DataFrame) -> DataFrame:
    return logins.groupBy("day", "browser_type", "browser_version").agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("site_domain").alias("sites")
    )


def load_time_marks_daily(login_facts: DataFrame) -> DataFrame:
    return login_facts.groupBy("day", "channel").agg(
        F.count_if(F.col("load_time_mark") == 0).alias("mark0"),
        F.count_if(F.col("load_time_mark") == 1).alias("mark1"),
        F.count_if(F.col("load_time_mark") == 2).alias("mark2"),
        F.avg("load_time").alias("avg_load_time"),
    )


def hourly_activity(cleaned_by_kind: dict[str, DataFrame]) -> DataFrame:
    frames = [c.select(F.lit(k).alias("kind"), "day", "timestamp") for k, c in cleaned_by_kind.items()]
    ms = epoch_millis(F.col("timestamp"))
    return (
        union_all(frames)
        .select("kind", "day", utc_hour_of_millis(ms).alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("day", "hour")
        .agg(
            F.count_if(F.col("kind") == LOGIN_KIND).alias("logins"),
            F.count_if(F.col("kind") == ACTION_KIND).alias("actions"),
            F.count_if(F.col("kind") == TIMEOUT_KIND).alias("timeouts"),
        )
    )


def method_usage_daily(action_facts: DataFrame) -> DataFrame:
    return action_facts.groupBy("day", "method_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("site_domain").alias("sites"),
        F.sum("method_time").alias("total_time"),
        F.max("method_time").alias("max_time"),
    )


# Timing marks are JSON integers; a long field reads NULL for quoted or fractional values.
_TIMING_SCHEMA = StructType([StructField("navigationStart", LongType()), StructField("loadEventEnd", LongType())])


def page_load_duration(error_info: Column) -> Column:
    """loadEventEnd minus navigationStart of the timing JSON, NULL if unusable."""
    doc = F.from_json(error_info, _TIMING_SCHEMA)
    return F.when(is_json_object(error_info), F.try_subtract(doc.getField("loadEventEnd"), doc.getField("navigationStart")))


def exact_lower_median(frame: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group, the smallest value v with at least half of the non-null values <= v.

    Values are first counted per ``(group, value)``, so the window that
    accumulates counts sees one row per distinct value, not one per input row.
    """
    counted = frame.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    ranked = counted.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(total))
    return ranked.where(F.col("_cum") * 2 >= F.col("_tot")).groupBy(*keys).agg(F.min(value).alias("median"))


def timeout_load_durations(error_facts: DataFrame) -> DataFrame:
    rows = error_facts.select("day", "channel", page_load_duration(F.col("error_info")).alias("duration"))
    stats = rows.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("timeouts"),
        F.count("duration").alias("parsed"),
        F.max("duration").alias("max_ms"),
    )
    median = exact_lower_median(rows, ["day", "channel"], "duration")
    return stats.join(median, ["day", "channel"], "left").select(
        "day", "channel", "timeouts", "parsed", F.col("median").alias("median_ms"), "max_ms"
    )


# Moments of loading a page, in order. Each but the first ends a phase that begins at the one before.
LOAD_MARKS = [
    "navigationStart", "fetchStart", "domainLookupEnd", "connectEnd", "responseStart", "domLoading", "domComplete", "loadEventEnd",
]


def timeout_load_phases(error_facts: DataFrame) -> DataFrame:
    """Per channel and phase of loading: the timeouts that have it, its mean length, and how often it was the longest.

    A mark that is missing, 0 or not a JSON integer was not reached; a phase needs both
    of its marks. Of equally long phases the earlier one counts as the longest.
    """
    marks = F.from_json("error_info", StructType([StructField(mark, LongType()) for mark in LOAD_MARKS]))
    rows = error_facts.select("channel", F.when(is_json_object(F.col("error_info")), marks).alias("marks"))

    def reached(mark: str) -> Column:
        return F.nullif(F.col("marks").getField(mark), F.lit(0).cast("bigint"))

    lengths = [F.try_subtract(reached(end), reached(begin)) for begin, end in zip(LOAD_MARKS, LOAD_MARKS[1:])]
    phases = F.array(*[F.struct(n.alias("ms"), F.lit(-i).alias("place"), F.lit(end).alias("phase")) for i, (n, end) in enumerate(zip(lengths, LOAD_MARKS[1:]))])
    had = rows.select("channel", F.filter(phases, lambda phase: phase["ms"].isNotNull()).alias("phases"))
    each = had.select("channel", F.array_max("phases").alias("longest"), F.explode("phases").alias("one"))
    return each.groupBy("channel", F.col("one.phase").alias("phase")).agg(
        F.count(F.lit(1)).alias("timeouts"), F.avg("one.ms").alias("mean_ms"), F.count_if(F.col("one.place") == F.col("longest.place")).alias("longest")
    )


def site_health_daily(login_facts: DataFrame, action_facts: DataFrame, error_facts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Per day and site: logins, slow logins, mean load time, actions, timeouts, timeouts per action, deletions.

    Each source is first reduced to one row per day and site (partial
    aggregation), then the reduced rows are joined, so a busy site adds no
    skew to the joins.
    """
    keys = ["day", "site_domain"]
    logins = login_facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(F.col("load_time_mark") == 2).alias("slow_logins"),
        F.avg("load_time").alias("avg_load_time"),
    )
    actions = action_facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("actions"))
    timeouts = error_facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("timeouts"))
    deleted = deletions.groupBy(*keys).agg(F.count(F.lit(1)).alias("deletions"))
    joined = logins.join(actions, keys, "full_outer").join(timeouts, keys, "full_outer").join(deleted, keys, "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "day",
        "site_domain",
        F.coalesce("logins", zero).alias("logins"),
        F.coalesce("slow_logins", zero).alias("slow_logins"),
        "avg_load_time",
        F.coalesce("actions", zero).alias("actions"),
        F.coalesce("timeouts", zero).alias("timeouts"),
        F.when(F.col("actions") > 0, F.coalesce("timeouts", zero) / F.col("actions")).alias("timeouts_per_action"),
        F.coalesce("deletions", zero).alias("deletions"),
    )


def login_methods_daily(logins: DataFrame) -> DataFrame:
    """Per day, channel and login method (password, SMS, QR scan, ...): logins, sites and users."""
    return logins.groupBy("day", "channel", "login_method").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("site_domain").alias("sites"),
        F.count_distinct("user_name").alias("users"),
    )


def logins_by_city_daily(logins: DataFrame) -> DataFrame:
    return logins.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("site_domain").alias("sites"),
        F.count_distinct("user_name").alias("users"),
    )


# per-site and per-user profiles -------------------------------------------------

def first_login_per_site(logins: DataFrame) -> DataFrame:
    cols = ["timestamp", "day", "user_name", "ip", "city", "channel"]
    return first_per_key(logins, ["site_domain"], cols, cols).select("site_domain", *cols)


def latest_login_per_site(login_facts: DataFrame) -> DataFrame:
    ties = ["channel", "user_name", "ip", "city", "load_time", "load_time_mark", "theme"]
    out = latest_per_key(login_facts, ["day", "site_domain"], "timestamp", ties, ["timestamp"] + ties)
    return out.select("day", "site_domain", "timestamp", *ties)


def site_first_last_seen(cleaned: list[DataFrame], registry: DataFrame) -> DataFrame:
    days = union_all([c.select("site_domain", "day") for c in cleaned])
    seen = days.groupBy("site_domain").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("day").alias("active_days")
    )
    registered = registry.groupBy("site_domain").agg(F.min("day").alias("registered_day"))
    return seen.join(registered, "site_domain", "left")


def _day_value(day: str | Column) -> Column:
    return day if isinstance(day, Column) else F.lit(day)


def inactive_sites(logins: DataFrame, registry: DataFrame, as_of: str | Column, window_days: int = 30) -> DataFrame:
    """Registered sites without a login in the ``window_days`` ending on ``as_of`` (a yyyyMMdd day)."""
    as_of = _day_value(as_of)
    end = day_to_date(as_of)
    start_day = date_to_day(F.date_sub(end, window_days - 1))
    recent = logins.where((F.col("day") >= start_day) & (F.col("day") <= as_of)).select("site_domain").distinct()
    registered = registry.groupBy("site_domain").agg(F.min("day").alias("registered_day"))
    last_login = logins.groupBy("site_domain").agg(F.max("day").alias("last_login_day"))
    return (
        registered.join(recent, "site_domain", "left_anti")
        .join(last_login, "site_domain", "left")
        .select("site_domain", "registered_day", "last_login_day")
    )


def top_sites_by_actions(action_facts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` domains with most actions; a top-k, planned as a per-partition take."""
    counts = (
        action_facts.where((F.col("site_domain") != "") & (F.col("site_domain") != "null"))
        .groupBy("site_domain")
        .agg(F.count(F.lit(1)).alias("actions"))
    )
    top = counts.orderBy(F.col("actions").desc(), F.col("site_domain").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("actions").desc(), F.col("site_domain").asc()))
    return top.select(rank.cast("int").alias("rank"), "site_domain", "actions")


def page_deletions_by_site(deletions: DataFrame) -> DataFrame:
    return deletions.groupBy("site_domain").agg(
        F.count(F.lit(1)).alias("deletions"),
        F.count_distinct("page_name").alias("named_pages"),
        F.count_if(F.col("page_name").isNull()).alias("unnamed"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def site_activity_profile(logins: DataFrame, actions: DataFrame, errors: DataFrame) -> DataFrame:
    kinds = union_all(
        [
            logins.select("site_domain", F.lit(LOGIN_KIND).alias("kind")),
            actions.select("site_domain", F.lit(ACTION_KIND).alias("kind")),
            errors.select("site_domain", F.lit(TIMEOUT_KIND).alias("kind")),
        ]
    )
    counts = kinds.groupBy("site_domain").agg(
        F.count_if(F.col("kind") == LOGIN_KIND).alias("logins"),
        F.count_if(F.col("kind") == ACTION_KIND).alias("actions"),
        F.count_if(F.col("kind") == TIMEOUT_KIND).alias("timeouts"),
    )
    latest = latest_per_key(
        logins.withColumn("_when", F.struct("day", "timestamp")), ["site_domain"], "_when", ["channel"], ["_when", "channel"]
    ).select("site_domain", F.col("channel").alias("latest_channel"))
    return counts.join(latest, "site_domain", "left").select(
        "site_domain",
        "logins",
        "actions",
        "timeouts",
        "latest_channel",
        F.when(F.col("actions") > 0, F.col("timeouts") / F.col("actions")).alias("errors_per_action"),
    )


def user_site_counts(logins: DataFrame) -> DataFrame:
    return logins.groupBy("user_name").agg(
        F.count_distinct("site_domain").alias("sites"),
        F.count_distinct("ip").alias("ips"),
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("day").alias("days"),
    )


def site_login_streaks(logins: DataFrame) -> DataFrame:
    """Longest run of consecutive login days per site (earliest among equals).

    Gaps and islands: within a site, consecutive days share ``day - rank``.
    The window orders the site's distinct days, at most one row per calendar day.
    """
    days = logins.select("site_domain", "day").distinct().withColumn("_date", day_to_date(F.col("day")))
    w = Window.partitionBy("site_domain").orderBy("_date")
    islands = days.withColumn("_island", F.date_sub(F.col("_date"), F.row_number().over(w)))
    runs = islands.groupBy("site_domain", "_island").agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start"))
    best = runs.groupBy("site_domain").agg(
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_best"),
        F.sum("_len").alias("login_days"),
    )
    return best.select(
        "site_domain",
        (-F.col("_best.neg_len")).cast("int").alias("streak_days"),
        F.col("_best.start").alias("streak_start"),
        F.col("login_days").cast("int").alias("login_days"),
    )


def fault_rate_anomalies(rates: DataFrame, baseline_rows: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Channel-days whose rate exceeds the mean of the previous rows by ``sigmas`` SDs."""
    w = Window.partitionBy("channel").orderBy("day").rowsBetween(-baseline_rows, -1)
    return (
        rates.select("day", "channel", "fault_rate_day")
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("baseline_mean", F.avg("fault_rate_day").over(w))
        .withColumn("baseline_sd", F.stddev_pop("fault_rate_day").over(w))
        .where((F.col("_n") == baseline_rows) & (F.col("fault_rate_day") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))
        .select("day", "channel", "fault_rate_day", "baseline_mean", "baseline_sd")
    )


# dashboards and cohorts ---------------------------------------------------------

def channel_daily_dashboard(active: DataFrame, new_counts: DataFrame, totals: DataFrame, rates: DataFrame) -> DataFrame:
    keys = ["day", "channel"]
    a = active.select(*keys, F.col("activity_count_day").alias("active_sites"))
    n = new_counts.select(*keys, F.col("site_count_day").alias("new_sites"))
    t = totals.select(*keys, F.col("site_count_day").alias("site_total"))
    r = rates.select(*keys, "error_cnt", "operate_cnt", "fault_rate_day")
    return (
        a.join(n, keys, "full_outer")
        .join(t, keys, "full_outer")
        .join(r, keys, "full_outer")
        .select("day", "channel", "active_sites", "new_sites", "site_total", "error_cnt", "operate_cnt", "fault_rate_day")
    )


def monthly_channel_dashboard(site_total: DataFrame, activity: DataFrame, rates: DataFrame) -> DataFrame:
    keys = ["month", "channel", "channel_name"]

    def outer(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
        cond = None
        for k in keys:
            term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
            cond = term if cond is None else cond & term
        joined = left.join(r, cond, "full_outer")
        return joined.select(
            *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
            *[c for c in left.columns if c not in keys],
            *[c for c in right.columns if c not in keys],
        )

    merged = outer(outer(site_total.select(*keys, "site_count_mth"), activity.select(*keys, "activity_count_mth")), rates.select(*keys, "fault_rate_mth"))
    return merged.select(*keys, "site_count_mth", "activity_count_mth", "fault_rate_mth")


def new_site_retention(registrations: DataFrame, logins: DataFrame) -> DataFrame:
    """Weekly cohorts of new sites and how many log in again in weeks 1, 2 and 4.

    Week k after registration day R covers days R+7(k-1)+1 .. R+7k. Each site
    joins only its own login days within four weeks, so the join is bounded
    by the calendar per site.
    """
    reg = registrations.select("site_domain", day_to_date(F.col("day")).alias("_r"))
    days = logins.select("site_domain", "day").distinct().select("site_domain", day_to_date(F.col("day")).alias("_d"))
    joined = reg.join(days, "site_domain", "inner").withColumn("_delta", F.datediff("_d", "_r"))
    weeks = (
        joined.where((F.col("_delta") >= 1) & (F.col("_delta") <= 28))
        .withColumn("_week", F.ceil(F.col("_delta") / 7).cast("int"))
        .groupBy("site_domain", "_r")
        .agg(
            F.max((F.col("_week") == 1).cast("int")).alias("_w1"),
            F.max((F.col("_week") == 2).cast("int")).alias("_w2"),
            F.max((F.col("_week") == 4).cast("int")).alias("_w4"),
        )
    )
    cohort = F.date_format(F.date_trunc("week", F.col("_r")), "yyyyMMdd")
    return (
        reg.join(weeks, ["site_domain", "_r"], "left")
        .groupBy(cohort.alias("cohort_week"))
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.coalesce(F.sum("_w1"), F.lit(0)).cast("bigint").alias("active_w1"),
            F.coalesce(F.sum("_w2"), F.lit(0)).cast("bigint").alias("active_w2"),
            F.coalesce(F.sum("_w4"), F.lit(0)).cast("bigint").alias("active_w4"),
        )
        .withColumn("w1_rate", F.col("active_w1") / F.col("cohort_size"))
    )


def site_growth_monthly(registrations: DataFrame, logins: DataFrame) -> DataFrame:
    new = registrations.groupBy(month_of_day(F.col("day")).alias("month"), "channel").agg(F.count(F.lit(1)).alias("new_sites"))
    active = (
        logins.select(month_of_day(F.col("day")).alias("month"), "channel", "site_domain")
        .distinct()
        .groupBy("month", "channel")
        .agg(F.count(F.lit(1)).alias("active_sites"))
    )
    running = Window.partitionBy("channel").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        new.join(active, ["month", "channel"], "full_outer")
        .select(
            "month",
            "channel",
            F.coalesce(F.col("new_sites"), F.lit(0)).alias("new_sites"),
            F.coalesce(F.col("active_sites"), F.lit(0)).alias("active_sites"),
        )
        .withColumn("total_new_sites", F.sum("new_sites").over(running))
        .select("month", "channel", "new_sites", "total_new_sites", "active_sites")
    )


def channel_mix_monthly(registrations: DataFrame, logins: DataFrame, errors: DataFrame) -> DataFrame:
    """Per month, each channel's new, active and faulty sites and their shares of all channels."""
    month = month_of_day(F.col("day")).alias("month")
    kinds = ["new", "active", "faulty"]
    frames = [
        registrations.select(month, "channel", "site_domain", F.lit("new").alias("_kind")),
        *[
            f.select(month, "channel", "site_domain", F.lit(k).alias("_kind")).distinct()
            for k, f in (("active", logins), ("faulty", errors))
        ],
    ]
    counts = union_all(frames).groupBy("month", "channel").agg(
        *[F.count_if(F.col("_kind") == k).alias(f"{k}_sites") for k in kinds]
    )
    whole = Window.partitionBy("month")
    shares = [(F.col(f"{k}_sites") / F.nullif(F.sum(f"{k}_sites").over(whole), F.lit(0))).alias(f"{k}_share") for k in kinds]
    return counts.select("*", *shares)


def churn_risk_scores(logins: DataFrame, actions: DataFrame, errors: DataFrame, registry: DataFrame, as_of: str | Column) -> DataFrame:
    """Heuristic risk that an active site stops logging in.

    Active sites are those with a login in the 30 days up to ``as_of``. The
    score combines recency (days since the last login), the trend of login
    days (last 14 days against the 14 before), editor engagement and the
    share of page timeouts per action, each mapped to [0, 1] and weighted.
    Higher means more at risk.
    """
    end = day_to_date(_day_value(as_of))

    def age(col: str) -> Column:
        return F.datediff(end, day_to_date(F.col(col)))

    login_days = logins.select("site_domain", "day").distinct().withColumn("_age", age("day")).where((F.col("_age") >= 0) & (F.col("_age") < 60))
    login_stats = login_days.groupBy("site_domain").agg(
        F.min("_age").alias("days_since_login"),
        F.count_if(F.col("_age") < 14).alias("login_days_14"),
        F.count_if((F.col("_age") >= 14) & (F.col("_age") < 28)).alias("login_days_prev_14"),
    ).where(F.col("days_since_login") < 30)
    recent_actions = actions.withColumn("_age", age("day")).where((F.col("_age") >= 0) & (F.col("_age") < 30))
    recent_errors = errors.withColumn("_age", age("day")).where((F.col("_age") >= 0) & (F.col("_age") < 30))
    act = recent_actions.groupBy("site_domain").agg(F.count(F.lit(1)).alias("actions_30"))
    err = recent_errors.groupBy("site_domain").agg(F.count(F.lit(1)).alias("timeouts_30"))
    reg = registry.groupBy("site_domain").agg(F.min("day").alias("registered_day"))
    base = (
        login_stats.join(act, "site_domain", "left")
        .join(err, "site_domain", "left")
        .join(reg, "site_domain", "left")
        .fillna(0, ["actions_30", "timeouts_30"])
    )
    recency = F.least(F.col("days_since_login") / F.lit(30.0), F.lit(1.0))
    trend = F.when(
        F.col("login_days_prev_14") > 0,
        F.greatest(F.lit(0.0), (F.col("login_days_prev_14") - F.col("login_days_14")) / F.col("login_days_prev_14")),
    ).otherwise(F.lit(0.0))
    engagement = F.lit(1.0) / (F.lit(1.0) + F.col("actions_30") / F.lit(10.0))
    faults = F.when(F.col("actions_30") > 0, F.least(F.col("timeouts_30") / F.col("actions_30"), F.lit(1.0))).otherwise(
        F.when(F.col("timeouts_30") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    score = 0.4 * recency + 0.25 * trend + 0.2 * engagement + 0.15 * faults
    return base.select(
        "site_domain",
        "registered_day",
        F.col("days_since_login").cast("int").alias("days_since_login"),
        F.col("login_days_14").cast("bigint").alias("login_days_14"),
        F.col("login_days_prev_14").cast("bigint").alias("login_days_prev_14"),
        F.col("actions_30").cast("bigint").alias("actions_30"),
        F.col("timeouts_30").cast("bigint").alias("timeouts_30"),
        F.round(score, 6).alias("risk_score"),
    )


# estimates ----------------------------------------------------------------------

# The distinct-count sketch has 2 ** SKETCH_BITS registers, a standard error of
# about 0.8%; it is exact for small groups, where one miss would exceed 5%.
SKETCH_BITS = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _approx_distinct(name: str) -> Column:
    """Estimated number of distinct texts; sketches skip empty texts, so their hashes are sketched."""
    hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(SKETCH_BITS))).cast("double")


def approx_active_sites(login_facts: DataFrame) -> DataFrame:
    return login_facts.groupBy("day", "channel").agg(_approx_distinct("site_domain").alias("approx_sites"))


def approx_distinct_users_monthly(logins: DataFrame) -> DataFrame:
    return logins.groupBy(month_of_day(F.col("day")).alias("month"), "channel").agg(_approx_distinct("user_name").alias("approx_users"))


def approx_load_time_quantiles(login_facts: DataFrame) -> DataFrame:
    q = F.percentile_approx("load_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        login_facts.groupBy("day", "channel")
        .agg(F.count(F.lit(1)).alias("logins"), q.alias("_q"))
        .select("day", "channel", "logins", *[F.get("_q", i).cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_top_domains(action_facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains holding at least ``share`` of all actions, with their counts.

    Counts per domain are exact (a partial aggregation collapses a hot domain
    on the map side), so every heavy hitter is found and no light one is.
    The total is a scalar subquery over the same counts.
    """
    counts = action_facts.groupBy("site_domain").agg(F.count(F.lit(1)).alias("approx_actions"))
    total = counts.agg(F.sum("approx_actions")).scalar()
    return counts.where(F.col("approx_actions") >= total * F.lit(share))
