"""Ready-to-run jobs over a folder of landed raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw
tables and returns the job's result, computed over every day of the input;
jobs that build a warehouse table store it first. Jobs that maintain a stored warehouse (daily and monthly
batches, backfill, reruns, exports and streams) live in
``sitepulse.warehouse``, ``sitepulse.export`` and ``sitepulse.streaming``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse import site_events, usage
from sitepulse.constants import ACTION_KIND, LOGIN_KIND, LOG_KINDS, TIMEOUT_KIND
from sitepulse.functions.fields import ip_value
from sitepulse.plans import analytics, cleaning, forecast, registry, sequences, shifts
from sitepulse.plans.tableset import TableSet
from sitepulse.site_history import add_to_history
from sitepulse.sources.ip_ranges import parse_ip_ranges as _parse_ip_ranges
from sitepulse.sources.logs import scan_log_tables
from sitepulse.sources.raw import LOG_TABLES, RawInputs
from sitepulse.storage import ScratchTables, scratch_folder
from sitepulse.warehouse import Warehouse, snapshot_months


def tables(spark: SparkSession, tables_dir: str) -> TableSet:
    """All tables of the raw inputs in ``tables_dir``, built lazily over every day."""
    return TableSet(RawInputs(spark, tables_dir))


def _stored(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Store the warehouse table that ``job`` builds, replacing its partitions, and return the stored rows.

    The warehouse is the folder named by ``spark.sitepulse.warehouse``, or a new
    one under the checkpoint folder. ``job.__wrapped__`` gives the lazy rows.
    """

    @wraps(job)
    def store(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _warehouse(spark).replace_written(job(spark, tables_dir), job.__name__)

    return store


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, spark.conf.get("spark.sitepulse.warehouse", None) or scratch_folder(spark, "warehouse"))


def _cleaned_by_kind(t: TableSet) -> dict[str, DataFrame]:
    return {LOGIN_KIND: t.unlocated_logins, ACTION_KIND: t.actions, TIMEOUT_KIND: t.errors}


def _tagged(t: TableSet) -> DataFrame:
    return scan_log_tables([t.raw.login_lines, t.raw.action_lines, t.raw.timeout_lines])


# sources ---------------------------------------------------------------------

def scan_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw lines of the three logs as (kind, day, file_name, line), day taken from the file name."""
    raw = RawInputs(spark, tables_dir)
    return scan_log_tables([raw.table(LOG_TABLES[k]) for k in LOG_KINDS])


def parse_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IP range file as inclusive (start_value, end_value, city); fails on malformed or overlapping ranges."""
    return _parse_ip_ranges(RawInputs(spark, tables_dir).ip_range_lines)


@_stored
def refresh_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel dimension: product lines with name as channel_name and unittype as channel, rows as they are."""
    return tables(spark, tables_dir).channels


def parse_resource_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed resource document's five counts, or a reject reason when it is not usable."""
    return tables(spark, tables_dir).parsed_snapshots.drop("payload")


# cleaning --------------------------------------------------------------------

def validate_login_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login line with accepted and the first failed rule, so losses in cleaning can be traced."""
    return cleaning.validation(tables(spark, tables_dir).login_parsed)


def validate_action_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every editor action line with accepted and the first failed rule."""
    return cleaning.validation(tables(spark, tables_dir).action_parsed)


def validate_timeout_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page-timeout line with accepted and the first failed rule."""
    return cleaning.validation(tables(spark, tables_dir).timeout_parsed)


@_stored
def ingest_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned login table: accepted lines parsed and located by IP range, repeats kept."""
    return tables(spark, tables_dir).logins


@_stored
def ingest_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned editor action table: accepted lines parsed, repeats kept."""
    return tables(spark, tables_dir).actions


@_stored
def ingest_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned page-timeout table: accepted lines parsed, the timing JSON kept verbatim."""
    return tables(spark, tables_dir).errors


def geolocate_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct login IP text with its numeric value and city (unknown outside every range)."""
    logins = tables(spark, tables_dir).logins
    return logins.select("ip", "city").distinct().select("ip", ip_value(F.col("ip")).alias("ip_value"), "city")


def parse_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct user agent with its count of versioned tokens and the browser cleaning derives from it."""
    return analytics.parse_user_agents(_tagged(tables(spark, tables_dir)))


# derived tables ----------------------------------------------------------------

@_stored
def build_login_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login facts: cleaned logins without processing time, with a 0/1/2 load-time mark."""
    return tables(spark, tables_dir).login_facts


@_stored
def build_action_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action facts: cleaned actions without processing time."""
    return tables(spark, tables_dir).action_facts


@_stored
def build_error_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error facts: cleaned page timeouts without processing time."""
    return tables(spark, tables_dir).error_facts


@_stored
def build_page_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page deletion with the deleted page's name and a display time."""
    return tables(spark, tables_dir).page_deletions


@_stored
def register_new_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites registered on their first login day, with the user, IP, city and channel of that day's earliest login."""
    return tables(spark, tables_dir).registrations


def build_site_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, each site that logged in, from its latest login, with error flag, last-login time and registration day.

    Merged with the stored partitions of the same days: non-null new values win,
    and sites that only the stored list has stay.
    """
    wh, t = _warehouse(spark), tables(spark, tables_dir)
    existing = wh.read("build_site_list").join(t.run_days, "day", "left_semi")
    staged = ScratchTables(spark, "site-list-staging")
    merged = staged.store(registry.merge_site_list(existing, t.site_list))
    result = wh.replace_written(merged, "build_site_list")
    staged.drop(merged)
    return result


def count_new_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New registrations per day and channel."""
    return tables(spark, tables_dir).new_site_counts


def count_active_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sites that logged in, per day and channel."""
    return tables(spark, tables_dir).active_sites


def compute_fault_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and channel, distinct sites with timeouts over distinct sites with editor actions."""
    return tables(spark, tables_dir).fault_rates


def first_login_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's earliest accepted login over the whole history."""
    return analytics.first_login_per_site(tables(spark, tables_dir).logins)


def latest_login_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's latest accepted login within each day."""
    return analytics.latest_login_per_site(tables(spark, tables_dir).login_facts)


def merge_site_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily site lists folded into one cumulative list, newer non-null values winning per column."""
    from sitepulse.operators.merge import fold_latest_non_null
    from sitepulse.plans.registry import SITE_LIST_COLUMNS

    columns = [c for c in SITE_LIST_COLUMNS if c not in ("site_domain", "start_date", "day")]
    folded = fold_latest_non_null(tables(spark, tables_dir).site_list, ["site_domain", "start_date"], "day", columns, "last_day")
    return folded.select("site_domain", "start_date", *columns, "last_day")


# reports -------------------------------------------------------------------------

@_stored
def report_new_sites_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report: new sites per channel and city, with the channel name."""
    return tables(spark, tables_dir).report_new_sites_by_city


@_stored
def report_site_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report: every page timeout with site, page, timing payload, display time and channel name."""
    return tables(spark, tables_dir).report_site_errors


@_stored
def report_page_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report: every page deletion with site, page name, time and channel name."""
    return tables(spark, tables_dir).report_page_deletions


@_stored
def report_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report: active sites per channel with the channel name."""
    return tables(spark, tables_dir).report_daily_activity


@_stored
def report_daily_fault_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report: fault rate and both distinct-site counts per channel, with the channel name."""
    return tables(spark, tables_dir).report_daily_fault_rate


@_stored
def report_daily_site_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report: cumulative registrations per channel since the first run day, with the channel name."""
    return tables(spark, tables_dir).report_daily_site_total


@_stored
def report_site_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report: the site list with channel names."""
    return tables(spark, tables_dir).report_site_list


@_stored
def report_monthly_site_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report: the cumulative site total of each month's last run day per channel and name."""
    return tables(spark, tables_dir).report_monthly_site_total


@_stored
def report_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report: mean daily active sites per channel and name, truncated to a whole number."""
    return tables(spark, tables_dir).report_monthly_activity


@_stored
def report_monthly_fault_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report: mean of the daily fault rates per channel and name."""
    return tables(spark, tables_dir).report_monthly_fault_rate


def report_resource_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report: the five resource counts of each accepted document and each count's share.

    Rejected documents are stored in ``rejected_snapshots`` with the reason.
    """
    wh, t = _warehouse(spark), tables(spark, tables_dir)
    wh.replace_rejected_snapshots(t.parsed_snapshots, snapshot_months(t.raw))
    return wh.replace_written(t.report_resource_shares, "report_resource_shares")


# data quality ------------------------------------------------------------------------

def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, accepted and rejected lines per log kind and day (accepted plus rejected equals input)."""
    t = tables(spark, tables_dir)
    return analytics.reject_summary({k: t.parsed(k) for k in LOG_KINDS})


def duplicate_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated lines per log kind and day, which the cleaned tables keep."""
    return analytics.duplicate_line_counts(_tagged(tables(spark, tables_dir)))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines whose own UTC date differs from their file day, by kind, day and lag in days."""
    return analytics.late_line_report(_cleaned_by_kind(tables(spark, tables_dir)))


def unknown_city_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the share of accepted logins whose IP lies in no known range."""
    return analytics.unknown_city_rate(tables(spark, tables_dir).logins)


def unnamed_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel codes with no dimension row, several rows or several names, which drop or multiply report rows."""
    t = tables(spark, tables_dir)
    return analytics.unnamed_channels([t.unlocated_logins, t.actions, t.errors], t.channels)


def duplicate_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites registered on more than one day, which duplicate site-list rows."""
    return analytics.duplicate_registrations(tables(spark, tables_dir).registry)


# activity -------------------------------------------------------------------------------

def browser_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins and distinct sites per day and derived browser type and version."""
    return analytics.browser_mix_daily(tables(spark, tables_dir).logins)


def load_time_marks_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins per load-time mark and mean load time, per day and channel."""
    return analytics.load_time_marks_daily(tables(spark, tables_dir).login_facts)


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted logins, actions and timeouts per file day and UTC hour of the line's timestamp."""
    return analytics.hourly_activity(_cleaned_by_kind(tables(spark, tables_dir)))


def method_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, distinct sites, total and maximum time per day and editor method."""
    return analytics.method_usage_daily(tables(spark, tables_dir).action_facts)


def timeout_load_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and channel, timeouts, parsable page-load durations, their lower median and maximum."""
    return analytics.timeout_load_durations(tables(spark, tables_dir).error_facts)


def site_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and site, logins, slow logins, mean load time, actions, timeouts, timeouts per action and deletions."""
    t = tables(spark, tables_dir)
    return analytics.site_health_daily(t.login_facts, t.action_facts, t.error_facts, t.page_deletions)


def login_methods_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins, distinct sites and distinct users per day, channel and login method."""
    return analytics.login_methods_daily(tables(spark, tables_dir).logins)


def logins_by_city_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins, distinct sites and distinct users per day and city."""
    return analytics.logins_by_city_daily(tables(spark, tables_dir).logins)


def site_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's first and last day in any cleaned log, active days and earliest registration day."""
    t = tables(spark, tables_dir)
    return analytics.site_first_last_seen([t.logins, t.actions, t.errors], t.registry)


def last_run_day(t: TableSet):
    """The last day with login files (the end of the log span), as a scalar subquery."""
    return t.run_days.agg(F.max("day")).scalar()


def inactive_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sites without a login in the last 30 days of the log span."""
    t = tables(spark, tables_dir)
    return analytics.inactive_sites(t.logins, t.registry, last_run_day(t), 30)


def top_sites_by_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 sites with the most editor actions (a top-k report)."""
    return analytics.top_sites_by_actions(tables(spark, tables_dir).action_facts, 100)


def page_deletions_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, deletions, distinct deleted page names and deletions without a name."""
    return analytics.page_deletions_by_site(tables(spark, tables_dir).page_deletions)


def site_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, logins, actions and timeouts, the channel of its latest login and timeouts per action."""
    t = tables(spark, tables_dir)
    return analytics.site_activity_profile(t.logins, t.actions, t.errors)


def user_site_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user name, distinct sites, distinct IPs, logins and login days."""
    return analytics.user_site_counts(tables(spark, tables_dir).logins)


def site_login_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the longest run of consecutive login days, its start and the number of login days."""
    return analytics.site_login_streaks(tables(spark, tables_dir).logins)


def fault_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel-days whose fault rate exceeds the previous seven rows' mean by more than three deviations."""
    return analytics.fault_rate_anomalies(tables(spark, tables_dir).fault_rates)


def channel_daily_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day and channel with active sites, new sites, cumulative total and fault rate."""
    t = tables(spark, tables_dir)
    return analytics.channel_daily_dashboard(t.active_sites, t.new_site_counts, t.site_totals, t.fault_rates)


def monthly_channel_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month, channel and name combining the three monthly channel reports."""
    t = tables(spark, tables_dir)
    return analytics.monthly_channel_dashboard(t.report_monthly_site_total, t.report_monthly_activity, t.report_monthly_fault_rate)


def new_site_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of new sites and how many log in again one, two and four weeks later."""
    t = tables(spark, tables_dir)
    return analytics.new_site_retention(t.registrations, t.logins)


def site_growth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and channel, new sites, their running total and distinct active sites."""
    t = tables(spark, tables_dir)
    return analytics.site_growth_monthly(t.registrations, t.logins)


def channel_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, each channel's share of new, active and faulty sites."""
    t = tables(spark, tables_dir)
    # An address determines its city, so the earliest login is the same without cities.
    uncharted = t.unlocated_logins.withColumn("city", F.lit(None).cast("string"))
    registrations = registry.register_new_sites(uncharted, t.seed_registry)
    return analytics.channel_mix_monthly(registrations, t.unlocated_logins, t.errors)


def editor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working sessions per user and site, with the logins, editor actions and page timeouts in each."""
    t = tables(spark, tables_dir)
    return sequences.editor_sessions(t.unlocated_logins, t.actions, t.errors)


def login_city_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who log in from two cities within an hour, a sign of shared or stolen accounts."""
    return sequences.login_city_jumps(tables(spark, tables_dir).logins)


def actions_before_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per editor method, how often it came right before a page timeout on the same site."""
    t = tables(spark, tables_dir)
    return sequences.actions_before_timeouts(t.actions, t.errors)


def churn_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 0-1 risk score per recently active site of stopping to log in (recency, trend, engagement, faults)."""
    t = tables(spark, tables_dir)
    return analytics.churn_risk_scores(t.logins, t.actions, t.errors, t.registry, last_run_day(t))


def user_site_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites grouped into clusters connected through shared login users, with each cluster's size."""
    from sitepulse.operators.components import site_components

    return site_components(tables(spark, tables_dir).logins)


# estimates -------------------------------------------------------------------------------

def approx_active_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active sites per day and channel from a distinct-count sketch (about 1% error)."""
    return analytics.approx_active_sites(tables(spark, tables_dir).login_facts)


def approx_load_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile load time per day and channel from a quantile sketch."""
    return analytics.approx_load_time_quantiles(tables(spark, tables_dir).login_facts)


def approx_top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites holding at least 1% of all editor actions, with their action counts."""
    return analytics.approx_top_domains(tables(spark, tables_dir).action_facts)


def approx_distinct_users_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct login user names per month and channel from a distinct-count sketch."""
    return analytics.approx_distinct_users_monthly(tables(spark, tables_dir).logins)


# stored summaries and histories --------------------------------------------------

def channel_usage_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active sites, logins and load-time quantiles per channel for trailing weeks and 30 days, from stored summaries."""
    wh = _warehouse(spark)
    facts = wh.replace_written(tables(spark, tables_dir).login_facts, "build_login_facts")
    usage.store_usage(wh, facts)
    return usage.usage_of_ranges(wh, usage.trailing_ranges(facts))


def site_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's periods of equal channel, draft name, pages, backups and theme."""
    return add_to_history(_warehouse(spark), tables(spark, tables_dir).site_list)


def site_timeline(spark: SparkSession, tables_dir: str, site_domain: str = "hub-market.example") -> DataFrame:
    """Every login, editor action and page timeout of one site, from a table that is sorted by site."""
    wh, t = _warehouse(spark), tables(spark, tables_dir)
    site_events.store_events(wh, site_events.site_events(t.unlocated_logins, t.actions, t.errors))
    return site_events.site_timeline(wh, site_domain)


def timeout_load_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which phase of loading timed-out pages lose their time, per channel."""
    return analytics.timeout_load_phases(tables(spark, tables_dir).error_facts)


def fault_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days with a steady fault rate per channel, and the change between them."""
    return shifts.fault_rate_shifts(tables(spark, tables_dir).fault_rates)


def forecast_active_sites(spark: SparkSession, tables_dir: str, known_to: tuple[str, ...] = ("20240331", "20240317")) -> DataFrame:
    """Expected active sites per channel for two weeks: from all days, and from those up to an earlier one as a proof."""
    counts = _warehouse(spark).replace_written(tables(spark, tables_dir).active_sites, "count_active_sites")
    return analytics.union_all([forecast.forecast_active_sites(counts, day) for day in known_to])


# stored warehouse ----------------------------------------------------------------

def backfill_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a fresh warehouse in the session's shared scratch folder and summarize it."""
    from sitepulse.warehouse import backfill

    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    return backfill(wh, RawInputs(spark, tables_dir))


def _built_warehouse(spark: SparkSession, tables_dir: str):
    from sitepulse.warehouse import backfill

    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    backfill(wh, RawInputs(spark, tables_dir))
    return wh


def query_warehouse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, publish its tables in the catalog and describe what SQL users find there."""
    from sitepulse.catalog import publish, table_overview

    publish(_built_warehouse(spark, tables_dir))
    return table_overview(spark)


def export_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, then deliver every day's seven daily reports."""
    from sitepulse.export import export_daily, target_from_session
    from sitepulse.warehouse import log_days

    wh = _built_warehouse(spark, tables_dir)
    target = target_from_session(spark, scratch_folder(spark, "export-outbox"))
    return export_daily(wh, log_days(RawInputs(spark, tables_dir)), target)


def export_monthly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, then deliver every month's four monthly reports."""
    from sitepulse.export import export_monthly, target_from_session
    from sitepulse.warehouse import log_days

    wh = _built_warehouse(spark, tables_dir)
    raw = RawInputs(spark, tables_dir)
    months = sorted({d[:6] for d in log_days(raw)} | set(snapshot_months(raw)))
    target = target_from_session(spark, scratch_folder(spark, "export-outbox"))
    return export_monthly(wh, months, target)
