"""All warehouse tables of a set of raw inputs, as lazily built DataFrames.

``TableSet`` wires the plans together over the whole input in one pass of
set-based logic: every day is a value of the ``day`` column, and the
registry and cumulative totals are computed so that they equal running the
days in order. Nothing is computed until an action runs; each property is
built once per instance and shared by the tables that depend on it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.constants import ACTION_KIND, LOGIN_KIND, TIMEOUT_KIND
from sitepulse.plans import cleaning, facts, metrics, registry, reports
from sitepulse.sources.channels import refresh_channels
from sitepulse.sources.ip_ranges import load_ip_ranges
from sitepulse.sources.logs import tag_lines
from sitepulse.sources.raw import RawInputs
from sitepulse.sources.snapshots import parse_resource_snapshots


class TableSet:
    """The cleaned, derived and report tables of ``raw``, over all its days."""

    def __init__(self, raw: RawInputs, process_time: Column | None = None):
        self.raw = raw
        self.spark = raw.spark
        self.process_time = cleaning.processing_time() if process_time is None else process_time

    # cleaned layer -------------------------------------------------------
    @cached_property
    def login_parsed(self) -> DataFrame:
        return cleaning.parse_login_lines(self.raw.login_lines, self.process_time)

    @cached_property
    def action_parsed(self) -> DataFrame:
        return cleaning.parse_action_lines(self.raw.action_lines, self.process_time)

    @cached_property
    def timeout_parsed(self) -> DataFrame:
        return cleaning.parse_timeout_lines(self.raw.timeout_lines, self.process_time)

    def parsed(self, kind: str) -> DataFrame:
        return {LOGIN_KIND: self.login_parsed, ACTION_KIND: self.action_parsed, TIMEOUT_KIND: self.timeout_parsed}[kind]

    @cached_property
    def ip_ranges(self) -> DataFrame:
        return load_ip_ranges(self.raw.ip_range_lines)

    @cached_property
    def unlocated_logins(self) -> DataFrame:
        """Accepted logins without their city, for jobs that need none."""
        return cleaning.accepted_lines(self.raw.login_lines, LOGIN_KIND, self.process_time)

    @cached_property
    def logins(self) -> DataFrame:
        return cleaning.geolocate(self.unlocated_logins, self.ip_ranges).select(*cleaning.LOGIN_COLUMNS)

    @cached_property
    def actions(self) -> DataFrame:
        return cleaning.accepted_lines(self.raw.action_lines, ACTION_KIND, self.process_time).select(*cleaning.ACTION_COLUMNS)

    @cached_property
    def errors(self) -> DataFrame:
        return cleaning.accepted_lines(self.raw.timeout_lines, TIMEOUT_KIND, self.process_time).select(*cleaning.ERROR_COLUMNS)

    def cleaned(self, kind: str) -> DataFrame:
        return {LOGIN_KIND: self.logins, ACTION_KIND: self.actions, TIMEOUT_KIND: self.errors}[kind]

    @cached_property
    def channels(self) -> DataFrame:
        return refresh_channels(self.raw.product_lines)

    @cached_property
    def channel_names(self) -> DataFrame:
        return reports.channel_names(self.channels)

    @cached_property
    def run_days(self) -> DataFrame:
        """Days with login files: the days the daily batch runs for."""
        return tag_lines(self.raw.file_names(LOGIN_KIND).withColumn("line", F.lit(None).cast("string"))).select("day").distinct()

    # derived layer -------------------------------------------------------
    @cached_property
    def login_facts(self) -> DataFrame:
        return facts.build_login_facts(self.logins)

    @cached_property
    def action_facts(self) -> DataFrame:
        return facts.build_action_facts(self.actions)

    @cached_property
    def error_facts(self) -> DataFrame:
        return facts.build_error_facts(self.errors)

    @cached_property
    def page_deletions(self) -> DataFrame:
        return facts.build_page_deletions(self.action_facts)

    @cached_property
    def seed_registry(self) -> DataFrame:
        return self.raw.site_registry.select(*registry.REGISTRY_COLUMNS)

    @cached_property
    def registrations(self) -> DataFrame:
        return registry.register_new_sites(self.logins, self.seed_registry)

    @cached_property
    def registry(self) -> DataFrame:
        """Seed registry rows plus the registrations of the logged days."""
        return self.seed_registry.unionByName(self.registrations)

    @cached_property
    def site_list(self) -> DataFrame:
        return registry.build_site_list(self.login_facts, self.error_facts, self.registry)

    @cached_property
    def new_site_counts(self) -> DataFrame:
        return registry.count_new_sites(self.registrations)

    @cached_property
    def active_sites(self) -> DataFrame:
        return metrics.count_active_sites(self.login_facts)

    @cached_property
    def fault_rates(self) -> DataFrame:
        return metrics.compute_fault_rates(self.action_facts, self.error_facts)

    @cached_property
    def site_totals(self) -> DataFrame:
        return reports.cumulative_site_totals(self.new_site_counts, self.run_days)

    # reports --------------------------------------------------------------
    @cached_property
    def report_new_sites_by_city(self) -> DataFrame:
        return reports.report_new_sites_by_city(self.registrations, self.channel_names)

    @cached_property
    def report_site_errors(self) -> DataFrame:
        return reports.report_site_errors(self.error_facts, self.channel_names)

    @cached_property
    def report_page_deletions(self) -> DataFrame:
        return reports.report_page_deletions(self.page_deletions, self.channel_names)

    @cached_property
    def report_daily_activity(self) -> DataFrame:
        return reports.report_daily_activity(self.active_sites, self.channel_names)

    @cached_property
    def report_daily_fault_rate(self) -> DataFrame:
        return reports.report_daily_fault_rate(self.fault_rates, self.channel_names)

    @cached_property
    def report_daily_site_total(self) -> DataFrame:
        return reports.report_daily_site_total(self.site_totals, self.channel_names)

    @cached_property
    def report_site_list(self) -> DataFrame:
        return reports.report_site_list(self.site_list, self.channel_names)

    @cached_property
    def report_monthly_site_total(self) -> DataFrame:
        return reports.report_monthly_site_total(self.report_daily_site_total, self.run_days)

    @cached_property
    def report_monthly_activity(self) -> DataFrame:
        return reports.report_monthly_activity(self.report_daily_activity)

    @cached_property
    def report_monthly_fault_rate(self) -> DataFrame:
        return reports.report_monthly_fault_rate(self.report_daily_fault_rate)

    @cached_property
    def parsed_snapshots(self) -> DataFrame:
        return parse_resource_snapshots(self.raw.resource_snapshots)

    @cached_property
    def report_resource_shares(self) -> DataFrame:
        return reports.report_resource_shares(self.parsed_snapshots)
