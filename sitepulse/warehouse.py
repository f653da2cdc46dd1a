"""The stored warehouse: daily and monthly batches, backfill, resume, rerun.

Tables live under one root as Parquet folders named after the tables,
partitioned by ``day`` or ``month``. A batch over a set of days writes every
daily table for those days in dependency order, and every stage reads its
inputs back from the stored partitions of the previous stage, so the raw
lines are parsed once. History (the registry and earlier site counts) comes
from the stored partitions before the first day of the set; because the set
logic equals running its days in order, one day, a chunk of days or the
whole span all use the same code.

Replacing partitions is one dynamic-overwrite write; a requested partition
the write did not replace (it has no new rows) is then cleared on its own,
so a day that now produces no rows is left empty, never stale. Rows are
rebalanced on the partition column before writing: adaptive execution
packs small days into few files and splits a large day across tasks. Copies
of stored days are written where they are read, without a shuffle. The site list
reads its own partitions, so it is staged in a scratch folder first. Each
step first records its days as started and records them as completed only
once all their tables are written; a stopped run (or a stopped rerun) is
resumed by redoing every day from the first one not completed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse import schemas
from sitepulse.constants import ACTION_KIND, LOG_KINDS, LOGIN_KIND, TIMEOUT_KIND
from sitepulse.plans import cleaning, facts, metrics, registry, reports
from sitepulse.sources.channels import refresh_channels
from sitepulse.sources.ip_ranges import load_ip_ranges
from sitepulse.sources.raw import RawInputs
from sitepulse.sources.snapshots import parse_resource_snapshots
from sitepulse.storage import scratch_folder

PROGRESS_TABLE = "_completed_days"
# Daily tables whose rows are those of one other daily table, some left out.
COPIED_TABLES = {"build_login_facts", "build_action_facts", "build_error_facts", "build_page_deletions"}
PROGRESS_DDL = "has_logins boolean, day string, status string, recorded_at bigint"


class Warehouse:
    """Path-based access to the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths and listing ------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def existing_partitions(self, table: str, column: str) -> set[str]:
        fs, p = self._fs_path(self.path(table))
        if not fs.exists(p):
            return set()
        prefix = f"{column}="
        return {s.getPath().getName()[len(prefix):] for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix)}

    def remove_own_folder(self, path: str) -> None:
        """Delete a scratch folder this run created (never a table or an input)."""
        fs, p = self._fs_path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def has_data(self, table: str) -> bool:
        fs, p = self._fs_path(self.path(table))
        return bool(fs.exists(p))

    # reads -------------------------------------------------------------------
    def read(self, table: str, ddl: str | None = None) -> DataFrame:
        ddl = ddl or schemas.TABLE_DDL[table]
        if not self.has_data(table):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).option("basePath", self.path(table)).parquet(self.path(table))

    def read_days(self, table: str, days: Iterable[str]) -> DataFrame:
        return self.read(table).where(F.col("day").isin(sorted(days)))

    # writes ------------------------------------------------------------------
    def _conform(self, frame: DataFrame, ddl: str) -> DataFrame:
        from pyspark.sql.types import StructType

        return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(ddl).fields])

    def _file_names(self, table: str, column: str, value: str) -> set[str]:
        fs, p = self._fs_path(f"{self.path(table)}/{column}={value}")
        if not fs.exists(p):
            return set()
        return {st.getPath().getName() for st in fs.listStatus(p)}

    def replace_partitions(
        self, frame: DataFrame, table: str, values: Iterable[str], ddl: str | None = None, column: str | None = None, rebalance: bool = True
    ) -> None:
        """Make partitions ``values`` of ``table`` hold exactly the rows of ``frame``.

        ``rebalance`` can be off for rows taken one by one from a stored table with
        the same partitions: they already lie together, so moving them gains nothing.

        One dynamic-overwrite write replaces every partition that has new rows.
        A requested partition that existed and kept exactly its old files was
        not replaced (it has no new rows) and is then cleared on its own.
        """
        from pyspark.sql.types import StructType

        ddl = ddl or schemas.TABLE_DDL[table]
        column = column or schemas.partition_column(table)
        values = sorted(set(values))
        existing = sorted(self.existing_partitions(table, column) & set(values))
        before = {v: self._file_names(table, column, v) for v in existing}
        rows = self._conform(frame, ddl).where(F.col(column).isin(values))
        (
            (rows.hint("rebalance", column) if rebalance else rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(table))
        )
        data_schema = StructType([f for f in StructType.fromDDL(ddl).fields if f.name != column])
        for value in existing:
            if self._file_names(table, column, value) == before[value]:
                self.spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{self.path(table)}/{column}={value}")

    def replace_written(self, frame: DataFrame, table: str) -> DataFrame:
        """Replace the partitions that ``frame`` has rows for (or an unpartitioned table) and return the stored rows."""
        column = schemas.partition_column(table)
        if column is None:
            self.replace_table(frame, table)
        else:
            rows = self._conform(frame, schemas.TABLE_DDL[table]).hint("rebalance", column)
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(column).parquet(self.path(table))
        return self.read(table)

    def replace_rejected_snapshots(self, parsed: DataFrame, months: Iterable[str]) -> None:
        """Keep the resource documents of ``months`` that cannot be used, with the reason."""
        rejected = parsed.where("reject_reason is not null").select("fetched_at", "payload", "reject_reason", "month")
        self.replace_partitions(rejected, "rejected_snapshots", months, schemas.REJECTED_SNAPSHOTS_DDL, "month")

    def replace_table(self, frame: DataFrame, table: str) -> None:
        self._conform(frame, schemas.TABLE_DDL[table]).write.mode("overwrite").parquet(self.path(table))

    # progress ----------------------------------------------------------------
    def _mark(self, days: Iterable[str], login_days: Iterable[str], status: str) -> None:
        login_days = set(login_days)
        at = time.time_ns()
        rows = [(d in login_days, d, status, at) for d in sorted(set(days))]
        self.spark.createDataFrame(rows, PROGRESS_DDL).coalesce(1).write.mode("append").parquet(self.path(PROGRESS_TABLE))

    def mark_started(self, days: Iterable[str]) -> None:
        """Record that ``days`` are being rebuilt: they no longer count as completed."""
        self._mark(days, [], "started")

    def mark_completed(self, days: Iterable[str], login_days: Iterable[str]) -> None:
        """Record days whose tables are all written (one small file appended per step)."""
        self._mark(days, login_days, "completed")

    def completed(self) -> DataFrame:
        """``(has_logins, day)`` of every day whose latest record says completed."""
        if not self.has_data(PROGRESS_TABLE):
            return self.spark.createDataFrame([], "has_logins boolean, day string")
        marks = self.spark.read.schema(PROGRESS_DDL).parquet(self.path(PROGRESS_TABLE))
        latest = marks.groupBy("day").agg(F.max_by(F.struct("status", "has_logins"), "recorded_at").alias("_last"))
        return latest.where(F.col("_last.status") == "completed").select(F.col("_last.has_logins").alias("has_logins"), "day")

    def completed_days(self) -> set[str]:
        return {r["day"] for r in self.completed().select("day").collect()}

    # summaries -----------------------------------------------------------------
    def partition_counts(self, table: str) -> DataFrame:
        """``(table_name, partition_value, row_count)`` of every non-empty partition."""
        column = schemas.partition_column(table)
        frame = self.read(table)
        if column is None:
            return frame.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), F.lit("").alias("partition_value"), "row_count"
            ).where(F.col("row_count") > 0)
        return frame.groupBy(F.col(column).alias("partition_value")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "partition_value", "row_count"
        )

    def summary(self, tables: Iterable[str] | None = None) -> DataFrame:
        tables = list(tables) if tables is not None else schemas.DAILY_TABLES + schemas.MONTHLY_TABLES + schemas.DIMENSION_TABLES
        out = None
        for t in tables:
            part = self.partition_counts(t)
            out = part if out is None else out.unionByName(part)
        return out


def log_days(raw: RawInputs, kinds: Iterable[str] = LOG_KINDS) -> list[str]:
    """Sorted days named by any log file of the given kinds (a small list)."""
    return sorted({day for kind in kinds for day in raw.file_days[kind].values()})


def build_days(
    wh: Warehouse,
    raw: RawInputs,
    days: Iterable[str],
    process_time: str | None = None,
    on_table_written: Callable[[str], None] | None = None,
    parallel_writes: int = 4,
) -> None:
    """Write every daily table (and the channel table) for ``days``.

    Tables are written in dependency waves; the tables of one wave do not
    read each other, so up to ``parallel_writes`` of them are submitted as
    concurrent Spark jobs, which keeps the cluster busy while small jobs wait
    on scheduling. ``on_table_written`` is called with each table name after
    it is stored, for progress reporting; an exception from it (or from a
    write) stops the build after the current wave's running writes.
    """
    spark = wh.spark
    days = sorted(set(days))
    first, last = days[0], days[-1]
    pt: Column = cleaning.processing_time(process_time)
    notify = on_table_written or (lambda name: None)
    written: dict[str, DataFrame] = {}

    def stored(table: str) -> DataFrame:
        """This build's stored rows of ``table`` (one file listing per table)."""
        if table not in written:
            written[table] = wh.read_days(table, days)
        return written[table]

    def store(table: str, make: Callable[[], DataFrame]) -> None:
        if table == "refresh_channels":
            wh.replace_table(make(), table)
        elif table == "rejected_lines":
            wh.replace_partitions(make(), table, days, schemas.REJECTED_LINES_DDL, "day")
        else:
            wh.replace_partitions(make(), table, days, rebalance=table not in COPIED_TABLES)
        written.pop(table, None)
        notify(table)

    def run_wave(tasks: dict[str, Callable[[], DataFrame]]) -> None:
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            futures = [pool.submit(store, table, make) for table, make in tasks.items()]
            for future in futures:
                future.result()

    # A site list is only merged with one that was finished; what an interrupted run left is replaced.
    finished = wh.completed_days() & set(days)
    wh.mark_started(days)
    lines = {k: raw.lines_of_days(k, set(days)) for k in LOG_KINDS}
    login_days = [d for d in log_days(raw, [LOGIN_KIND]) if d in set(days)]
    seed = raw.site_registry.select(*registry.REGISTRY_COLUMNS)

    def logins() -> DataFrame:
        return cleaning.ingest_logins(lines[LOGIN_KIND], load_ip_ranges(raw.ip_range_lines), pt)

    def rejected() -> DataFrame:
        parsers = {LOGIN_KIND: cleaning.parse_login_lines, ACTION_KIND: cleaning.parse_action_lines, TIMEOUT_KIND: cleaning.parse_timeout_lines}
        return reduce(DataFrame.unionByName, [cleaning.rejected_lines(parse(lines[k], pt), k) for k, parse in parsers.items()])

    staging_folders: list[str] = []

    def site_list() -> DataFrame:
        known = seed.unionByName(wh.read("register_new_sites").where(F.col("day") <= last))
        existing = wh.read_days("build_site_list", finished)
        fresh = registry.build_site_list(stored("build_login_facts"), stored("build_error_facts"), known, existing)
        staging = scratch_folder(spark, "site-list-staging")
        staging_folders.append(staging)
        wh._conform(fresh, schemas.TABLE_DDL["build_site_list"]).write.parquet(staging)
        return spark.read.schema(schemas.TABLE_DDL["build_site_list"]).parquet(staging)

    def names() -> DataFrame:
        return reports.channel_names(wh.read("refresh_channels"))

    def site_totals() -> DataFrame:
        run_days = spark.createDataFrame([(d,) for d in login_days], "day string")
        counts = wh.read("count_new_sites").where(F.col("day") <= last)
        return reports.report_daily_site_total(reports.cumulative_site_totals(counts, run_days), names())

    # cleaned layer, parsed once from the raw lines
    run_wave(
        {
            "ingest_logins": logins,
            "ingest_actions": lambda: cleaning.ingest_actions(lines["newAction"], pt),
            "ingest_timeouts": lambda: cleaning.ingest_timeouts(lines["overtime"], pt),
            "refresh_channels": lambda: refresh_channels(raw.product_lines),
            "rejected_lines": rejected,
        }
    )
    # derived layer, from the stored cleaned partitions
    run_wave(
        {
            "build_login_facts": lambda: facts.build_login_facts(stored("ingest_logins")),
            "build_action_facts": lambda: facts.build_action_facts(stored("ingest_actions")),
            "build_error_facts": lambda: facts.build_error_facts(stored("ingest_timeouts")),
        }
    )
    before = seed.unionByName(wh.read("register_new_sites").where(F.col("day") < first))
    run_wave(
        {
            "register_new_sites": lambda: registry.register_new_sites(stored("build_login_facts"), before),
            "build_page_deletions": lambda: facts.build_page_deletions(stored("build_action_facts")),
            "count_active_sites": lambda: metrics.count_active_sites(stored("build_login_facts")),
            "compute_fault_rates": lambda: metrics.compute_fault_rates(stored("build_action_facts"), stored("build_error_facts")),
            "report_site_errors": lambda: reports.report_site_errors(stored("build_error_facts"), names()),
        }
    )
    run_wave(
        {
            "build_site_list": site_list,
            "count_new_sites": lambda: registry.count_new_sites(stored("register_new_sites")),
            "report_new_sites_by_city": lambda: reports.report_new_sites_by_city(stored("register_new_sites"), names()),
            "report_page_deletions": lambda: reports.report_page_deletions(stored("build_page_deletions"), names()),
            "report_daily_activity": lambda: reports.report_daily_activity(stored("count_active_sites"), names()),
            "report_daily_fault_rate": lambda: reports.report_daily_fault_rate(stored("compute_fault_rates"), names()),
        }
    )
    for folder in staging_folders:
        wh.remove_own_folder(folder)
    run_wave(
        {
            "report_daily_site_total": site_totals,
            "report_site_list": lambda: reports.report_site_list(stored("build_site_list"), names()),
        }
    )
    wh.mark_completed(days, login_days)


def monthly_channel_reports(wh: Warehouse, months: Iterable[str]) -> dict[str, Callable[[], DataFrame]]:
    """How to make each monthly channel report of ``months`` from the stored daily reports."""
    in_months = F.substring(F.col("day"), 1, 6).isin(sorted(set(months)))

    def site_total() -> DataFrame:
        run_days = wh.completed().where(F.col("has_logins") & in_months).select("day").distinct()
        return reports.report_monthly_site_total(wh.read("report_daily_site_total").where(in_months), run_days)

    return {
        "report_monthly_site_total": site_total,
        "report_monthly_activity": lambda: reports.report_monthly_activity(wh.read("report_daily_activity").where(in_months)),
        "report_monthly_fault_rate": lambda: reports.report_monthly_fault_rate(wh.read("report_daily_fault_rate").where(in_months)),
    }


def build_months(wh: Warehouse, raw: RawInputs, months: Iterable[str], parallel_writes: int = 4) -> None:
    """Write the monthly channel reports and resource shares for ``months``.

    Uses the daily reports stored so far; mid-month this gives month to date,
    with the site total of the latest completed run day. The four tables do
    not read each other and are written as concurrent jobs.
    """
    months = sorted(set(months))

    def snapshots() -> DataFrame:
        return parse_resource_snapshots(raw.resource_snapshots.where(F.col("month").isin(months)))

    tasks = monthly_channel_reports(wh, months) | {"report_resource_shares": lambda: reports.report_resource_shares(snapshots())}
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        futures = [pool.submit(lambda t=table, m=make: wh.replace_partitions(m(), t, months)) for table, make in tasks.items()]
        for future in futures:
            future.result()
    wh.replace_rejected_snapshots(snapshots(), months)


def snapshot_months(raw: RawInputs) -> list[str]:
    return sorted(r["month"] for r in raw.resource_snapshots.select("month").distinct().collect())


def _chunks(days: list[str], size: int | None) -> list[list[str]]:
    if not size:
        return [days] if days else []
    return [days[i : i + size] for i in range(0, len(days), size)]


def backfill(
    wh: Warehouse,
    raw: RawInputs,
    process_time: str | None = None,
    days_per_step: int | None = None,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build every day of the logs in ascending order, then every month.

    ``days_per_step`` splits the days into consecutive steps, each marked
    completed when written; by default all days form one step. Returns the
    ``(table_name, partition_value, row_count)`` summary of the warehouse.
    """
    days = log_days(raw)
    for step in _chunks(days, days_per_step):
        build_days(wh, raw, step, process_time, on_table_written)
    months = sorted({d[:6] for d in days} | set(snapshot_months(raw)))
    build_months(wh, raw, months)
    return wh.summary()


def resume(wh: Warehouse, raw: RawInputs, process_time: str | None = None, days_per_step: int | None = None) -> DataFrame:
    """Finish a stopped backfill: redo every day from the first one not completed."""
    days = log_days(raw)
    done = wh.completed_days()
    pending = [d for d in days if d not in done]
    if pending:
        todo = [d for d in days if d >= pending[0]]
        for step in _chunks(todo, days_per_step):
            build_days(wh, raw, step, process_time)
    months = sorted({d[:6] for d in days} | set(snapshot_months(raw)))
    build_months(wh, raw, months)
    return wh.summary()


def run_daily_batch(wh: Warehouse, raw: RawInputs, day: str, process_time: str | None = None) -> DataFrame:
    """Run one day; returns ``(table_name, row_count)`` of partition ``day``."""
    build_days(wh, raw, [day], process_time)
    return day_counts(wh, day)


def day_counts(wh: Warehouse, day: str) -> DataFrame:
    out = None
    for t in schemas.DAILY_TABLES:
        c = wh.read(t).where(F.col("day") == day).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


def run_monthly_batch(wh: Warehouse, raw: RawInputs, month: str) -> DataFrame:
    """Run one month; returns ``(table_name, row_count)`` of partition ``month``."""
    build_months(wh, raw, [month])
    out = None
    for t in schemas.MONTHLY_TABLES:
        c = wh.read(t).where(F.col("month") == month).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


def multiset_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row ``(rows_before, rows_after, changed_rows)`` comparing two versions.

    ``changed_rows`` counts rows present in one version and not the other,
    repeats counted, with NULLs equal to NULLs.
    """
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.groupBy(*[F.col(c).alias(f"_a_{c}") for c in cols]).agg(F.count(F.lit(1)).alias("_na"))
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_a_{c}"))
        cond = term if cond is None else cond & term
    joined = b.join(a, cond, "full_outer")
    return joined.agg(
        F.coalesce(F.sum("_nb"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_na"), F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce(F.sum(F.abs(F.coalesce(F.col("_nb"), F.lit(0)) - F.coalesce(F.col("_na"), F.lit(0)))), F.lit(0))
        .cast("bigint")
        .alias("changed_rows"),
    )


def rerun_check(wh: Warehouse, raw: RawInputs, day: str, process_time: str | None = None) -> DataFrame:
    """Rerun ``day`` and report, per daily table, how its partition changed.

    The partitions are copied to a scratch folder before the rerun; the
    comparison ignores processing times. An idempotent warehouse reports
    equal row counts and no changed rows.
    """
    spark = wh.spark
    copy_root = scratch_folder(spark, "rerun-before")
    for t in schemas.DAILY_TABLES:
        wh.read(t).where(F.col("day") == day).write.parquet(f"{copy_root}/{t}")
    build_days(wh, raw, [day], process_time)
    out = None
    for t in schemas.DAILY_TABLES:
        cols = [c for c in schemas.columns(t) if c != "process_timestamp"]
        before = spark.read.schema(schemas.TABLE_DDL[t]).parquet(f"{copy_root}/{t}").select(*cols)
        after = wh.read(t).where(F.col("day") == day).select(*cols)
        row = multiset_difference(before, after).select(F.lit(t).alias("table_name"), "rows_before", "rows_after", "changed_rows")
        out = row if out is None else out.unionByName(row)
    # One row per table: small enough to keep while the copies are removed.
    result = out.collect()
    wh.remove_own_folder(copy_root)
    return spark.createDataFrame(result, "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint")
