"""Blanking the names and addresses of users who no longer log in.

Eight warehouse tables and the stored rejected lines hold user names. They are
masked table by table. New rows are staged first, then put in place of the old ones,
and a journal in the warehouse records both steps. A run that stopped is finished
by the next one with the same days: tables that are done stay, a staged one is put in place
again, the others follow.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse import schemas
from sitepulse.warehouse import Warehouse

NAMED_TABLES = [
    "ingest_logins", "ingest_actions", "ingest_timeouts", "build_login_facts", "build_action_facts", "build_error_facts",
    "build_page_deletions", "register_new_sites",
]
REJECTED_TABLE = "rejected_lines"
JOURNAL_TABLE = "_masking_journal"
STAGING_TABLE = "_masking_staged"
JOURNAL_DDL = "run string, since string, until string, step string, table_name string, day string, row_count bigint, masked_rows bigint, recorded_at bigint"
SUMMARY_DDL = "table_name string, day string, row_count bigint, masked_rows bigint"
# Places of the address and the user name in a log line, and the number of fields that all kinds of lines share.
IP_FIELD, USER_FIELD, COMMON_FIELDS = 2, 3, 8


class _Journal:
    """What masking runs have done, as rows appended to a warehouse table."""

    def __init__(self, wh: Warehouse, since: str, until: str) -> None:
        self.wh, self.since, self.until = wh, since, until
        done = {}
        if wh.has_data(JOURNAL_TABLE):
            rows = wh.spark.read.schema(JOURNAL_DDL).parquet(wh.path(JOURNAL_TABLE)).where((F.col("since") == since) & (F.col("until") == until))
            for row in rows.orderBy("recorded_at").collect():  # a few rows per table and day of each run
                done.setdefault(row["run"], []).append(row)
        unfinished = [run for run, rows in done.items() if all(row["step"] != "finished" for row in rows)]
        self.run = unfinished[-1] if unfinished else uuid.uuid4().hex
        self.rows = done.get(self.run, [])

    def add(self, step: str, table: str | None = None, days: list[tuple[str | None, int, int]] = ((None, 0, 0),)) -> None:
        at = time.time_ns()
        rows = [(self.run, self.since, self.until, step, table, *day, at) for day in days]
        frame = self.wh.spark.createDataFrame(rows, JOURNAL_DDL)
        frame.coalesce(1).write.mode("append").parquet(self.wh.path(JOURNAL_TABLE))
        self.rows += frame.collect()

    def has(self, step: str, table: str) -> bool:
        return any(row["step"] == step and row["table_name"] == table for row in self.rows)

    def masked_days(self, table: str) -> list[str]:
        return sorted({row["day"] for row in self.rows if row["step"] == "staged" and row["table_name"] == table and row["masked_rows"]})

    def summary(self) -> list[tuple[str, str, int, int]]:
        staged = [row for row in self.rows if row["step"] == "staged" and row["day"] is not None]
        return [(row["table_name"], row["day"], row["row_count"], row["masked_rows"]) for row in staged if row["table_name"] != REJECTED_TABLE]


def _rejected_parts() -> tuple[Column, Column]:
    """The user name in a rejected line, and whether the line is too short to tell whose it is."""
    fields = F.split("line", r"\|", -1)
    return F.get(fields, F.lit(USER_FIELD)), F.size(fields) < COMMON_FIELDS


def _masked_line() -> Column:
    """The line without address and user name; all of it goes if it is too short to tell where they stand."""
    fields = F.split("line", r"\|", -1)
    kept = F.transform(fields, lambda field, i: F.when(i.isin(IP_FIELD, USER_FIELD) | (field == F.get(fields, F.lit(USER_FIELD))), "").otherwise(field))
    return F.when(_rejected_parts()[1], F.lit("")).otherwise(F.array_join(kept, "|"))


def mask_inactive_users(wh: Warehouse, since: str, until: str, on_step: Callable[[str, str], None] | None = None) -> DataFrame:
    """Blank ``user_name`` and ``ip`` of every user without an accepted login from day ``since`` to ``until``.

    A user is an exact, non-empty name. Rows of active users and rows without a name
    stay as they are, as do all other columns. Stored rejected lines lose the same names
    and addresses; those too short to tell whose they are lose their text. Returns
    (table_name, day, row_count, masked_rows) for every stored day of the eight tables;
    masking again finds nothing. ``on_step`` is called with each step and table that
    the journal has recorded; an exception from it stops the run there.
    """
    journal = _Journal(wh, since, until)
    notify = on_step or (lambda step, table: None)
    logins = wh.read("ingest_logins").where(F.col("day").between(since, until) & (F.col("user_name") != ""))
    active_path = f"{wh.path(STAGING_TABLE)}/{journal.run}/active_users"
    # Kept for the whole run, so that a later login does not change it half-way.
    if not journal.has("started", "active_users"):
        logins.select(F.col("user_name").alias("_active")).distinct().write.mode("overwrite").parquet(active_path)
        journal.add("started", "active_users")
    active = wh.spark.read.schema("_active string").parquet(active_path)

    for table in [*NAMED_TABLES, REJECTED_TABLE]:
        if journal.has("done", table) or not wh.has_data(table):
            continue
        rejected = table == REJECTED_TABLE
        ddl = schemas.REJECTED_LINES_DDL if rejected else schemas.TABLE_DDL[table]
        staged_path = f"{wh.path(STAGING_TABLE)}/{journal.run}/{table}"
        if not journal.has("staged", table):
            _stage(wh, table, ddl, active, staged_path, journal)
            notify("staged", table)
        days = journal.masked_days(table)
        if days:
            wh.replace_partitions(wh.spark.read.schema(ddl).parquet(staged_path), table, days, ddl, "day")
        journal.add("done", table)
        notify("done", table)
    wh.remove_own_folder(f"{wh.path(STAGING_TABLE)}/{journal.run}")
    summary = journal.summary()
    journal.add("finished")
    return wh.spark.createDataFrame(summary, SUMMARY_DDL)


def _stage(wh: Warehouse, table: str, ddl: str, active: DataFrame, path: str, journal: _Journal) -> None:
    """Write the masked rows of every day that has any, and record all days' counts."""
    rows = wh.read(table, ddl)
    if table == REJECTED_TABLE:
        name, too_short = _rejected_parts()
        named = (F.coalesce(name, F.lit("")) != "") | (too_short & (F.col("line") != ""))
        blanks = {"line": _masked_line()}
    else:
        name, too_short = F.col("user_name"), F.lit(False)
        named = F.col("user_name") != ""
        blanks = {"user_name": F.lit(""), "ip": F.lit("")}
    # One row per active user, so a name that many rows share is split among tasks.
    marked = rows.withColumn("_name", name).join(active, F.col("_name") == F.col("_active"), "left")
    gone = F.coalesce(named & (F.col("_active").isNull() | too_short), F.lit(False))
    counts = marked.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.count_if(gone).alias("masked")).orderBy("day").collect()
    days = [row["day"] for row in counts if row["masked"]]
    if days:
        masked = marked.where(F.col("day").isin(days)).withColumn("_gone", gone)
        masked = masked.select(*[F.when(F.col("_gone"), blanks[c]).otherwise(F.col(c)).alias(c) if c in blanks else F.col(c) for c in rows.columns])
        masked.write.mode("overwrite").parquet(path)
    journal.add("staged", table, [(row["day"], row["n"], row["masked"]) for row in counts] or [(None, 0, 0)])
