"""Access to the landed raw inputs of the warehouse.

The raw inputs are Parquet tables in one folder, one file or folder per
table: ``login_lines``, ``action_lines`` and ``timeout_lines`` hold
``(file_name, line)`` pairs as the log shippers delivered them;
``ip_ranges`` holds the range file's lines; ``product_lines`` is the
channel dimension source; ``resource_snapshots`` holds monthly
resource-count documents; ``site_registry`` holds registry rows written
before the logs begin.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.constants import ACTION_KIND, LOGIN_KIND, TIMEOUT_KIND
from sitepulse.functions.fields import file_day

LOG_TABLES = {LOGIN_KIND: "login_lines", ACTION_KIND: "action_lines", TIMEOUT_KIND: "timeout_lines"}


class RawInputs:
    """Lazily opened raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def lines(self, kind: str) -> DataFrame:
        """``(file_name, line)`` rows of one log kind."""
        return self.table(LOG_TABLES[kind]).select("file_name", "line")

    @cached_property
    def file_days(self) -> dict[str, dict[str, str]]:
        """Per log kind, the day of each of its files; listed once for each set of inputs."""
        named = {k: self.file_names(k).select("file_name", file_day(F.col("file_name")).alias("day")) for k in LOG_TABLES}
        return {k: {r["file_name"]: r["day"] for r in rows.where("day is not null").collect()} for k, rows in named.items()}

    def lines_of_days(self, kind: str, days: set[str]) -> DataFrame:
        """Lines of the files dated ``days``; their names are a filter that the scan can use to skip data."""
        files = self.file_days[kind]
        return self.lines(kind).where(F.col("file_name").isin([name for name, day in files.items() if day in days]))

    def file_names(self, kind: str) -> DataFrame:
        """Distinct source file names of one log kind (few rows; deduplicated map-side)."""
        return self.table(LOG_TABLES[kind]).select("file_name").distinct()

    @cached_property
    def login_lines(self) -> DataFrame:
        return self.lines(LOGIN_KIND)

    @cached_property
    def action_lines(self) -> DataFrame:
        return self.lines(ACTION_KIND)

    @cached_property
    def timeout_lines(self) -> DataFrame:
        return self.lines(TIMEOUT_KIND)

    @cached_property
    def ip_range_lines(self) -> DataFrame:
        return self.table("ip_ranges").select("line")

    @cached_property
    def product_lines(self) -> DataFrame:
        return self.table("product_lines")

    @cached_property
    def resource_snapshots(self) -> DataFrame:
        return self.table("resource_snapshots")

    @cached_property
    def site_registry(self) -> DataFrame:
        return self.table("site_registry")
