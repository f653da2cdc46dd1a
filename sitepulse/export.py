"""Delivery of report partitions to an external relational database.

Each report's rows for the requested days (or months) are appended to a
database table named after the report, in the fixed export column order,
partition column included. Appending is not idempotent: a rerun appends
the same rows again, as the consuming dashboards expect a log of loads.
Connection details are arguments; nothing is read from code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitepulse import schemas
from sitepulse.warehouse import Warehouse


class JdbcTarget:
    """Appends frames to tables of a JDBC database.

    ``properties`` are passed to the JDBC writer (user, password, driver,
    ``batchsize``, ``numPartitions`` and so on). Each task opens its own
    connection; ``numPartitions`` bounds the number of concurrent writers.
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None):
        self.url = url
        self.properties = dict(properties or {})

    def append(self, frame: DataFrame, table: str) -> None:
        writer = frame.write.mode("append").format("jdbc").option("url", self.url).option("dbtable", table)
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        writer.save()


class ParquetOutbox:
    """Appends frames to one Parquet folder per target under ``root``.

    For environments where the database is loaded from files by another
    tool; the rows and their order of columns are the same as over JDBC.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def append(self, frame: DataFrame, table: str) -> None:
        frame.write.mode("append").parquet(f"{self.root}/{table}")

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """All rows appended to ``table``; none if there was no delivery yet."""
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.root}/{table}")


def target_from_session(spark: SparkSession, fallback_root: str):
    """A JDBC target when the session names one, otherwise a Parquet outbox.

    The JDBC URL is read from ``spark.sitepulse.export.url``; other
    ``spark.sitepulse.export.<option>`` settings become writer options.
    """
    url = spark.conf.get("spark.sitepulse.export.url", None)
    if not url:
        return ParquetOutbox(fallback_root)
    prefix = "spark.sitepulse.export."
    settings = dict(spark.sparkContext.getConf().getAll())
    settings.update(spark.conf.getAll)
    props = {k[len(prefix):]: v for k, v in settings.items() if k.startswith(prefix) and k != prefix + "url"}
    return JdbcTarget(url, props)


def export_reports(wh: Warehouse, reports: Iterable[str], values: Iterable[str], target) -> DataFrame:
    """Append the reports' partitions ``values`` to ``target``.

    Returns ``(target, <partition column>, row_count)`` per report and
    partition with rows, the rows delivered.
    """
    values = sorted(set(values))
    summary = None
    column = None
    for report in reports:
        column = schemas.partition_column(report)
        frame = wh.read(report).where(F.col(column).isin(values)).select(*schemas.EXPORT_COLUMNS[report])
        target.append(frame, report)
        counts = frame.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(report).alias("target"), column, "row_count"
        )
        summary = counts if summary is None else summary.unionByName(counts)
    return summary


def export_daily(wh: Warehouse, days: Iterable[str], target) -> DataFrame:
    return export_reports(wh, schemas.DAILY_EXPORTS, days, target)


def export_monthly(wh: Warehouse, months: Iterable[str], target) -> DataFrame:
    return export_reports(wh, schemas.MONTHLY_EXPORTS, months, target)
