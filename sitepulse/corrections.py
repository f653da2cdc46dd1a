"""Corrections of reports that were already delivered.

Deliveries only append. What a restated warehouse changes is delivered as rows
to delete and rows to insert, in two tables beside each report's own,
``<report>_deleted`` and ``<report>_inserted``, which the loader of the database
applies. The rows it then holds are those appended and inserted less those
deleted, repeats counted. Corrections are worked out against just that, so a
run that stopped part-way is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sitepulse import schemas
from sitepulse.export import ParquetOutbox
from sitepulse.restate import TOLERANCE
from sitepulse.storage import ScratchTables
from sitepulse.warehouse import Warehouse

CORRECTIONS_DDL = "target string, partition_value string, deleted_rows bigint, inserted_rows bigint"


def row_differences(rows: DataFrame) -> DataFrame:
    """Distinct ``rows`` with how often each must be deleted and inserted, as ``deleted`` and ``inserted``.

    ``rows`` has beside its own columns ``held`` and ``wanted``, how often a row is
    there and should be. Doubles that differ by less than ``TOLERANCE`` of their size
    are equal. NULL equals NULL. Rows without a difference are left out.
    """
    columns = [c for c in rows.columns if c not in ("held", "wanted")]
    numbers = [f.name for f in rows.schema.fields if isinstance(f.dataType, DoubleType)]
    rows = rows.groupBy(*columns).agg(F.sum("held").alias("held"), F.sum("wanted").alias("wanted"))
    if not numbers:
        missing = F.col("wanted") - F.col("held")
        rows = rows.select(*columns, F.greatest(-missing, F.lit(0)).alias("deleted"), F.greatest(missing, F.lit(0)).alias("inserted"))
        return rows.where("deleted > 0 or inserted > 0")

    # Rows with nearly equal numbers get the same levels, and count as one row.
    alike = [c for c in columns if c not in numbers]
    for i, name in enumerate(numbers):
        ascending = Window.partitionBy(*alike).orderBy(name)
        value, before = F.col(name), F.lag(name).over(ascending)
        near = F.abs(value - before) <= TOLERANCE * F.greatest(F.abs(value), F.abs(before))
        rows = rows.withColumn("_new_level", (~F.coalesce(near, value.isNull())).cast("int"))
        rows = rows.withColumn(f"_level_{i}", F.sum("_new_level").over(ascending.rowsBetween(Window.unboundedPreceding, 0)))
        alike.append(f"_level_{i}")
    group = Window.partitionBy(*alike)
    so_far = group.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, 0)

    def beyond(side: str, other: str):
        """Of a row's repeats on one side, those that the other side's rows like it do not cover."""
        excess = F.sum(side).over(so_far) - F.sum(other).over(group)
        return F.greatest(F.least(F.col(side), excess), F.lit(0))

    rows = rows.select(*columns, beyond("held", "wanted").alias("deleted"), beyond("wanted", "held").alias("inserted"))
    return rows.where("deleted > 0 or inserted > 0")


def deliver_corrections(wh: Warehouse, changes: DataFrame, outbox: ParquetOutbox) -> DataFrame:
    """Deliver what changed in the reports since they were delivered to ``outbox``.

    ``changes`` (table_name, partition_value) names the changed partitions of the
    warehouse, as restating returns them; other tables than reports are ignored.
    Returns (target, partition_value, deleted_rows, inserted_rows) of every
    partition with corrections.
    """
    reports = [*schemas.DAILY_EXPORTS, *schemas.MONTHLY_EXPORTS]
    changed: dict[str, list[str]] = {}
    for row in changes.where(F.col("table_name").isin(reports)).select("table_name", "partition_value").distinct().collect():
        changed.setdefault(row["table_name"], []).append(row["partition_value"])

    scratch, summary = ScratchTables(wh.spark, "corrections"), []
    for report in (r for r in reports if r in changed):
        column = schemas.partition_column(report)
        now = wh.read(report).select(*schemas.EXPORT_COLUMNS[report])
        rows = now.withColumns({"held": F.lit(0), "wanted": F.lit(1)})
        for table, times in ((report, 1), (f"{report}_inserted", 1), (f"{report}_deleted", -1)):
            rows = rows.unionByName(outbox.read(wh.spark, table, now.schema).withColumns({"held": F.lit(times), "wanted": F.lit(0)}))
        differences = scratch.store(row_differences(rows.where(F.col(column).isin(changed[report]))))
        for side in ("deleted", "inserted"):
            repeats = F.explode(F.sequence(F.lit(1), F.col(side))).alias("_repeat")
            outbox.append(differences.where(F.col(side) > 0).select(*now.columns, repeats).drop("_repeat"), f"{report}_{side}")
        counts = differences.groupBy(column).agg(F.sum("deleted"), F.sum("inserted"))
        summary += [(report, *row) for row in counts.collect()]  # one row per changed partition
        scratch.drop(differences)
    return wh.spark.createDataFrame(summary, CORRECTIONS_DDL)
