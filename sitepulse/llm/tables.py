"""Stored intermediate tables, gapless numbering of rows, and each row's follower."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.storage import scratch_folder

# Neighbouring rows that one task sorts together.
ROWS_PER_BLOCK = 2000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to a new shared folder and read from there.

    Cuts the lineage, so lost executors never cause earlier steps to run again.
    """
    folder = scratch_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def numbered(frame: DataFrame, order: list[str], position: str) -> DataFrame:
    """Adds ``position``, counting all rows from 0 in the order of the columns ``order``.

    Rows are sorted in range partitions; only the partitions' row counts meet
    in one task. Rows equal in all of ``order`` get different positions.
    """
    at = "_row_in_partition"
    rows = stored(
        frame.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id()),
        "numbered",
    )
    # The identifier holds the partition number above bit 33 and the row number below it.
    part = F.shiftright(at, 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        rows.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")  # one row per partition
        .withColumn(position, F.col("_start") + F.col(at).bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", at)
    )


def with_following(frame: DataFrame, position: str, column: str, name: str, **others: str) -> DataFrame:
    """Adds ``name``: ``column`` of the row at the next ``position``; the row at 0 follows the last.

    ``others`` names further columns to add in the same shuffle, each with the column that it is taken from.

    ``position`` counts the rows from 0 without gaps. Rows are dealt to blocks of
    neighbours, so each moves once; the first row of a block also goes to the
    block before it.
    """
    last = frame.count() - 1
    at = F.col(position)
    own = F.struct(F.floor(at / ROWS_PER_BLOCK).alias("block"), at.alias("at"), F.lit(True).alias("stays"))
    before = F.when(at == 0, F.lit(last)).otherwise(at - 1)
    ahead = F.struct(F.floor(before / ROWS_PER_BLOCK).alias("block"), (before + 1).alias("at"), F.lit(False).alias("stays"))
    dealt = frame.withColumn("_to", F.explode(F.when(at % ROWS_PER_BLOCK == 0, F.array(own, ahead)).otherwise(F.array(own))))
    ahead_of = Window.partitionBy("_to.block").orderBy("_to.at")
    return dealt.select("*", *(F.lead(column).over(ahead_of).alias(name) for name, column in {name: column, **others}.items())).where("_to.stays").drop("_to")
