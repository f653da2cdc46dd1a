"""Numbers worked out for each row, brought back to wide rows without moving those.

A row is known by its place: the Parquet file that holds it and its number there.
Small numbers of many rows are packed into bitmaps, a few bits a row. That table is
some thousand times smaller than the texts, so Spark sends it to them for as long as
it fits a broadcast, and only shuffles the texts beyond that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.tables import stored

PLACE = ["_file", "_row"]


def with_places(frame: DataFrame) -> DataFrame:
    """Adds the columns ``PLACE``, which are the same in every read. Rows that no file holds yet are stored first."""
    columns = [F.col("_metadata.file_path").alias("_file"), (F.col("_metadata.row_index") + 1).alias("_row")]
    try:
        return frame.select("*", *columns)
    except AnalysisException:
        return stored(frame, "placed").select("*", *columns)


def with_small_numbers(frame: DataFrame, numbers: DataFrame, name: str, most: int) -> DataFrame:
    """Adds ``name`` (0 to ``most``) from ``numbers``, which has it beside ``PLACE``; rows without one get 0."""
    bucket, bit = F.bitmap_bucket_number("_row"), F.bitmap_bit_position("_row")
    digits = [f"_digit_{d}" for d in range(most.bit_length())]
    # One bitmap per binary digit. NULL sets no bit.
    maps = [F.bitmap_construct_agg(F.when(F.bit_get(name, F.lit(d)) == 1, bit)).alias(digit) for d, digit in enumerate(digits)]
    packed = stored(numbers.groupBy(F.col("_file").alias("_in_file"), bucket.alias("_bucket")).agg(*maps), "packed-numbers")

    def value(digit: str) -> Column:
        byte = F.conv(F.hex(F.substring(digit, F.floor(bit / 8).cast("int") + 1, 1)), 16, 10)
        return F.coalesce(F.bit_get(byte.cast("int"), F.pmod(bit, F.lit(8)).cast("int")).cast("int"), F.lit(0))

    joined = frame.join(packed, (F.col("_file") == F.col("_in_file")) & (bucket == F.col("_bucket")), "left")
    number = reduce(lambda total, d: total + value(digits[d]) * (1 << d), range(len(digits)), F.lit(0))
    return joined.withColumn(name, number).drop("_in_file", "_bucket", *digits)
