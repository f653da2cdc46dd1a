"""Scanning raw log lines and tagging them with kind and day.

A line belongs to the day named in its file, never to its own timestamp.
Logs arrive either as text files named ``<host>.<kind>.<yyyy-MM-dd>.log`` or
already landed as ``(file_name, line)`` tables; both end up as the same
``(kind, day, file_name, line)`` rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.fields import file_day, file_kind


def tag_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` and ``day`` from the file name to ``(file_name, line)`` rows."""
    return lines.select(
        file_kind(F.col("file_name")).alias("kind"),
        file_day(F.col("file_name")).alias("day"),
        "file_name",
        "line",
    )


def scan_log_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union several landed line tables into one tagged scan."""
    frames = [tag_lines(t.select("file_name", "line")) for t in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_log_files(spark: SparkSession, directory: str, kind: str, days: Iterable[str] | None = None) -> DataFrame:
    """Read raw log text files of one kind as ``(file_name, line)`` rows.

    ``days`` (yyyyMMdd) restricts the read to those days' files through a
    file-name filter, so other days' files are never opened; a day without
    files yields no rows rather than an error.
    """
    if days is None:
        name_filter = f"*.{kind}.*.log"
    else:
        wanted = sorted({f"{d[:4]}-{d[4:6]}-{d[6:8]}" for d in days})
        if not wanted:
            return spark.createDataFrame([], "file_name string, line string")
        name_filter = f"*.{kind}.{{{','.join(wanted)}}}.log"
    # A file that cannot be read must not pass for an empty one, whatever the session says.
    strict = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
    return (
        spark.read.options(pathGlobFilter=name_filter, **strict)
        .text(directory)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    )
