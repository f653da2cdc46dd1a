"""Landed monthly resource-count documents.

Each document is a JSON object whose top-level keys ``unitCount``,
``contentGroupCount``, ``contentCount``, ``appGroupCount`` and
``sitetmplCount`` hold integers or quoted integers. Other keys, nested
objects and white space are ignored. A document that is not a JSON object,
or lacks one of the counts, is rejected with a reason instead of failing
the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sitepulse.constants import RESOURCE_KEYS
from sitepulse.functions.fields import INTEGER_TEXT, is_json_object

# Report column stems of the five counts, in document-key order.
COUNT_COLUMNS = ("unit_count", "content_group_count", "content_count", "app_group_count", "sitetmpl_count")

# Counts are read as text, so that both numbers and quoted numbers survive.
_TEXT_SCHEMA = StructType([StructField(k, StringType()) for k in RESOURCE_KEYS])


def parse_resource_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per document with five counts and a reject reason."""
    doc = F.from_json(F.col("payload"), _TEXT_SCHEMA)
    texts = {k: F.trim(doc.getField(k)) for k in RESOURCE_KEYS}
    values = {k: F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint")) for k, t in texts.items()}
    reason = F.when(~is_json_object(F.col("payload")), F.lit("not a JSON object"))
    for k in RESOURCE_KEYS:
        reason = reason.when(doc.getField(k).isNull(), F.lit(f"missing {k}"))
    for k in RESOURCE_KEYS:
        reason = reason.when(values[k].isNull(), F.lit(f"{k} is not an integer"))
    parsed = snapshots.select(
        "month", "fetched_at", "payload", *[values[k].alias(c) for k, c in zip(RESOURCE_KEYS, COUNT_COLUMNS)], reason.alias("reject_reason")
    )
    accepted = F.col("reject_reason").isNull()
    return parsed.select(
        "month",
        "fetched_at",
        "payload",
        *[F.when(accepted, F.col(c)).alias(c) for c in COUNT_COLUMNS],
        "reject_reason",
    )
