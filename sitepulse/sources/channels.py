"""The channel dimension, refreshed from the product-line table.

The source is a database table (``ID, NAME, UNITTYPE, PRODUCT, PRODUCTID,
MANAGER, APITYPE``). Rows are copied as they are: no deduplication,
trimming or case change, so a code listed twice multiplies report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_product_lines_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the whole product-line table over JDBC; connection details are arguments."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    frame = reader.load()
    return frame.toDF(*[c.lower() for c in frame.columns])


def refresh_channels(product_lines: DataFrame) -> DataFrame:
    """Channel rows: ``name`` becomes channel_name and ``unittype`` channel."""
    cols = {c.lower(): c for c in product_lines.columns}
    return product_lines.select(
        F.col(cols["id"]).cast("string").alias("id"),
        F.col(cols["name"]).cast("string").alias("channel_name"),
        F.col(cols["unittype"]).cast("string").alias("channel"),
        F.col(cols["product"]).cast("string").alias("product"),
        F.col(cols["productid"]).cast("string").alias("productid"),
        F.col(cols["manager"]).cast("string").alias("manager"),
        F.col(cols["apitype"]).cast("string").alias("apitype"),
    )
