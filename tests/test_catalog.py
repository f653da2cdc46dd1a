"""Warehouse tables found by name in the catalog."""

import pytest

from sitepulse import jobs, schemas
from sitepulse.catalog import DATABASES, publish, table_overview
from sitepulse.warehouse import Warehouse


def test_every_table_has_a_database():
    assert sorted(t for tables in DATABASES.values() for t in tables) == sorted(schemas.TABLE_DDL)


def test_sql_finds_all_rows(spark, data_root):
    folder = str(data_root / "sf0.001")
    found = {r["table_name"]: r for r in jobs.query_warehouse_catalog(spark, folder).collect()}
    assert set(found) == set(schemas.TABLE_DDL)
    for table in ("ingest_logins", "register_new_sites", "report_monthly_activity", "refresh_channels"):
        want = getattr(jobs, table)(spark, folder)
        column = schemas.partition_column(table)
        assert found[table]["row_count"] == want.count() > 0
        assert found[table]["column_count"] == len(want.columns)
        assert found[table]["partition_column"] == column
        assert found[table]["partitions"] == (want.select(column).distinct().count() if column else 0)
    assert all(c.description for c in spark.catalog.listColumns("dw.build_site_list"))


def test_publishing_again_changes_nothing_and_new_days_appear(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    one = spark.createDataFrame([("c1", "202401", 3, "20240101")], schemas.TABLE_DDL["count_new_sites"])
    two = spark.createDataFrame([("c1", "202401", 5, "20240102")], schemas.TABLE_DDL["count_new_sites"])
    for days, rows in enumerate((one, two), 1):
        wh.replace_written(rows, "count_new_sites")
        for _ in range(2):
            publish(wh)
            assert spark.table("dw.count_new_sites").count() == days
    assert table_overview(spark).where("row_count > 0").count() == 1


def test_tables_that_own_their_files_are_left_alone(spark, tmp_path):
    publish(Warehouse(spark, str(tmp_path / "warehouse")))
    spark.sql("DROP TABLE dim.refresh_channels")
    spark.sql("CREATE TABLE dim.refresh_channels (id string) USING parquet")
    try:
        with pytest.raises(ValueError, match="dim.refresh_channels"):
            publish(Warehouse(spark, str(tmp_path / "other")))
    finally:
        spark.sql("DROP TABLE dim.refresh_channels")
