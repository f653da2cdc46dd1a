"""Jobs against independent DuckDB statements over the same raw tables."""

import pytest

from sitepulse import jobs
from sitepulse.oracles import ORACLE_SQL
from tests.compare import assert_same_rows


# Jobs that build a whole stored warehouse first run on one folder only.
WAREHOUSE_JOBS = {"backfill_warehouse", "export_daily_reports", "export_monthly_reports"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    if name in WAREHOUSE_JOBS and folder != "sf0.001":
        pytest.skip("warehouse jobs are compared on one folder")
    tables_dir = data_root / folder
    frame = getattr(jobs, name)(spark, str(tables_dir))
    assert_same_rows(frame, tables_dir, ORACLE_SQL[name])
