"""Display times, hours, lags and cohort weeks do not depend on the session time zone."""

import pytest

from sitepulse import jobs
from sitepulse.oracles import ORACLE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["report_site_errors", "build_page_deletions", "late_line_report", "hourly_activity", "new_site_retention"])
def test_results_ignore_session_zone(spark, data_root, name):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    folder = data_root / "sf0.001"
    assert_same_rows(getattr(jobs, name)(other, str(folder)), folder, ORACLE_SQL[name])
