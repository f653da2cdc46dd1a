"""A hand-worked three-day history, as a set-based run and as a stored warehouse.

Sites a, b and null log under channel c1 and site c under c2; the dimension
names c1 only. All lines are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.sources.raw import RawInputs
from sitepulse.warehouse import Warehouse, backfill, build_days, rerun_check, resume
from tests.builders import IP_X, IP_Y, action_line, file_name, login_line, timeout_line, write_tables

D1, D2, D3 = "20240130", "20240131", "20240201"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    logins = [
        (D1, login_line(D1, "08:00", "a", IP_X, load="500ms")),
        (D1, login_line(D1, "09:00", "a", IP_Y, load="12000ms")),
        (D1, login_line(D1, "10:00", "b", IP_X, load="0ms")),
        (D2, login_line(D2, "08:00", "a", IP_Y, load="900ms")),
        (D2, login_line(D2, "09:00", "c", IP_Y, channel="c2", load="10000ms")),
        (D3, login_line(D3, "08:00", "b", IP_X, load="9999ms")),
    ]
    actions = [(D1, action_line(D1, "08:00", s)) for s in ["a", "a", "b", "null"]]
    actions += [(D2, action_line(D2, "08:00", "a")), (D3, action_line(D3, "08:00", "b"))]
    timeouts = [(D1, timeout_line(D1, "08:00", "a")), (D1, timeout_line(D1, "08:30", "a"))]
    timeouts += [(D2, timeout_line(D2, "08:00", "a")), (D2, timeout_line(D2, "08:00", "b")), (D2, timeout_line(D2, "08:00", "c", channel="c2"))]

    def named(kind, rows):
        return [(file_name(kind, d), line) for d, line in rows]

    folder = tmp_path_factory.mktemp("three-days")
    return write_tables(spark, folder, named("login", logins), named("newAction", actions), named("overtime", timeouts))


def rows(frame, *cols):
    return sorted(tuple(r[c] for c in cols) for r in frame.collect())


def test_registrations(spark, tables):
    got = rows(jobs.register_new_sites(spark, tables), "day", "site_domain", "city", "channel")
    assert got == [(D1, "a", "X", "c1"), (D1, "b", "X", "c1"), (D2, "c", "Y", "c2")]
    assert rows(jobs.count_new_sites(spark, tables), "day", "channel", "site_count_day") == [(D1, "c1", 2), (D2, "c2", 1)]


def test_site_list(spark, tables):
    got = rows(jobs.build_site_list(spark, tables), "day", "site_domain", "load_time_mark", "load_error_mark", "start_date")
    assert got == [(D1, "a", 2, 1, D1), (D1, "b", 0, 0, D1), (D2, "a", 1, 1, D1), (D2, "c", 2, 1, D2), (D3, "b", 1, 0, D1)]


def test_activity_and_fault_rates(spark, tables):
    assert rows(jobs.count_active_sites(spark, tables), "day", "channel", "activity_count_day") == [
        (D1, "c1", 2), (D2, "c1", 1), (D2, "c2", 1), (D3, "c1", 1)
    ]
    got = rows(jobs.compute_fault_rates(spark, tables), "day", "channel", "error_cnt", "operate_cnt", "fault_rate_day")
    assert got == [(D1, "c1", 1, 3, pytest.approx(1 / 3)), (D2, "c1", 2, 1, 2.0), (D3, "c1", 0, 1, 0.0)]


def test_reports(spark, tables):
    assert rows(jobs.report_new_sites_by_city(spark, tables), "day", "channel", "channel_name", "city", "user_dis_count") == [
        (D1, "c1", "Channel One", "X", 2), (D2, "c2", None, "Y", 1)
    ]
    totals = rows(jobs.report_daily_site_total(spark, tables), "day", "channel", "site_count_day", "month")
    assert totals == [(D1, "c1", 2, "202401"), (D2, "c1", 2, "202401"), (D2, "c2", 1, "202401"), (D3, "c1", 2, "202401"), (D3, "c2", 1, "202401")]
    assert rows(jobs.report_monthly_site_total(spark, tables), "month", "channel", "site_count_mth") == [
        ("202401", "c1", 2), ("202401", "c2", 1), ("202402", "c1", 2), ("202402", "c2", 1)
    ]
    assert rows(jobs.report_monthly_activity(spark, tables), "month", "channel", "activity_count_mth") == [
        ("202401", "c1", 1), ("202401", "c2", 1), ("202402", "c1", 1)
    ]
    rates = {(r["month"], r["channel"]): r["fault_rate_mth"] for r in jobs.report_monthly_fault_rate(spark, tables).collect()}
    assert rates[("202401", "c1")] == pytest.approx(7 / 6)


def _stored(wh, table):
    return wh.read(table).drop("process_timestamp")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_day_by_day_equals_one_pass(spark, tables, tmp_path):
    raw = RawInputs(spark, tables)
    one = Warehouse(spark, str(tmp_path / "one"))
    backfill(one, raw, process_time="1")
    daily = Warehouse(spark, str(tmp_path / "daily"))
    backfill(daily, raw, process_time="2", days_per_step=1)
    for table in ["register_new_sites", "build_site_list", "report_daily_site_total", "report_monthly_site_total", "compute_fault_rates"]:
        assert _same(_stored(one, table), _stored(daily, table)), table


def test_rerun_changes_nothing(spark, tables, tmp_path):
    raw = RawInputs(spark, tables)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    backfill(wh, raw)
    result = rerun_check(wh, raw, D2).collect()
    assert len(result) == 19
    assert all(r["rows_before"] == r["rows_after"] and r["changed_rows"] == 0 for r in result)


def test_resume_after_stop_matches_backfill(spark, tables, tmp_path):
    raw = RawInputs(spark, tables)
    full = Warehouse(spark, str(tmp_path / "full"))
    expected = backfill(full, raw)
    stopped = Warehouse(spark, str(tmp_path / "stopped"))
    build_days(stopped, raw, [D1])
    seen = []

    class Stop(Exception):
        pass

    def stop_after_five(table):
        seen.append(table)
        if len(seen) == 5:
            raise Stop

    with pytest.raises(Stop):
        build_days(stopped, raw, [D2], on_table_written=stop_after_five)
    assert _same(resume(stopped, raw), expected)


def test_empty_day_clears_stale_partition(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path / "raw", [(file_name("login", D1), login_line(D1, "08:00", "a", IP_X))], [], []
    )
    raw = RawInputs(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    build_days(wh, raw, [D1])
    assert wh.read("register_new_sites").count() == 1
    emptied = write_tables(spark, tmp_path / "raw2", [(file_name("login", D1), "not a valid line")], [], [])
    build_days(wh, RawInputs(spark, emptied), [D1])
    assert wh.read("register_new_sites").count() == 0
    assert wh.read("ingest_logins").where(F.col("day") == D1).count() == 0


def test_exports_append_every_time(spark, tables, tmp_path):
    from sitepulse import schemas
    from sitepulse.export import ParquetOutbox, export_daily, export_monthly

    raw = RawInputs(spark, tables)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    backfill(wh, raw)
    outbox = ParquetOutbox(str(tmp_path / "outbox"))
    first = {(r["target"], r["day"]): r["row_count"] for r in export_daily(wh, [D1, D2, D3], outbox).collect()}
    export_daily(wh, [D1, D2, D3], outbox)
    for report in schemas.DAILY_EXPORTS:
        stored = wh.read(report)
        delivered = spark.read.parquet(str(tmp_path / "outbox" / report))
        assert delivered.columns == schemas.EXPORT_COLUMNS[report]
        assert delivered.count() == 2 * stored.count()
        for r in stored.groupBy("day").count().collect():
            assert first[(report, r["day"])] == r["count"]
    monthly = {(r["target"], r["month"]): r["row_count"] for r in export_monthly(wh, ["202401", "202402"], outbox).collect()}
    assert monthly[("report_monthly_site_total", "202401")] == 2


def test_churn_scores_cover_recent_sites(spark, tables):
    scores = jobs.churn_risk_scores(spark, tables).collect()
    # Every site with a login in the 30 days up to the last run day gets one score in [0, 1].
    assert sorted(r["site_domain"] for r in scores) == ["a", "b", "c"]
    assert all(0.0 <= r["risk_score"] <= 1.0 for r in scores)
    by_site = {r["site_domain"]: r for r in scores}
    assert by_site["b"]["days_since_login"] == 0 and by_site["a"]["days_since_login"] == 1


def test_stopped_rerun_is_redone_on_resume(spark, tables, tmp_path):
    raw = RawInputs(spark, tables)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    expected = backfill(wh, raw).collect()
    assert wh.completed_days() == {D1, D2, D3}

    class Stop(Exception):
        pass

    def stop_at_once(table):
        raise Stop

    with pytest.raises(Stop):
        build_days(wh, raw, [D2], on_table_written=stop_at_once)
    assert wh.completed_days() == {D1, D3}
    assert sorted(map(tuple, resume(wh, raw).collect())) == sorted(map(tuple, expected))
    assert wh.completed_days() == {D1, D2, D3}


def test_export_target_reads_session_settings(spark, tmp_path):
    from sitepulse.export import JdbcTarget, ParquetOutbox, target_from_session

    assert isinstance(target_from_session(spark, str(tmp_path)), ParquetOutbox)
    other = spark.newSession()
    # A made-up connection for the test; nothing is opened.
    other.conf.set("spark.sitepulse.export.url", "jdbc:example://warehouse-db/reports")
    other.conf.set("spark.sitepulse.export.batchsize", "10000")
    target = target_from_session(other, str(tmp_path))
    assert isinstance(target, JdbcTarget)
    assert target.url == "jdbc:example://warehouse-db/reports" and target.properties == {"batchsize": "10000"}
