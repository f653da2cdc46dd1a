"""Physical plans: joins, pruning and the absence of Python evaluation."""

import contextlib
import io
import re

import pytest

from sitepulse import jobs
from sitepulse.constants import ACTION_KIND, LOGIN_KIND, TIMEOUT_KIND
from sitepulse.plans import cleaning


def plan_text(frame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_range_lookup_is_a_hash_join(spark, folder):
    text = plan_text(jobs.ingest_logins.__wrapped__(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


JOB_NAMES = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "") == "sitepulse.jobs"
    and name not in {"tables", "last_run_day", "backfill_warehouse", "export_daily_reports", "export_monthly_reports", "user_site_components"}
]


def test_day_filter_and_pruning_pass_the_accept_filter(spark, folder):
    rates = jobs.compute_fault_rates(spark, folder).where("day = '20240215'")
    text = rates._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Generate explode") == 2
    below = text.split("Generate explode")[1:]
    # The first scan drives an outer join; the join's other side is not filtered by its day.
    assert "20240215" in below[0]
    assert not any("AS method_params" in part or "AS line" in part for part in below)


def test_one_day_reads_its_files_only(spark, folder):
    from sitepulse.sources.raw import RawInputs

    text = plan_text(RawInputs(spark, folder).lines_of_days("login", {"20240215"}))
    assert "PushedFilters: [In(file_name" in text or "PushedFilters: [IsNotNull(file_name), EqualTo(file_name" in text


def test_warehouse_reads_prune_partitions(spark, tmp_path):
    from sitepulse.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    frame = spark.createDataFrame([("c1", "202401", 1, "20240101"), ("c1", "202401", 2, "20240102")], "channel string, month string, site_count_day bigint, day string")
    wh.replace_partitions(frame, "count_new_sites", ["20240101", "20240102"])
    read = wh.read_days("count_new_sites", ["20240102"])
    text = plan_text(read)
    assert "PartitionFilters: [isnotnull(day" in text and "20240102" in text
    assert [r["site_count_day"] for r in read.collect()] == [2]


def test_rejected_lines_are_parsed_no_further_than_their_reason(spark, folder):
    from sitepulse.plans import cleaning
    from sitepulse.sources.raw import RawInputs

    parsed = cleaning.parse_login_lines(RawInputs(spark, folder).login_lines)
    text = cleaning.rejected_lines(parsed, "login")._jdf.queryExecution().optimizedPlan().toString()
    assert "reason" in text
    assert not any(f"AS {name}" in text or f", {name}," in text for name in ("browser_type", "user_name", "theme", "page_num"))


def test_fact_tables_are_copied_without_a_shuffle(spark, tmp_path, monkeypatch):
    from sitepulse import warehouse

    hints, frames = [], type(spark.range(1))
    hint = frames.hint
    monkeypatch.setattr(frames, "hint", lambda frame, name, *columns: hints.append(name) or hint(frame, name, *columns))
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    frame = spark.createDataFrame([("c1", "202401", 1, "20240101")], "channel string, month string, site_count_day bigint, day string")
    wh.replace_partitions(frame, "count_new_sites", ["20240101"], rebalance=False)
    assert not hints and wh.read("count_new_sites").count() == 1
    assert {"build_login_facts", "build_action_facts", "build_error_facts"} <= warehouse.COPIED_TABLES


def test_line_parsers_are_small_enough_to_be_compiled(spark, capsys):
    """The JVM only interprets methods of more than 8000 bytes."""
    lines = spark.createDataFrame([("h.login.2024-02-01.log", "a|b")], "file_name string, line string")
    for kind, parse in {LOGIN_KIND: cleaning.parse_login_lines, ACTION_KIND: cleaning.parse_action_lines, TIMEOUT_KIND: cleaning.parse_timeout_lines}.items():
        cleaning.accepted_lines(lines, kind).explain(mode="codegen")
        cleaning.rejected_lines(parse(lines), kind).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
