"""Streams stopped after their first micro-batch and restarted on the same checkpoint.

All lines are made up for the test.
"""

import time

from sitepulse.plans import cleaning, metrics
from sitepulse.sources.ip_ranges import load_ip_ranges
from sitepulse.streaming import logins
from sitepulse.streaming.fault_rates import fault_rates_stream, run_fault_rates
from sitepulse.streaming.logins import ingest_logins_stream, run_login_ingest
from tests.builders import IP_X, IP_Y, RANGE_LINES, action_line, file_name, login_line, timeout_line

DAYS = ["20240130", "20240131", "20240201"]


def land(spark, folder, kind, rows):
    """One Parquet file per day, written in day order."""
    for day in DAYS:
        mine = [(file_name(kind, day), line) for d, line in rows if d == day]
        spark.createDataFrame(mine, "file_name string, line string").coalesce(1).write.mode("append").parquet(str(folder))


def stop_after_first_batch(writer):
    query = writer.trigger(processingTime="200 milliseconds").start()
    deadline = time.time() + 120
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.2)
    query.stop()
    assert query.recentProgress, "the stream made no progress"


def test_login_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    logins = [(d, login_line(d, f"0{h}:00", s, ip)) for d in DAYS for h, s, ip in [(8, "a", IP_X), (9, "b", IP_Y), (9, "b", IP_Y)]]
    logins.append((DAYS[0], "not a valid line"))
    land(spark, tmp_path / "landing", "login", logins)
    ranges = spark.createDataFrame([(r,) for r in RANGE_LINES], "line string")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stop_after_first_batch(ingest_logins_stream(spark, str(tmp_path / "landing"), ranges, out, ckpt, max_files_per_trigger=1))
    got = run_login_ingest(spark, str(tmp_path / "landing"), ranges, out, ckpt, max_files_per_trigger=1)
    lines = spark.createDataFrame([(file_name("login", d), l) for d, l in logins], "file_name string, line string")
    want = cleaning.ingest_logins(lines, load_ip_ranges(ranges))
    cols = [c for c in want.columns if c != "process_timestamp"]
    assert got.count() == 9
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert [r["line"] for r in rejected] == ["not a valid line"]


def test_fault_rate_stream_restart(spark, tmp_path):
    actions = [(d, action_line(d, "08:00", s)) for d in DAYS for s in ["a", "b"]]
    timeouts = [(d, timeout_line(d, "08:00", "a")) for d in DAYS[:2]]
    land(spark, tmp_path / "actions", "newAction", actions)
    land(spark, tmp_path / "timeouts", "overtime", timeouts)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stop_after_first_batch(fault_rates_stream(spark, str(tmp_path / "actions"), str(tmp_path / "timeouts"), out, ckpt, max_files_per_trigger=1))
    got = run_fault_rates(spark, str(tmp_path / "actions"), str(tmp_path / "timeouts"), out, ckpt, max_files_per_trigger=1)
    rows = sorted((r["day"], r["error_cnt"], r["operate_cnt"]) for r in got.collect())
    assert rows == [(DAYS[0], 1, 2), (DAYS[1], 1, 2), (DAYS[2], 0, 2)]
    assert got.columns == metrics.FAULT_RATE_COLUMNS


def test_login_batches_hold_plain_lines(spark, tmp_path, monkeypatch):
    written = {}
    write = logins.write_batch_partitions

    def spy(frame, folder, *rest):
        written[folder.rsplit("/", 1)[1]] = frame._jdf.queryExecution().optimizedPlan().toString()
        write(frame, folder, *rest)

    monkeypatch.setattr(logins, "write_batch_partitions", spy)
    lines = spark.createDataFrame([(file_name("login", "20240201"), login_line("20240201", "01:00", "a", IP_X))], "file_name string, line string")
    lines.write.parquet(str(tmp_path / "in"))
    ranges = spark.createDataFrame([], "line string")
    logins.run_login_ingest(spark, str(tmp_path / "in"), ranges, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    # Rejects need no column of the cleaned table.
    assert set(written) == {"logins", "rejected"} and "browser_type" not in written["rejected"]
