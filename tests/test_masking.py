"""Masking of inactive users: nothing else changes, and a stopped run can be finished."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitepulse import schemas
from sitepulse.masking import NAMED_TABLES, mask_inactive_users
from sitepulse.sources.raw import RawInputs
from sitepulse.warehouse import Warehouse, build_days
from tests.builders import random_tables

DAYS = ["20240201", "20240202", "20240203"]


class Stopped(RuntimeError):
    pass


def contents(wh):
    return {table: [row.asDict() for row in wh.read(table).collect()] for table in NAMED_TABLES}


def expected(before, active):
    masked = {}
    for table, rows in before.items():
        masked[table] = Counter()
        for row in rows:
            if row["user_name"] and row["user_name"] not in active:
                row = row | {"user_name": "", "ip": ""}
            masked[table][tuple(row.items())] += 1
    return masked


@pytest.mark.parametrize("stop_at", [("staged", "build_login_facts"), ("done", "register_new_sites")])
def test_masks_inactive_users_only(spark, tmp_path, stop_at):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    build_days(wh, RawInputs(spark, random_tables(spark, tmp_path / "raw", DAYS, seed=5)), DAYS)
    before = contents(wh)
    # Made up: u2 stopped logging in after the first day.
    rows = wh.read("ingest_logins").where("not (user_name = 'u2' and day > '20240201')").checkpoint()
    wh.replace_partitions(rows, "ingest_logins", DAYS)
    before["ingest_logins"] = contents(wh)["ingest_logins"]
    active = {r["user_name"] for r in before["ingest_logins"] if r["day"] >= "20240202"} - {""}
    assert "u2" not in active and active

    def stop(step, table):
        if (step, table) == stop_at:
            raise Stopped

    with pytest.raises(Stopped):
        mask_inactive_users(wh, "20240202", "20240203", stop)
    summary = mask_inactive_users(wh, "20240202", "20240203").collect()

    want = expected(before, active)
    after = contents(wh)
    assert {table: Counter(tuple(row.items()) for row in rows) for table, rows in after.items()} == want
    for row in summary:
        old = [r for r in before[row["table_name"]] if r["day"] == row["day"]]
        hidden = sum(bool(r["user_name"]) and r["user_name"] not in active for r in old)
        assert (row["row_count"], row["masked_rows"]) == (len(old), hidden)
    assert len(summary) == len({(table, r["day"]) for table, rows in before.items() for r in rows})
    lines = wh.read("rejected_lines", schemas.REJECTED_LINES_DDL)
    assert lines.where(F.col("line").contains("u1") | F.col("line").contains("10.0.")).count() == 0
    assert lines.count() == len(DAYS)
    assert all(row["masked_rows"] == 0 for row in mask_inactive_users(wh, "20240202", "20240203").collect())
