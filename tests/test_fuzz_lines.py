"""Randomly mutated log lines: the Spark cleaning against the independent SQL parse.

All lines are made up for the test, from the valid templates in builders.py
with one or two random edits each (pipes, timestamps, agents, addresses,
counts, durations, themes, domains).
"""

import random

import pytest

from sitepulse import jobs
from sitepulse.oracles import ORACLE_SQL
from tests.builders import CHROME, FIREFOX, SAFARI, action_line, file_name, login_line, timeout_line, write_tables
from tests.compare import assert_same_rows

DAYS = ["20240130", "20240131", "20240201"]


def mutate(rng: random.Random, line: str) -> str:
    fields = line.split("|")
    edit = rng.randrange(14)
    i = rng.randrange(len(fields))
    if edit == 0:
        return line + "|" * rng.randint(1, 3)
    if edit == 1:
        return line + "|x"
    if edit == 2:
        fields[-1] = ""
    elif edit == 3:
        fields[i] = fields[i] + "|" + "y"
    elif edit == 4:
        fields[0] = fields[0][:-1]
    elif edit == 5:
        fields[0] = fields[0] + "7"
    elif edit == 6:
        fields[1] = rng.choice([FIREFOX, SAFARI, "", "null", "curl", CHROME + " Edg/1.2.3"])
    elif edit == 7:
        fields[2] = rng.choice(["1.2.3", "10.0.0.5.", "a.b.c.d", "1..2.3", "+1.2.3.4", "10.0.1.255", "999.1.1.1", ""])
    elif edit == 8 and len(fields) > 9:
        fields[9] = rng.choice(["pages=", "pages=x", "pages=1.5", "=4", "pages==3", "pages=99999999999", "pages=-2"])
    elif edit == 9:
        fields[-1] = rng.choice(["5", "ms", "7ms", "abcms", "-5ms", "10000ms", "123", "12.5ms", " 9ms"])
    elif edit == 10 and len(fields) > 11:
        fields[11] = rng.choice(["=", "==", "theme", "theme=", "theme=a=b", "=x", ""])
    elif edit == 11:
        fields[6] = rng.choice(["null", "", "NULL", "A.example", "站点.example"])
    elif edit == 12 and len(fields) > 8:
        fields[8] = rng.choice(["ab", "abc", "/page/deletePage", " /page/deletePage", "/page/deletepage"])
    elif edit == 13:
        fields[0] = rng.choice(["WARN  ", "[t-1] INFO ", "", "INFO\t"]) + fields[0].split(" ")[-1]
    return "|".join(fields)


@pytest.fixture(scope="module")
def fuzzed(spark, tmp_path_factory):
    rng = random.Random(20240130)
    logins, actions, timeouts = [], [], []
    for n in range(240):
        day = rng.choice(DAYS)
        hhmm = f"{rng.randrange(24):02d}:{rng.randrange(60):02d}"
        site = rng.choice(["a", "b", "c", "d"])
        ip = rng.choice(["10.0.0.5", "10.0.1.7", "10.0.2.9"])
        rows = [
            (logins, "login", login_line(day, hhmm, site, ip, channel=rng.choice(["c1", "c2", ""]))),
            (actions, "newAction", action_line(day, hhmm, site, method=rng.choice(["/page/save", "/page/deletePage"]), params=rng.choice(["id=1,name=x", "id=1", "", "a=1,b=2=3"]))),
            (timeouts, "overtime", timeout_line(day, hhmm, site, info=rng.choice(['{"navigationStart":1,"loadEventEnd":5}', '{"a":1}', "x"]))),
        ]
        for target, kind, line in rows:
            for _ in range(rng.choice([0, 1, 1, 2])):
                line = mutate(rng, line)
            target.append((file_name(kind, day, host=rng.choice(["h1", "h2"])), line))
    folder = tmp_path_factory.mktemp("fuzz")
    return write_tables(spark, folder, logins, actions, timeouts)


@pytest.mark.parametrize(
    "name",
    ["build_login_facts", "build_action_facts", "build_error_facts", "build_page_deletions", "reject_summary", "register_new_sites", "build_site_list", "timeout_load_durations"],
)
def test_fuzzed_lines_match_sql(spark, fuzzed, name):
    from pathlib import Path

    assert_same_rows(getattr(jobs, name)(spark, fuzzed), Path(fuzzed), ORACLE_SQL[name])


def test_every_line_is_accepted_or_rejected(spark, fuzzed):
    for job in (jobs.validate_login_lines, jobs.validate_action_lines, jobs.validate_timeout_lines):
        rows = job(spark, fuzzed).collect()
        assert len(rows) == 240
        assert all((r["reason"] is None) == r["accepted"] for r in rows)
        assert all(r["reason"] for r in rows if not r["accepted"])
