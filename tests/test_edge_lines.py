"""Validation and parsing of single lines that change one thing at a time."""

import pytest
from pyspark.sql import functions as F

from sitepulse.plans import cleaning
from tests.builders import CHROME, EDGE, FIREFOX, IP_NONE, IP_X, IP_Y, RANGE_LINES, SAFARI, action_line, file_name, login_line, timeout_line

DAY = "20240130"


def parse(spark, kind, lines):
    frame = spark.createDataFrame([(file_name(kind, DAY), l) for l in lines], "file_name string, line string")
    parser = {"login": cleaning.parse_login_lines, "newAction": cleaning.parse_action_lines, "overtime": cleaning.parse_timeout_lines}[kind]
    return parser(frame, F.lit("0")).collect()


def accepted(spark, kind, line):
    return parse(spark, kind, [line])[0]["reason"] is None


@pytest.mark.parametrize(
    "agent, expected",
    [(CHROME, ("Chrome", "90.0.1.2")), (EDGE, ("Chrome", "90.0.1.2")), (SAFARI, ("Version", "14.1")), (FIREFOX, None)],
)
def test_browser_is_third_versioned_token(spark, agent, expected):
    row = parse(spark, "login", [login_line(DAY, "08:00", "a", IP_X, agent=agent)])[0]
    if expected is None:
        assert row["reason"] is not None
    else:
        assert row["reason"] is None and (row["browser_type"], row["browser_version"]) == expected


def test_field_count_rules(spark):
    base = login_line(DAY, "08:00", "a", IP_X)
    assert accepted(spark, "login", base + "||")
    assert not accepted(spark, "login", base.rsplit("|", 1)[0] + "|")
    assert not accepted(spark, "login", base.replace("theme=dark", "theme=da|rk"))


def test_timestamp_rules(spark):
    base = login_line(DAY, "08:00", "a", IP_X)
    ts = base.split("|")[0].split(" ")[1]
    assert not accepted(spark, "login", base.replace(ts, ts[:12]))
    assert not accepted(spark, "login", base.replace(ts, ts + "1"))
    letters = parse(spark, "newAction", [action_line(DAY, "08:00", "a", method="/page/deletePage").replace(ts_of(DAY), "abcdefghijklm")])
    assert letters[0]["reason"] is None


def ts_of(day):
    from tests.builders import millis

    return millis(day, "08:00")


def test_null_domain_and_site_id(spark):
    assert not accepted(spark, "login", login_line(DAY, "08:00", "null", IP_X))
    assert not accepted(spark, "overtime", timeout_line(DAY, "08:00", "null"))
    assert accepted(spark, "newAction", action_line(DAY, "08:00", "null"))
    assert not accepted(spark, "login", login_line(DAY, "08:00", "a", IP_X).replace("|u1|1|", "|u1|null|"))
    assert accepted(spark, "newAction", action_line(DAY, "08:00", "").replace("|u1|1|", "||1|"))


@pytest.mark.parametrize("ip, ok", [("1.2.3", False), ("10.0.0.5.", True), ("a.b.c.d", False), ("1..2.3", False)])
def test_ip_rules(spark, ip, ok):
    assert accepted(spark, "login", login_line(DAY, "08:00", "a", ip)) is ok
    assert accepted(spark, "newAction", action_line(DAY, "08:00", "a").replace(IP_X, ip))


@pytest.mark.parametrize(
    "theme, ok, value", [("theme=", True, ""), ("theme", True, ""), ("theme=a=b", True, "a"), ("=", False, None), ("==", False, None)]
)
def test_theme(spark, theme, ok, value):
    row = parse(spark, "login", [login_line(DAY, "08:00", "a", IP_X, theme=theme)])[0]
    assert (row["reason"] is None) is ok
    if ok:
        assert row["theme"] == value


@pytest.mark.parametrize(
    "load, ok, value", [("5", False, None), ("ms", True, 0), ("7ms", True, 0), ("10ms", True, 10), ("abcms", False, None), ("-5ms", True, -5)]
)
def test_login_duration(spark, load, ok, value):
    row = parse(spark, "login", [login_line(DAY, "08:00", "a", IP_X, load=load)])[0]
    assert (row["reason"] is None) is ok
    if ok:
        assert row["load_time"] == value


@pytest.mark.parametrize("ms, value", [("7ms", 7), ("ms", None), ("5", None), ("12345ms", 12345)])
def test_action_duration(spark, ms, value):
    row = parse(spark, "newAction", [action_line(DAY, "08:00", "a", ms=ms)])[0]
    assert (row["reason"] is None) is (value is not None)
    if value is not None:
        assert row["method_time"] == value


@pytest.mark.parametrize("method, ok", [("ab", False), ("abc", True)])
def test_method_name_length(spark, method, ok):
    assert accepted(spark, "newAction", action_line(DAY, "08:00", "a", method=method)) is ok


@pytest.mark.parametrize("pages", ["pages=", "pages=x", "pages=1.5", "pages=99999999999"])
def test_bad_page_counts(spark, pages):
    assert not accepted(spark, "login", login_line(DAY, "08:00", "a", IP_X).replace("pages=3", pages))


def test_page_names_and_display_time(spark):
    from sitepulse.plans.facts import build_page_deletions

    params = ["id=1", "id=1,name=", "id=1,name=a=b", "id=1,pageName=首页"]
    frame = spark.createDataFrame(
        [(file_name("newAction", DAY), action_line(DAY, "08:00", "a", method="/page/deletePage", params=p)) for p in params],
        "file_name string, line string",
    )
    rows = build_page_deletions(cleaning.ingest_actions(frame, F.lit("0"))).collect()
    assert sorted((r["page_name"] is None, r["page_name"] or "") for r in rows) == sorted(
        [(True, ""), (False, ""), (False, "a"), (False, "首页")]
    )
    assert {r["delete_time"] for r in rows} == {"01-30-08:00:00"}


def test_geolocation_bounds(spark):
    from sitepulse.sources.ip_ranges import load_ip_ranges

    ips = [IP_X, IP_Y, IP_NONE, "10.0.0.0", "10.0.0.255", "10.0.1.0", "10.0.0.5."]
    lines = spark.createDataFrame([(file_name("login", DAY), login_line(DAY, "08:00", "a", ip)) for ip in ips], "file_name string, line string")
    ranges = load_ip_ranges(spark.createDataFrame([(r,) for r in RANGE_LINES], "line string"))
    rows = {r["ip"]: r["city"] for r in cleaning.ingest_logins(lines, ranges).collect()}
    assert rows == {IP_X: "X", IP_Y: "Y", IP_NONE: "未知", "10.0.0.0": "X", "10.0.0.255": "X", "10.0.1.0": "Y", "10.0.0.5.": "X"}


def test_overlapping_ranges_fail(spark):
    from sitepulse.operators.range_lookup import OverlappingRangesError
    from sitepulse.sources.ip_ranges import parse_ip_ranges

    lines = spark.createDataFrame([(r,) for r in RANGE_LINES + ["x|167772400|167772500|y|Z|P|isp"]], "line string")
    with pytest.raises(OverlappingRangesError):
        parse_ip_ranges(lines)


def test_short_range_line_fails(spark):
    from sitepulse.sources.ip_ranges import BadRangeLineError, parse_ip_ranges

    lines = spark.createDataFrame([(r,) for r in RANGE_LINES + ["x|1|2|y"]], "line string")
    with pytest.raises(BadRangeLineError):
        parse_ip_ranges(lines)


def test_snapshot_shares(spark):
    from datetime import datetime

    from sitepulse.plans.reports import report_resource_shares
    from sitepulse.sources.snapshots import parse_resource_snapshots

    docs = [
        ("202401", '{"unitCount":1,"contentGroupCount":"2","contentCount":3,"appGroupCount":4,"sitetmplCount":10}'),
        ("202402", '{"unitCount":0,"contentGroupCount":0,"contentCount":0,"appGroupCount":0,"sitetmplCount":0}'),
        ("202403", '{"unitCount":1,"contentGroupCount":2,"contentCount":3,"appGroupCount":4}'),
        ("202404", '{"unitCount":1,"contentGroupCount":'),
    ]
    frame = spark.createDataFrame([(m, datetime(2024, 5, 1), p) for m, p in docs], "month string, fetched_at timestamp, payload string")
    parsed = parse_resource_snapshots(frame)
    reasons = {r["month"]: r["reject_reason"] for r in parsed.collect()}
    assert reasons["202401"] is None and reasons["202402"] is None
    assert reasons["202403"] and reasons["202404"]
    shares = {r["month"]: r for r in report_resource_shares(parsed).collect()}
    assert set(shares) == {"202401", "202402"}
    one = shares["202401"]
    assert [one["unitcountrate"], one["contentgroupcountrate"], one["contentcountrate"], one["appgroupcountrate"], one["sitetmplcountrate"]] == pytest.approx([0.05, 0.1, 0.15, 0.2, 0.5])
    assert shares["202402"]["unitcountrate"] is None


def test_range_parse_round_trip(spark):
    from sitepulse.sources.ip_ranges import parse_ip_ranges

    # An empty city with empty trailing fields still has its (empty) city.
    lines = RANGE_LINES + ["10.0.2.0|167772672|167772927|10.0.2.255|||"]
    got = sorted(tuple(r) for r in parse_ip_ranges(spark.createDataFrame([(l,) for l in lines], "line string")).collect())
    expected = sorted((int(l.split("|")[1]), int(l.split("|")[2]), l.split("|")[4]) for l in lines)
    assert got == expected


def test_addresses_with_and_without_a_usual_form(spark):
    from pyspark.sql import functions as F

    from sitepulse.functions import fields as fx

    # Made-up addresses: usual, with a final dot or line end, signed, out of range, too long, and broken ones.
    expected = {
        "1.2.3.4": 16909060, "1.2.3.4.": 16909060, "1.2.3.4\n": 16909060, "+1.2.3.-4": 16909052, "999.0.0.1": 16760438785,
        "1.2.3.12345678901": 12362587957, "1.2.3": None, "1.2.3.4.5": None, "1..3.4": None, "a.2.3.4": None, "": None,
    }
    rows = spark.createDataFrame([(ip,) for ip in expected], "ip string")
    got = {r["ip"]: (r["valid"], r["value"]) for r in rows.select("ip", fx.ip_is_valid(F.col("ip")).alias("valid"), fx.ip_value(F.col("ip")).alias("value")).collect()}
    assert got == {ip: (value is not None, value) for ip, value in expected.items()}


def test_trailing_delimiters_before_a_line_end(spark):
    from pyspark.sql import functions as F

    from sitepulse.functions import fields as fx

    expected = {"a|b||": ["a", "b"], "a||b": ["a", "", "b"], "a|b||\n": ["a", "b\n"], "a|\r\n": ["a\r\n"], "|": [""], "": [""]}
    rows = spark.createDataFrame([(line,) for line in expected], "line string")
    assert {r["line"]: r["f"] for r in rows.select("line", fx.split_fields(F.col("line")).alias("f")).collect()} == expected
