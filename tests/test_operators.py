"""Operators against brute-force versions on small made-up rows."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sitepulse.operators.components import site_components
from sitepulse.operators.merge import fold_latest_non_null, merge_snapshot
from sitepulse.operators.per_key import first_per_key, latest_per_key
from sitepulse.plans.analytics import exact_lower_median, site_login_streaks


def test_first_and_latest_per_key_ignore_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), str(rng.randint(1, 4)), rng.choice(["x", "y", None]), rng.randint(0, 3)) for _ in range(300)]
    frame = spark.createDataFrame(rows, "k string, ts string, u string, v int")

    def key(r):
        return (r[1], r[2] is None, r[2] or "", r[3])

    for parts in (1, 7):
        f = frame.repartition(parts)
        first = {r["k"]: (r["ts"], r["u"], r["v"]) for r in first_per_key(f, ["k"], ["ts", "u", "v"], ["ts", "u", "v"]).collect()}
        latest = {r["k"]: (r["ts"], r["u"], r["v"]) for r in latest_per_key(f, ["k"], "ts", ["u", "v"], ["ts", "u", "v"]).collect()}
        for k in "abc":
            mine = [r for r in rows if r[0] == k]
            best = min(mine, key=key)
            assert first[k] == best[1:]
            top = max(r[1] for r in mine)
            tie = min((r for r in mine if r[1] == top), key=lambda r: (r[2] is None, r[2] or "", r[3]))
            assert latest[k] == tie[1:]


def test_merge_snapshot_keeps_both_sides(spark):
    old = spark.createDataFrame([("a", "t1", 3), ("b", "t2", 1)], "k string, theme string, pages int")
    new = spark.createDataFrame([("a", None, 4), ("c", "t3", None)], "k string, theme string, pages int")
    got = sorted(tuple(r) for r in merge_snapshot(old, new, ["k"], ["theme", "pages"]).collect())
    assert got == [("a", "t1", 4), ("b", "t2", 1), ("c", "t3", None)]


def test_fold_equals_sequential_merges(spark):
    rows = [("a", "1", "x", None), ("a", "2", None, 5), ("a", "3", "y", None), ("b", "2", None, None)]
    frame = spark.createDataFrame(rows, "k string, day string, theme string, pages int")
    got = {r["k"]: (r["theme"], r["pages"], r["last"]) for r in fold_latest_non_null(frame, ["k"], "day", ["theme", "pages"], "last").collect()}
    assert got == {"a": ("y", 5, "3"), "b": (None, None, "2")}


def _components_brute(edges, sites):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, u in edges:
        if u:
            parent[find(("s", s))] = find(("u", u))
    groups = defaultdict(list)
    for s in sites:
        groups[find(("s", s))].append(s)
    out = {}
    for members in groups.values():
        for s in members:
            out[s] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(3)
    sites = [f"s{i:02d}" for i in range(40)]
    users = [f"u{i}" for i in range(25)] + [""]
    edges = [(rng.choice(sites), rng.choice(users)) for _ in range(45)] + [(f"chain{i}", f"cu{i}") for i in range(6)]
    edges += [(f"chain{i + 1}", f"cu{i}") for i in range(5)]
    logins = spark.createDataFrame(edges, "site_domain string, user_name string")
    expected = _components_brute(edges, sorted({s for s, _ in edges}))
    got = {r["site_domain"]: (r["component"], r["component_sites"]) for r in site_components(logins).collect()}
    assert got == expected


def test_components_of_a_hub_and_a_long_chain(spark):
    from sitepulse.operators.connected import connected_components

    edges = [(0, i) for i in range(1, 400)] + [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2000), (None, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {i: 0 for i in range(400)} | {1000 + i: 1000 for i in range(41)} | {2000: 2000}


def test_json_objects_are_told_from_other_text(spark):
    from sitepulse.functions.fields import is_json_object

    # Made-up documents, some of them deliberately broken.
    good = ['{"a": 1}', '\n{"a": 1}', '\t {"a": [1, {}]} \n']
    bad = ['{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', '{"a": 1', "[1]", "", None, "7"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok"))
    assert {r["t"]: r["ok"] for r in rows.collect()} == {t: t in good for t in good + bad}


def test_small_groups_are_counted_exactly_by_the_sketch(spark):
    from sitepulse.plans.analytics import approx_active_sites

    rows = [(str(g), "c", f"site-{g}-{i}") for g in range(500) for i in range(2 + g % 19)]
    got = {r["day"]: r["approx_sites"] for r in approx_active_sites(spark.createDataFrame(rows, "day string, channel string, site_domain string")).collect()}
    assert all(abs(got[str(g)] - (2 + g % 19)) <= 0.05 * (2 + g % 19) for g in range(500))


def test_streaks_match_brute_force(spark):
    rng = random.Random(5)
    start = date(2024, 1, 1)
    rows = []
    for site in ["a", "b", "c"]:
        for _ in range(25):
            rows.append((site, (start + timedelta(days=rng.randint(0, 40))).strftime("%Y%m%d")))
    got = {r["site_domain"]: (r["streak_days"], r["streak_start"], r["login_days"]) for r in site_login_streaks(spark.createDataFrame(rows, "site_domain string, day string")).collect()}
    for site in "abc":
        days = sorted({date(int(d[:4]), int(d[4:6]), int(d[6:])) for s, d in rows if s == site})
        best, best_start, run, run_start = 0, None, 0, None
        prev = None
        for d in days:
            if prev is not None and d - prev == timedelta(days=1):
                run += 1
            else:
                run, run_start = 1, d
            if run > best:
                best, best_start = run, run_start
            prev = d
        assert got[site] == (best, best_start.strftime("%Y%m%d"), len(days))


def test_lower_median_matches_definition(spark):
    rng = random.Random(11)
    rows = [(rng.choice("xy"), rng.choice([None, rng.randint(0, 20)])) for _ in range(101)]
    got = {r["g"]: r["median"] for r in exact_lower_median(spark.createDataFrame(rows, "g string, v bigint"), ["g"], "v").collect()}
    for g in "xy":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        expected = min(d for d in vals if sum(1 for v in vals if v <= d) * 2 >= len(vals))
        assert got[g] == expected


@pytest.fixture(scope="module")
def sf01(data_root):
    return str(data_root / "sf0.01")


def test_estimates_within_stated_bounds(spark, sf01):
    from sitepulse import jobs

    exact = {(r["day"], r["channel"]): r["activity_count_day"] for r in jobs.count_active_sites(spark, sf01).collect()}
    approx = {(r["day"], r["channel"]): r["approx_sites"] for r in jobs.approx_active_sites(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    facts = jobs.build_action_facts(spark, sf01)
    n = facts.count()
    counts = {r["site_domain"]: r["n"] for r in facts.groupBy("site_domain").agg(F.count("*").alias("n")).collect()}
    top = {r["site_domain"]: r["approx_actions"] for r in jobs.approx_top_domains(spark, sf01).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[d] >= 0.005 * n and abs(top[d] - counts[d]) <= 0.001 * n for d in top)

    logins = jobs.build_login_facts(spark, sf01).select("day", "channel", "load_time").collect()
    groups = defaultdict(list)
    for r in logins:
        groups[(r["day"], r["channel"])].append(r["load_time"])
    for r in jobs.approx_load_time_quantiles(spark, sf01).collect():
        vals = groups[(r["day"], r["channel"])]
        assert r["logins"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            # Ranks are integers while q * n often is not: allow the nearest integer rank around the bound.
            slack = 0.01 * len(vals) + 1
            assert lo - slack <= q * len(vals) <= hi + slack
