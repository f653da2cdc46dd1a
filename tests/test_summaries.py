"""Usage over ranges of days, attribute history and nested ranges against brute force."""

import math
import random

from pyspark.sql import functions as F

from sitepulse.operators.nested_ranges import flatten_ranges
from sitepulse.site_history import ATTRIBUTES, add_to_history, sites_as_of
from sitepulse.usage import store_usage, trailing_ranges, usage_of_ranges
from sitepulse.warehouse import Warehouse

DAYS = ["20240227", "20240228", "20240229", "20240301", "20240304"]


def test_usage_equals_brute_force(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (day, rng.choice(["c1", "", "C1"]), rng.choice(["", "a", "A", *map(str, range(40))]), rng.randrange(500)) for day in DAYS for _ in range(60)
    ]
    facts = spark.createDataFrame(rows + rows[:50], "day string, channel string, site_domain string, load_time bigint")
    wh = Warehouse(spark, str(tmp_path))
    store_usage(wh, facts.where("day <= '20240229'"))
    store_usage(wh, facts.where("day >= '20240229'"))  # one day again, then new ones
    ranges = trailing_ranges(facts, (3,)).unionByName(spark.createDataFrame([("20240101", "20241231")], "from_day string, to_day string"))
    found = {tuple(row)[:3]: tuple(row)[3:] for row in usage_of_ranges(wh, ranges).collect()}
    want = {}
    for first, last in map(tuple, ranges.collect()):
        for channel in ["c1", "", "C1"]:
            inside = [r for r in rows + rows[:50] if first <= r[0] <= last and r[1] == channel]
            if inside:
                times = sorted(r[3] for r in inside)
                ranks = [times[math.ceil(round(q * len(times), 6)) - 1] for q in (0.5, 0.9, 0.99)]
                want[channel, first, last] = (len(inside), len({r[2] for r in inside}), *ranks)
    assert found == want
    assert {last for _, _, last in found} >= {"20240302", "20240303"}


def test_history_equals_brute_force_however_it_is_built(spark, tmp_path):
    rng = random.Random(4)
    listed = {(site, day): (rng.choice(["c1", None]), "draft", 1, rng.choice([1, None]), "t") for day in DAYS for site in "abcdefgh" if rng.random() < 0.7}
    rows = [(site, day, start, *values) for (site, day), values in listed.items() for start in ("20240101", "20240102")]
    ddl = "site_domain string, day string, start_date string, channel string, site_create_name string, page_num int, backup_num int, theme string"
    site_list = spark.createDataFrame(rows, ddl)
    whole, stepwise = Warehouse(spark, str(tmp_path / "whole")), Warehouse(spark, str(tmp_path / "stepwise"))
    at_once = {tuple(row) for row in add_to_history(whole, site_list).collect()}
    add_to_history(stepwise, site_list.where("day <= '20240229'"))
    add_to_history(stepwise, site_list.where("day = '20240304'"))
    in_steps = {tuple(row) for row in add_to_history(stepwise, site_list.where("day >= '20240229'")).collect()}
    assert at_once == in_steps

    for day in ["20240228", "20240302", "20240304"]:
        want = {}
        for (site, listed_on), values in sorted(listed.items(), key=lambda item: item[0][1]):
            if listed_on <= day:
                want[site] = values
        assert {row["site_domain"]: tuple(row[a] for a in ATTRIBUTES) for row in sites_as_of(stepwise, day).collect()} == want
    ends = {(site, start): end for site, start, end, *_ in at_once}
    for site, start, end, *values in at_once:
        following = sorted(s for other, s in ends if other == site and s > start)
        assert (end is None) == (not following)
        assert all(listed.get((site, d), tuple(values)) == tuple(values) for d in DAYS if start <= d <= (end or "99999999"))


def test_nested_ranges_equal_brute_force(spark):
    rng = random.Random(6)
    ranges = [(start, start + rng.choice([0, 1, 5, 40, 300, 1_100_000]), rng.choice(["x", "y", "é", None])) for start in rng.choices(range(65_000, 66_000), k=60)]
    ranges += [(65_100, 65_050, "backwards"), ranges[0]]
    pieces = flatten_ranges(spark.createDataFrame(ranges, "start_value bigint, end_value bigint, city string")).orderBy("start_value").collect()
    assert all(a["end_value"] < b["start_value"] for a, b in zip(pieces, pieces[1:]))
    for value in [*range(64_990, 66_400), 1_048_575, 1_048_576, 1_165_500, 1_166_100]:
        around = [(end - start, -start, (city or "").encode()) for start, end, city in ranges if start <= value <= end]
        found = [p["city"] for p in pieces if p["start_value"] <= value <= p["end_value"]]
        assert found == ([min(around)[2].decode()] if around else []), value
    assert flatten_ranges(spark.createDataFrame(ranges, "start_value bigint, end_value bigint, city string").where(F.lit(False))).count() == 0
