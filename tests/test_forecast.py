"""The forecast against made-up channels that grow and have a weekly rhythm."""

import random
from datetime import date, timedelta

from sitepulse.plans.forecast import forecast_active_sites

START = date(2024, 1, 1)


def day(i):
    return (START + timedelta(i)).strftime("%Y%m%d")


def test_growth_and_rhythm_are_forecast_from_known_days_only(spark):
    rng = random.Random(3)
    level = {"big": 100, "small": 10}
    rows = [(c, day(i), round(n * (1 + i / 40) * (0.4 if i % 7 > 4 else 1.2) + rng.gauss(0, n / 10))) for c, n in level.items() for i in range(70)]
    rows += [("gone", day(3), 5), ("new", day(69), 4)]
    counts = spark.createDataFrame(rows, "channel string, day string, activity_count_day bigint")
    known_to = day(55)
    found = {(r["channel"], r["day"]): r["expected_sites"] for r in forecast_active_sites(counts, known_to).collect()}
    assert set(found) == {(c, day(i)) for c in ("big", "small", "gone") for i in range(56, 70)}
    actual = {(c, d): n for c, d, n in rows}
    error = sum(abs(found[key] - actual.get(key, 0)) for key in found)
    naive = sum(abs(actual.get((c, day(i - 14)), 0) - actual.get((c, day(i)), 0)) for c in level for i in range(56, 70))
    assert error < 0.8 * naive  # repeating the last two weeks misses the growth
    assert found["gone", day(60)] == 0
    before = forecast_active_sites(counts.where(f"day <= '{known_to}'"), known_to).collect()
    assert {(r["channel"], r["day"]): r["expected_sites"] for r in before} == found
    assert forecast_active_sites(counts, day(5)).where("expected_sites < 0 or isnan(expected_sites)").count() == 0
    assert forecast_active_sites(counts, "20231231").count() == 0
