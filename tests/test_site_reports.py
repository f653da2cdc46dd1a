"""Shifts, loading phases, timelines and corrected cities against brute force."""

import json
import random
from itertools import combinations

import numpy as np
from sitepulse.plans.analytics import LOAD_MARKS, timeout_load_phases
from sitepulse.plans.shifts import best_cuts, fault_rate_shifts
from sitepulse.site_events import site_events, site_timeline, store_events
from sitepulse.warehouse import Warehouse


def cheapest_cuts(values, shortest):
    noise = np.mean(np.diff(values) ** 2) / 2
    found = []
    for n_cuts in range(len(values) // shortest):
        for cuts in combinations(range(shortest, len(values)), n_cuts):
            bounds = [0, *cuts, len(values)]
            if min(np.diff(bounds)) >= shortest:
                parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
                found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + n_cuts * 3 * noise * np.log(len(values)), n_cuts, cuts))
    least = min(cost for cost, *_ in found)
    return list(min((n, cuts) for cost, n, cuts in found if cost < least + 1e-9)[1])


def test_cuts_equal_brute_force():
    rng = np.random.default_rng(1)
    for n in (6, 9, 14, 15):
        for step in (0, 1, 5):
            values = rng.normal(size=n) + step * (np.arange(n) > n // 2)
            assert best_cuts(values, shortest=3) == cheapest_cuts(values, 3)
    assert best_cuts(np.ones(20)) == [] == best_cuts(np.arange(13.0))


def test_planted_shift_is_found(spark):
    rng = random.Random(0)
    rows = [(channel, f"2024{1 + i // 28:02}{1 + i % 28:02}", (0.3 if i < 40 or channel == "calm" else 0.5) + rng.gauss(0, 0.05)) for channel in ("calm", "moved") for i in range(80)]
    found = fault_rate_shifts(spark.createDataFrame(rows, "channel string, day string, fault_rate_day double")).orderBy("channel", "from_day").collect()
    assert [(r["channel"], r["from_day"], r["days"]) for r in found] == [("calm", "20240101", 80), ("moved", "20240101", 40), ("moved", "20240213", 40)]
    assert found[0]["change"] is None and 0.15 < found[2]["change"] < 0.25


def test_phases_equal_brute_force(spark):
    rng = random.Random(2)
    infos = ["not json", "[1]", "", None, '{"navigationStart":1}x']
    for _ in range(200):
        marks = {mark: rng.choice([0, 5, 5, 9, 1000, "7", 2.5, None]) for mark in LOAD_MARKS if rng.random() < 0.9}
        infos.append(json.dumps(marks | {"resources": [1]}))
    rows = [(rng.choice("ab"), info) for info in infos]
    want = {}
    for channel, info in rows:
        try:
            marks = json.loads(info or "")
        except ValueError:
            continue
        if not isinstance(marks, dict):
            continue
        at = [marks.get(mark) if type(marks.get(mark)) is int and marks[mark] else None for mark in LOAD_MARKS]
        lengths = {end: b - a for end, a, b in zip(LOAD_MARKS[1:], at, at[1:]) if a and b}
        for phase, length in lengths.items():
            want.setdefault((channel, phase), []).append((length, phase == max(lengths, key=lengths.get)))
    found = timeout_load_phases(spark.createDataFrame(rows, "channel string, error_info string")).collect()
    got = {(r["channel"], r["phase"]): (r["timeouts"], round(r["mean_ms"], 6), r["longest"]) for r in found}
    assert got == {key: (len(v), round(sum(n for n, _ in v) / len(v), 6), sum(longest for _, longest in v)) for key, v in want.items()}
