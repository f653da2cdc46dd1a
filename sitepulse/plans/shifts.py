"""When a channel's fault rate moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHORTEST = 7
# Weight of a cut against the noise between neighbouring days.
CUT_WEIGHT = 3.0
# Costs closer than this are equal.
SAME_COST = 1e-9
SHIFTS_DDL = "channel string, from_day string, to_day string, days bigint, mean_rate double, change double"


def best_cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut ``values`` into stretches of nearly constant level.

    A stretch costs its squared deviations from its mean, a cut a multiple of the
    noise between neighbours. Each end's best solution builds on the best ones of
    earlier ends. Of equal costs the fewest cuts win, then the earliest.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    noise = np.mean(np.diff(values) ** 2) / 2
    per_cut = CUT_WEIGHT * noise * np.log(n)
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    cost, cuts = np.full(n + 1, np.inf), {0: ()}
    cost[0] = 0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        stretch = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + stretch + np.where(starts > 0, per_cut, 0)
        equal = np.flatnonzero(total < total.min() + SAME_COST).tolist()
        cuts[end] = min(((*cuts[s], s) if s else () for s in equal), key=lambda c: (len(c), c))
        cost[end] = total.min()
    return list(cuts[n])


def _stretches(rates: pd.DataFrame) -> pd.DataFrame:
    rates = rates.sort_values("day")
    days, values = rates["day"].tolist(), rates["fault_rate_day"].to_numpy(dtype=float)
    bounds = [0, *best_cuts(values), len(values)]
    means = [values[a:b].mean() for a, b in zip(bounds, bounds[1:])]
    return pd.DataFrame(
        {
            "channel": rates["channel"].iloc[0],
            "from_day": [days[a] for a in bounds[:-1]],
            "to_day": [days[b - 1] for b in bounds[1:]],
            "days": np.diff(bounds),
            "mean_rate": means,
            "change": [None, *np.diff(means)],
        }
    )


def fault_rate_shifts(fault_rates: DataFrame) -> DataFrame:
    """Each channel's days cut into stretches with a steady fault rate, and the change from one to the next.

    A channel has one row a day, so a task gets no more rows of it than there are days.
    """
    rates = fault_rates.select("channel", "day", "fault_rate_day").where("fault_rate_day is not null")
    return rates.groupBy("channel").applyInPandas(_stretches, SHIFTS_DDL)
