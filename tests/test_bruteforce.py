"""Distributed operators against direct Python computations on random rows.

The rows include a hot user spanning many time buckets, equal times, exact
30-minute gaps and NULL times.
"""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from strata.operators.percentiles import nearest_rank_percentiles

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, tzinfo=UTC)


def random_events(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    t = BASE
    for _ in range(n // 2):  # the hot user: dense bursts over many hours
        t += dt.timedelta(seconds=rnd.choice([0, 1, 60, 1800, 1801, 3599, 7200]))
        rows.append(("hot", t, rnd.choice(["click", "purchase", "view"])))
    for i in range(n // 2):
        user = f"u{rnd.randint(1, 15)}"
        when = BASE + dt.timedelta(minutes=rnd.randint(0, 60 * 48))
        rows.append((user, when, rnd.choice(["click", "purchase", "view"])))
    rows.append(("nulltime", None, "click"))
    return rows


def sequential_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_user = defaultdict(list)
    for user, when, kind in rows:
        if when is not None:
            by_user[user].append((when, kind))
    out = set()
    for user, evs in by_user.items():
        evs.sort()
        start = prev = evs[0][0]
        n = clicks = buys = 0
        for when, kind in evs:
            if when - prev > gap:
                out.add((user, start, prev, n, clicks, buys))
                start, n, clicks, buys = when, 0, 0, 0
            n += 1
            clicks += kind == "click"
            buys += kind == "purchase"
            prev = when
        out.add((user, start, prev, n, clicks, buys))
    return out


def _aware(value):
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def test_nearest_rank_percentiles(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.choice([0.5, 1.25, 3.0, 3.0, 10.0, rnd.random() * 100])) for _ in range(500)]
    rows += [("small", v) for v in (5.0, 1.0)] + [("one", 42.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p95": 95}, 2.0).collect()}
    by_group = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by_group[g].append(v)
    for g, values in by_group.items():
        values.sort()
        for name, p in (("p50", 50), ("p95", 95)):
            rank = -(-p * len(values) // 100)
            assert got[g][name] == values[rank - 1], (g, name)
