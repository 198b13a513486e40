"""Export ordering with tiny time buckets, ties and exports received before
they were taken (all exports below are invented for the test)."""

from __future__ import annotations

import datetime as dt
import random

from adkpi.operators import exports
from adkpi.schema import SHEET_EXPORTS_SCHEMA

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _made_up_exports(n=120, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        wb = rnd.choice([1, 1, 1, 2, 3])  # workbook 1 is exported far more often
        taken = T0 + dt.timedelta(seconds=rnd.choice([0, 30, 3600, 7200]) * rnd.randint(0, 40))
        lag = dt.timedelta(seconds=rnd.choice([5, 60, 90_000, -50, 0, 200_000]))
        out.append((1000 + i, wb, taken, taken + lag, f"x/{i}.csv", ["연도"]))
    return out


def _newer(a, b):
    return (a[2], a[0]) > (b[2], b[0])


def test_late_exports_brute_force(spark):
    data = _made_up_exports()
    df = spark.createDataFrame(data, SHEET_EXPORTS_SCHEMA)
    for bucket in (60, 3600, 86_400):
        got = {r["export_id"]: r["overtaken_by"] for r in exports.late_exports(df, bucket).collect()}
        want = {}
        for e in data:
            n = sum(1 for f in data if f[1] == e[1] and f[3] < e[3] and _newer(f, e))
            if n:
                want[e[0]] = n
        assert got == want, bucket


def test_neighbours_brute_force(spark):
    data = _made_up_exports()
    df = spark.createDataFrame(data, SHEET_EXPORTS_SCHEMA)
    for bucket in (60, 3600, 86_400 * 30):
        got = {r["export_id"]: (r["previous_export_id"], r["next_export_id"])
               for r in exports.neighbours(df, bucket).collect()}
        for wb in {d[1] for d in data}:
            ordered = sorted((d for d in data if d[1] == wb), key=lambda d: (d[2], d[0]))
            for i, d in enumerate(ordered):
                prev = ordered[i - 1][0] if i else None
                nxt = ordered[i + 1][0] if i + 1 < len(ordered) else None
                assert got[d[0]] == (prev, nxt), (bucket, d[0])


def test_busy_workbook_is_counted_without_pairs(spark):
    """Thousands of exports of one workbook within a day, landing in any order."""
    rnd = random.Random(3)
    data = []
    for i in range(3000):
        taken = T0 + dt.timedelta(seconds=rnd.randrange(86_400))
        data.append((i, 1, taken, taken + dt.timedelta(seconds=rnd.randrange(40_000)), "x", []))
    late = exports.late_exports(spark.createDataFrame(data, SHEET_EXPORTS_SCHEMA))
    want = {e[0]: n for e in data if (n := sum(f[3] < e[3] and _newer(f, e) for f in data))}
    assert {r["export_id"]: r["overtaken_by"] for r in late.collect()} == want
