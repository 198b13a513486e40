"""Planning reports on a small ledger made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from adkpi.operators import guards, planning
from adkpi.schema import SOURCE_HEADERS

SCHEMA = ("workbook_id long, year string, month string, month_num int, service string, ad_spend double, ad_signups double, "
          "naver_spend double, naver_signups double, google_spend double, google_signups double")


def _ledger(spark):
    months = [(1, 100.0, 12.0), (2, 200.0, 22.0), (3, 300.0, 32.0)]
    rows = [(1, "2025", f"{m}월", m, "SMS 7", s, n, s, n, 0.0, 5.0) for m, s, n in months]
    return spark.createDataFrame([*rows, (1, "2025", "1월", 1, "B", 300.0, 0.0, 0.0, 0.0, 0.0, 0.0)], SCHEMA)


def test_shares_add_to_100(spark):
    got = {(r.month, r.service): (r.spend_share, r.signups_share) for r in planning.service_share_of_portfolio(_ledger(spark)).collect()}
    assert got[("1월", "SMS 7")] == (25.0, 100.0) and got[("1월", "B")] == (75.0, 0.0)


def test_channel_response(spark):
    (row,) = planning.channel_response(_ledger(spark)).collect()
    assert (row.service, row.channel, row.points) == ("SMS 7", "naver", 3)
    assert abs(row.marginal_cpa - 10) < 1e-9 and abs(row.signups_per_million - 100_000) < 1e-6 and abs(row.r2 - 1) < 1e-9


def test_tab_suggestions(spark):
    tabs = spark.createDataFrame([(1, "sms7"), (1, "B"), (1, "SMS 77"), (2, "sms7"), (1, "sms7")], "workbook_id long, service string")
    assert [tuple(r) for r in planning.tab_name_suggestions(_ledger(spark), tabs).collect()] == [(1, "sms7", "SMS 7", 3)]


def _points(spark, parts):
    """One workbook's ledger of report year 2025 from naver (spend, sign-ups) pairs per service."""
    rows = [(1, "2025", f"{m}월", m, service, 0.0, 0.0, float(x), float(y), 0.0, 0.0)
            for service, points in parts.items() for m, (x, y) in enumerate(points, 1)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, 2025)], "workbook_id long, report_year int")


@pytest.mark.parametrize("parts,planned", [
    # Equal straight lines: the first in order gets most.
    ({"A": [(10, 1), (20, 2), (30, 3)], "B": [(10, 1), (20, 2), (30, 3)]}, {"A": 30, "B": 10}),
    # A steeper line wins; one that gains nothing keeps its least spend.
    ({"A": [(10, 1), (20, 2), (30, 3)], "B": [(10, 2), (20, 4), (30, 6)], "C": [(10, 5), (20, 5), (30, 5)]}, {"A": 20, "B": 30, "C": 10}),
    # Square roots, the second twice as high: four times the spend.
    ({"A": [(1, 1), (100, 10), (199, math.sqrt(199))], "B": [(1, 2), (100, 20), (199, 2 * math.sqrt(199))]}, {"A": 40, "B": 160}),
    # Falling sign-ups count as flat, and what is left over goes to the first of them.
    ({"A": [(10, 3), (20, 2), (30, 1)], "B": [(10, 3), (20, 2), (30, 1)]}, {"A": 30, "B": 10}),
    # Too few points and equal spends make no curve.
    ({"A": [(10, 1), (20, 2)], "B": [(10, 1), (10, 2), (10, 3)], "C": [(10, 1), (20, 2), (30, 3), (40, 0)]}, {"C": 20}),
])
def test_budget_goes_where_it_wins_most(spark, parts, planned):
    got = {r.service: r.spend_planned for r in planning.budget_plan(*_points(spark, parts)).collect()}
    assert got == pytest.approx(planned)


def test_no_shift_between_two_parts_improves_a_plan():
    dice = np.random.default_rng(7)
    for _ in range(200):
        n = int(dice.integers(1, 7))
        b = dice.choice([0, 0.2, 0.5, 0.9, 0.9999, 1], n)
        log_a, low = dice.normal(size=n).round(1), dice.uniform(1, 50, n)
        high = low + dice.uniform(1, 100, n)
        total = dice.uniform(low.sum(), high.sum())
        plan = planning._best_split(total, log_a, b, low, high)
        assert plan.sum() == pytest.approx(total) and (plan >= low).all() and (plan <= high).all()
        best = np.exp(log_a + b * np.log(plan)).sum()
        for give in range(n):
            for take in range(n):
                step = min(0.01, plan[give] - low[give], high[take] - plan[take])
                moved = plan.copy()
                moved[give] -= step
                moved[take] += step
                assert np.exp(log_a + b * np.log(moved)).sum() <= best * (1 + 1e-9)


def test_forecast_follows_the_prior_season(spark):
    # Label '3' and '3월' are one month; service B is new this year.
    rows = [(1, "2024", "1월", 1, "A", 100.0, 1.0), (1, "2024", "3월", 3, "A", 100.0, 1.0), (1, "2024", "9월", 9, "A", 300.0, 1.0),
            (1, "2025", "3월", 3, "A", 100.0, 1.0), (1, "2025", "3", 3, "A", 200.0, 1.0), (1, "2025", "4월", 4, "A", 0.0, 0.0),
            (1, "2025", "12월", 12, "B", 50.0, 1.0), (1, "2023", "1월", 1, "C", 1.0, 1.0), (1, "", "1월", 1, "C", 1.0, 1.0)]
    ledger = spark.createDataFrame(
        [(*r, 0.0, 0.0, 0.0) for r in rows], "workbook_id long, year string, month string, month_num int, service string, ad_spend double, "
        "ad_signups double, total_signups double, new_paid double, new_revenue double")
    found = planning.year_end_forecast(ledger, spark.createDataFrame([(1, 2025)], "workbook_id long, report_year int"))
    got = {r.service: tuple(r)[4:] for r in found.where("metric = 'ad_spend'").collect()}
    assert got == {"A": (3, 300.0, 200.0, 300.0, 750.0), "B": (12, 50.0, 0.0, 0.0, 50.0), None: (12, 350.0, 500.0, 0.0, 350.0)}


@pytest.mark.parametrize("bucket_seconds", [60, 3_600, 10**9])
def test_broken_exports_are_held_back(spark, bucket_seconds):
    whole = [source for source, _ in SOURCE_HEADERS]
    # Lines and header of a workbook's exports in order, made up for the test.
    steps = [(0, whole), (10, whole), (10, whole[1:]), (4, whole), (4, whole), (0, whole), (1, [*whole, " 월"]), (2, [*whole, "x", "x"])]
    rows = [(i, 1, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=25 * i), lines, header) for i, (lines, header) in enumerate(steps)]
    counted = spark.createDataFrame(rows, "export_id long, workbook_id long, exported_at timestamp, lines long, header array<string>")
    got = {r.export_id: (r.reasons, r.published_export_id) for r in guards.check_exports(counted, bucket_seconds).collect()}
    assert got == {0: (["no lines"], None), 1: ([], 1), 2: (["missing column"], 1), 3: (["few lines"], 1), 4: ([], 4), 5: (["no lines"], 4),
                   6: (["colliding headers", "few lines"], 4), 7: ([], 7)}
