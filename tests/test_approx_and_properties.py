"""Approximate reports against exact answers, and cross-checks between reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adkpi import jobs
from adkpi.operators import exports, kpis, views
from adkpi.sources import tables


def _within_rank_bounds(values, q, got):
    xs = sorted(values)
    n = len(xs)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return xs[lo - 1] <= got <= xs[hi - 1]


def test_export_lag_quantiles(spark, sf001):
    got = {r["workbook_id"]: r for r in jobs.export_lag_quantiles(spark, sf001).collect()}
    lags = {}
    ex = tables.sheet_exports(spark, sf001).select("workbook_id", exports.lag_seconds().alias("lag"))
    for r in ex.collect():
        lags.setdefault(r["workbook_id"], []).append(r["lag"])
    assert got.keys() == lags.keys()
    for wb, xs in lags.items():
        assert got[wb]["exports"] == len(xs)
        assert got[wb]["max_lag"] == pytest.approx(max(xs))
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank_bounds(xs, q, got[wb][c]), (wb, c)


def test_cpa_benchmark_quantiles(spark, sf001):
    yk = jobs.year_kpis(spark, sf001).where(~F.col("is_portfolio") & (F.col("signups") > 0))
    values = {}
    for r in yk.collect():
        values.setdefault(r["year"], []).append(r["cpa_ad"])
    got = {r["year"]: r for r in jobs.cpa_benchmark_quantiles(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for y, xs in values.items():
        assert got[y]["scopes"] == len(xs)
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            assert _within_rank_bounds(xs, q, got[y][c]), (y, c)


def test_approx_active_services(spark, sf001):
    cur = jobs.current_ledger(spark, sf001).where(
        (F.col("ad_spend") > 0) & F.col("year").rlike("^[0-9]{4}$") & F.col("month_num").between(1, 12))
    exact = cur.groupBy("year", "month_num").agg(
        F.countDistinct("workbook_id", "service").alias("exact"), F.count(F.lit(1)).alias("lines"))
    got = jobs.approx_active_services(spark, sf001).join(exact, ["year", "month_num"], "full").collect()
    assert got
    for r in got:
        assert r["lines"] is not None and r["services"] is not None
        assert abs(r["services"] - r["exact"]) <= 0.05 * r["exact"]


def test_yoy_all_years_agrees_with_configured_pair(spark, sf001):
    """For a workbook comparing Y with Y - 1, the all-years run at Y is the configured run."""
    stats = views.month_stats(jobs.current_ledger(spark, sf001))
    wb = tables.workbooks(spark, sf001).withColumn("compare_year", F.col("report_year") - 1)
    configured = kpis.yoy_kpis(stats, wb).join(
        wb.select("workbook_id", F.col("report_year").cast("string").alias("year")), "workbook_id")
    every = kpis.yoy_all_years(stats)
    key = ["workbook_id", "is_portfolio", "service", "year", "metric"]
    a = {tuple(r[k] for k in key): r for r in configured.collect()}
    b = {tuple(r[k] for k in key): r for r in every.collect()}
    assert a and set(a) <= set(b)
    for k in a:
        for c in ("current", "prior", "diff"):
            assert a[k][c] == pytest.approx(b[k][c], rel=1e-9, abs=1e-9), (k, c)


def test_portfolio_sums_equal_service_sums(spark, sf001):
    cur = jobs.current_ledger(spark, sf001)
    pm = views.portfolio_monthly(cur).groupBy("workbook_id").agg(F.sum("ad_spend").alias("p"))
    sv = views.service_monthly(cur).groupBy("workbook_id").agg(F.sum("ad_spend").alias("s"))
    for r in pm.join(sv, "workbook_id").collect():
        assert r["p"] == pytest.approx(r["s"], rel=1e-12)


def test_channel_shares_add_to_100(spark, sf001):
    s = jobs.channel_spend_share(spark, sf001).groupBy("workbook_id", "is_portfolio", "service", "year").agg(
        F.sum("share").alias("t"))
    assert all(abs(r["t"] - 100) < 1e-9 for r in s.collect())


def test_results_ignore_partitioning(spark, sf001):
    rows = tables.sheet_rows(spark, sf001)
    ex = tables.sheet_exports(spark, sf001)
    wb = tables.workbooks(spark, sf001)
    from adkpi.operators import ledger

    def cards(r, e):
        return {(x["workbook_id"], x["is_portfolio"], x["service"], x["metric"]): x["current"]
                for x in kpis.scorecard(views.month_stats(ledger.current_ledger(r, e)), wb).collect()}

    base = cards(rows, ex)
    shuffled = cards(rows.repartition(7, F.rand(3)), ex.repartition(3, F.rand(5)))
    assert base.keys() == shuffled.keys()
    assert all(base[k] == pytest.approx(shuffled[k], rel=1e-9, abs=1e-9) for k in base)
