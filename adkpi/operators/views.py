"""Monthly views: the portfolio roll-up, the per-service lines and the
month statistics that every KPI and chart is computed from.

A *scope* is a workbook's portfolio (``is_portfolio`` true, service null) or
one cleaned service.  Its *view rows* are portfolio_monthly rows or that
service's service_monthly rows.  Functions take ``unit``, the leading key
columns of a snapshot: ``workbook_id`` for the current ledger, or
``workbook_id, export_id, exported_at`` to treat every export as a snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells, ratios
from ..schema import ADDITIVE, CHANNELS, MEASURES

WORKBOOK = ("workbook_id",)

VIEW_MEASURES = MEASURES  # same 18 columns and order as the ledger


def service_monthly(ledger: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """One row per ledger line; CPAs recomputed (hand-typed ones overwritten),
    0 when the denominator is 0 or the quotient is not finite."""
    recomputed = {
        "ad_cpa": ratios.finite(F.col("ad_spend"), F.col("ad_signups")),
        "paid_cpa": ratios.finite(F.col("ad_spend"), F.col("new_paid")),
        **{cpa: ratios.finite(F.col(s), F.col(n)) for _, s, n, cpa in CHANNELS},
    }
    return ledger.withColumns(recomputed).select(
        *unit, "row_no", "year", "month", "month_num", "service", *VIEW_MEASURES
    )


def portfolio_monthly(ledger: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """One row per snapshot, year and month label over all services.

    Sums of the additive measures, plain mean ROAS, CPAs and conversion rate
    from the sums (x / 0 is +/-Infinity), channel CPAs finite.
    """
    sums = ledger.groupBy(*unit, "year", "month").agg(
        *[F.sum(c).alias(c) for c in ADDITIVE], F.avg("roas").alias("roas")
    )
    derived = {
        "month_num": cells.month_ordinal(F.col("month")),
        "ad_cpa": ratios.infinite(F.col("ad_spend"), F.col("ad_signups")),
        "paid_cpa": ratios.infinite(F.col("ad_spend"), F.col("new_paid")),
        "conversion_rate": ratios.infinite(F.col("new_paid") * 100, F.col("ad_signups")),
        **{cpa: ratios.finite(F.col(s), F.col(n)) for _, s, n, cpa in CHANNELS},
    }
    return sums.withColumns(derived).select(
        *unit, "year", "month", "month_num", *VIEW_MEASURES
    )


def scope_rows(ledger: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """View rows of every scope in one frame: portfolio rows have row_no and
    service null, service rows their line's row_no.

    Both views come from one grouping-sets aggregation, in which a service row
    is a group of one line, so the ledger is read once.
    """
    keys = [*unit, "year", "month"]
    sums = ledger.groupingSets([[*keys, "row_no", "service"], keys], *keys, "row_no", "service").agg(
        *[F.sum(c).alias(c) for c in ADDITIVE], F.avg("roas").alias("roas"),
        F.max("conversion_rate").alias("line_rate"), (F.grouping("row_no") == 1).alias("is_portfolio"),
    )

    def cpa(n: str, d: str) -> Column:
        n, d = F.col(n), F.col(d)
        return F.when(F.col("is_portfolio"), ratios.infinite(n, d)).otherwise(ratios.finite(n, d))

    derived = {
        "month_num": cells.month_ordinal(F.col("month")),
        "ad_cpa": cpa("ad_spend", "ad_signups"),
        "paid_cpa": cpa("ad_spend", "new_paid"),
        "conversion_rate": F.when(F.col("is_portfolio"), ratios.infinite(F.col("new_paid") * 100, F.col("ad_signups")))
        .otherwise(F.col("line_rate")),
        **{cpa_col: ratios.finite(F.col(s), F.col(n)) for _, s, n, cpa_col in CHANNELS},
    }
    return sums.withColumns(derived).select(
        *unit, "is_portfolio", "service", "row_no", "year", "month", "month_num", *VIEW_MEASURES)


def _any_above_zero(*columns: str) -> Column:
    return reduce(or_, (ratios.above_zero(F.col(c)) for c in columns))


def kpi_active():
    """Single-year activity: spend, cumulative or new revenue, or ad sign-ups."""
    return _any_above_zero("ad_spend", "cum_new_revenue", "new_revenue", "ad_signups")


def yoy_active():
    """Year-over-year activity: spend, total sign-ups or new revenue."""
    return _any_above_zero("ad_spend", "total_signups", "new_revenue")


STAT_SUMS = ["ad_spend", "ad_signups", "new_paid", "total_signups", "new_revenue",
             "naver_spend", "google_spend", "cum_new_revenue"]


def month_stats(ledger: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """One row per scope, year and month label with the partial aggregates the
    KPIs need: sums, ROAS sum and row count, the month's closing cumulative
    revenue (``cum_last``) and both activity flags.

    Service and portfolio stats come from one grouping-sets aggregation over
    the ledger lines, so the ledger is read and shuffled once.  The portfolio
    has one view row per month: its ROAS is the month's mean, its closing
    revenue the month's sum and its activity is tested on the sums.
    """
    keys = [*unit, "year", "month"]
    agg = ledger.groupingSets([[*keys, "service"], keys], *keys, "service").agg(
        *[F.sum(c).alias(c) for c in STAT_SUMS],
        F.sum("roas").alias("roas_total"),
        F.sum(F.col("roas") * F.col("ad_spend")).alias("roas_spend"),
        F.count(F.lit(1)).alias("lines"),
        F.max("cum_new_revenue").alias("cum_max"),
        F.bool_or(kpi_active()).alias("any_kpi"),
        F.bool_or(yoy_active()).alias("any_yoy"),
        F.grouping("service").alias("g"),
    )
    portfolio = F.col("g") == 1
    return agg.select(
        *unit,
        portfolio.alias("is_portfolio"),
        F.when(~portfolio, F.col("service")).alias("service"),
        "year", "month",
        *STAT_SUMS,
        F.when(portfolio, F.col("roas_total") / F.col("lines")).otherwise(F.col("roas_total")).alias("roas_sum"),
        F.when(portfolio, F.lit(1).cast("long")).otherwise(F.col("lines")).alias("rows"),
        "roas_spend",
        F.when(portfolio, F.col("cum_new_revenue")).otherwise(F.col("cum_max")).alias("cum_last"),
        F.when(portfolio, kpi_active()).otherwise(F.col("any_kpi")).alias("kpi_active"),
        F.when(portfolio, yoy_active()).otherwise(F.col("any_yoy")).alias("yoy_active"),
        cells.month_ordinal(F.col("month")).alias("month_num"),
    )
