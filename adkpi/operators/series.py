"""Chart data as long tables, and the channel spend shares.

Series cover all view rows of a year, not only KPI months; a missing month
is an absent row, never 0.  YoY series only exist for scopes with a row in
the report year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratios
from ..schema import CHANNELS
from .kpis import report_years, scope_columns
from .views import WORKBOOK

EOK = 100_000_000.0  # 억: money charts are drawn in units of 100 million won


def _long(rows: DataFrame, metrics: dict[str, Column], unit: Sequence[str]) -> DataFrame:
    values = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"))
                       for m, v in metrics.items()])
    return rows.select(*scope_columns(unit), "year", "month", "month_num", "row_no", F.inline(values))


def yoy_rows(rows: DataFrame, workbooks: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """View rows of the report and compare year, for scopes with a report-year row."""
    years = report_years(workbooks, yoy_only=True)
    reported = F.bool_or(F.col("year") == F.col("Y")).over(Window.partitionBy(*scope_columns(unit)))
    return (
        rows.join(years, "workbook_id").where((F.col("year") == F.col("Y")) | (F.col("year") == F.col("P")))
        .withColumn("reported", reported).where("reported").drop("Y", "P", "reported")
    )


# Chart -> (metric, view column, divisor).
SERIES: dict[str, list[tuple[str, str, float]]] = {
    "spend": [("ad_spend", "ad_spend", EOK)],
    "funnel": [(m, m, 1.0) for m in ("total_signups", "ad_signups", "new_paid")],
    "cum_revenue": [("cum_new_revenue", "cum_new_revenue", EOK)],
    "cpa": [(m, m, 1.0) for m in ("ad_cpa", "paid_cpa")],
    "channel_cpa": [(m, m, 1.0) for m in ("naver_cpa", "google_cpa")],
    "revenue": [("new_revenue", "new_revenue", EOK), ("cum_new_revenue", "cum_new_revenue", EOK)],
    "all_cpa": [(m, m, 1.0) for m in ("ad_cpa", "paid_cpa", "naver_cpa", "google_cpa")],
}


def _metrics(kind: str) -> dict[str, Column]:
    return {m: (F.col(c) / unit if unit != 1.0 else F.col(c)) for m, c, unit in SERIES[kind]}


def yoy_series(rows: DataFrame, workbooks: DataFrame, kind: str, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """A YoY chart's series: both compared years, all of their rows."""
    return _long(yoy_rows(rows, workbooks, unit), _metrics(kind), unit)


def series(rows: DataFrame, kind: str, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """A single-year chart's series for every scope and year."""
    return _long(rows, _metrics(kind), unit)


def _shares(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    total = sum((F.col(spend) for _, spend, _, _ in CHANNELS), F.lit(0.0))
    parts = F.array(*[F.struct(F.lit(name).alias("channel"), F.col(spend).alias("spend"))
                      for name, spend, _, _ in CHANNELS])
    return (
        df.withColumn("total", total).where(F.col("total") > 0)
        .select(*keys, "total", F.inline(parts))
        .select(*keys, "channel", "spend", (F.col("spend") * 100 / F.col("total")).alias("share"))
    )


def channel_spend_share(stats: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """Each scope-year's Naver and Google spend over the whole year, as a
    percent of the two channels' sum (not of ad_spend)."""
    keys = [*scope_columns(unit), "year"]
    sums = stats.groupBy(*keys).agg(*[F.sum(s).alias(s) for _, s, _, _ in CHANNELS])
    return _shares(sums, keys)


def monthly_channel_share(stats: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """The channel split of each scope's spend, month label by month label."""
    return _shares(stats, [*scope_columns(unit), "year", "month"])


DELTA_METRICS = ["ad_spend", "ad_signups", "new_paid", "new_revenue"]


def monthly_yoy_deltas(stats: DataFrame, workbooks: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """Each month label present in both compared years: current, prior and change."""
    years = report_years(workbooks, yoy_only=True)
    keys = [*scope_columns(unit), "month"]
    tagged = stats.join(years, "workbook_id").withColumn("is_cur", F.col("year") == F.col("Y")).withColumn(
        "is_pri", F.col("year") == F.col("P")
    ).where(F.col("is_cur") | F.col("is_pri"))
    agg = tagged.groupBy(*keys).agg(
        F.max("month_num").alias("month_num"),
        F.bool_or("is_cur").alias("has_cur"),
        F.bool_or("is_pri").alias("has_pri"),
        *[F.sum(F.when(F.col("is_cur"), F.col(m))).alias(f"c_{m}") for m in DELTA_METRICS],
        *[F.sum(F.when(F.col("is_pri"), F.col(m))).alias(f"p_{m}") for m in DELTA_METRICS],
    ).where(F.col("has_cur") & F.col("has_pri"))
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"c_{m}").alias("current"), F.col(f"p_{m}").alias("prior"))
        for m in DELTA_METRICS
    ])
    return (
        agg.select(*keys, "month_num", F.inline(pairs))
        .withColumn("diff", F.col("current") - F.col("prior"))
        .withColumn("pct_change", ratios.change_pct(F.col("current"), F.col("prior")))
    )
