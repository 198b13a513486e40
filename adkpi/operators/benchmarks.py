"""Cross-workbook benchmarks with approximate, mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells


def cpa_benchmark_quantiles(year_kpis: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year, approximate quartiles and 90th percentile of the cost per ad
    sign-up over all service scopes with sign-ups."""
    q = F.percentile_approx("cpa_ad", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        year_kpis.where(~F.col("is_portfolio") & (F.col("signups") > 0))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("scopes"), q.alias("q"))
        .select("year", "scopes", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])
    )


def approx_active_services(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month, the approximate number of distinct (workbook,
    service) pairs that spent on ads, from HyperLogLog++ sketches."""
    spent = ledger.where(
        (F.col("ad_spend") > 0) & cells.is_calendar_year(F.col("year")) & F.col("month_num").between(1, 12)
    )
    return spent.groupBy("year", "month_num").agg(
        F.approx_count_distinct(F.struct("workbook_id", "service"), rsd).alias("services"),
        F.count(F.lit(1)).alias("lines"),
    )
