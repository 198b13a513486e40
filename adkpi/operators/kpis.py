"""The seven dashboard KPIs, their year-over-year comparison and the cards.

All reductions start from ``views.month_stats``: KPI rules always keep or
drop whole months, so per-month partial aggregates are enough and no view
row is revisited.  Scopes are grouped by key, never looped over.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels, ratios
from ..functions.cells import is_finite, strip_ws
from ..schema import KPI_METRICS, SCOPE
from .views import WORKBOOK


def scope_columns(unit: Sequence[str]) -> list[str]:
    """Key columns of a scope: the snapshot unit, is_portfolio and service."""
    return [*unit, "is_portfolio", "service"]


def _partials(cond: Column, tag: str) -> list[Column]:
    """Aggregates over the month-stat rows where ``cond`` holds."""
    def on(c: str) -> Column:
        return F.when(cond, F.col(c))

    last = F.when(cond, F.struct("month_num", "month", "cum_last"))
    return [
        F.sum(on("ad_spend")).alias(f"{tag}spend"),
        F.sum(on("ad_signups")).alias(f"{tag}signups"),
        F.sum(on("new_paid")).alias(f"{tag}paid_cust"),
        F.sum(on("roas_sum")).alias(f"{tag}roas_sum"),
        F.sum(on("rows")).alias(f"{tag}rows"),
        F.max(last)["cum_last"].alias(f"{tag}revenue"),
    ]


def _kpis(tag: str, zero_if_empty: bool = False) -> dict[str, Column]:
    """The seven KPI formulas over partials carrying prefix ``tag``."""
    spend, signups, paid = (F.col(f"{tag}{c}") for c in ("spend", "signups", "paid_cust"))
    n = F.col(f"{tag}rows")
    out = {
        "spend": spend,
        "revenue": F.col(f"{tag}revenue"),
        "signups": signups,
        "paid_cust": paid,
        "cpa_ad": ratios.positive(spend, signups),
        "cpa_paid": ratios.positive(spend, paid),
        "roas": F.when(n > 0, F.col(f"{tag}roas_sum") / n).otherwise(F.lit(0.0)),
    }
    if zero_if_empty:
        has = F.coalesce(n, F.lit(0)) > 0
        out = {k: F.when(has, v).otherwise(F.lit(0.0)) for k, v in out.items()}
    return out


def year_kpis(stats: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """One row per scope and year: KPIs over the year's active months (every
    row of such a month), or over all its rows when no month is active."""
    keys = [*scope_columns(unit), "year"]
    agg = stats.groupBy(*keys).agg(
        F.bool_or("kpi_active").alias("any_active"),
        *_partials(F.col("kpi_active"), "a_"),
        *_partials(F.lit(True), "t_"),
    )
    active, every = _kpis("a_"), _kpis("t_")
    return agg.select(
        *keys,
        *[F.when(F.col("any_active"), active[m]).otherwise(every[m]).alias(m) for m in KPI_METRICS],
    )


def roas_weighting_gap(stats: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """The card's plain mean ROAS next to two weighted readings over the same
    kept months: ROAS weighted by each line's ad spend, and 100 * new revenue
    / ad spend.  Both are null when the kept spend is not above 0.

    A month with little spend moves the plain mean as much as a month with a
    large budget; the gap shows how far the card is from a spend-weighted view.
    """
    keys = [*scope_columns(unit), "year"]
    sums = ["ad_spend", "roas_sum", "rows", "roas_spend", "new_revenue"]
    agg = stats.groupBy(*keys).agg(
        F.bool_or("kpi_active").alias("any_active"),
        *[F.sum(F.when(F.col("kpi_active"), F.col(c))).alias(f"a_{c}") for c in sums],
        *[F.sum(c).alias(f"t_{c}") for c in sums],
    )

    def kept(c: str) -> Column:
        return F.when(F.col("any_active"), F.col(f"a_{c}")).otherwise(F.col(f"t_{c}"))

    spend = kept("ad_spend")
    return agg.select(
        *keys, spend.alias("spend"),
        (kept("roas_sum") / kept("rows")).alias("card_roas"),
        F.when(spend > 0, kept("roas_spend") / spend).alias("weighted_roas"),
        F.when(spend > 0, kept("new_revenue") * 100 / spend).alias("revenue_roas"),
    )


def report_years(workbooks: DataFrame, yoy_only: bool = False) -> DataFrame:
    """Per workbook the report year Y and compare year P as text."""
    wb = workbooks.select(
        "workbook_id",
        F.col("report_year").cast("string").alias("Y"),
        F.col("compare_year").cast("string").alias("P"),
    )
    return wb.where(F.col("P").isNotNull()) if yoy_only else wb


def _tag_configured(stats: DataFrame, workbooks: DataFrame, yoy_only: bool = True) -> DataFrame:
    """Month stats of each workbook's report year Y and, in yoy mode, its
    compare year P; ``single`` marks workbooks without a compare year."""
    years = report_years(workbooks, yoy_only=yoy_only)
    return (
        stats.join(years, "workbook_id")
        .withColumn("single", F.col("P").isNull())
        .withColumn("is_cur", F.col("year") == F.col("Y"))
        .withColumn("is_pri", F.coalesce(F.col("year") == F.col("P"), F.lit(False)))
        .where(F.col("is_cur") | F.col("is_pri"))
    )


def _tag_all_years(stats: DataFrame) -> DataFrame:
    """Each month-stat row as the current side of its own four-digit year Y and
    as the prior side of year Y + 1 (when its year is that number's text)."""
    calendar = r"^[0-9]{4}$"
    as_int = F.when(F.col("year").rlike(calendar), F.col("year").try_cast("int"))
    nxt = (as_int + 1).cast("string")
    roles = F.array(
        F.struct(F.col("year").alias("Y"), F.lit(True).alias("is_cur"), F.lit(False).alias("is_pri")),
        F.struct(nxt.alias("Y"), F.lit(False).alias("is_cur"), F.lit(True).alias("is_pri")),
    )
    return (
        stats.select("*", F.inline(roles))
        .where(F.col("Y").rlike(calendar))
        .where(F.col("is_cur") | (as_int.cast("string") == F.col("year")))
        .withColumn("single", F.lit(False))
    )


def _choose_months(tagged: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Keep scopes with year-Y rows and only the months their report uses.

    YoY: the year-Y labels that are YoY-active, or all of them if none is
    (fallback), for both years.  Single year (``single``): the KPI-active
    year-Y labels, or all of them if none is.  Both windows share the
    partitioning on (scope, Y), so they cost one shuffle.
    """
    scope = scope_columns(unit)
    ws = Window.partitionBy(*scope, "Y")
    wm = Window.partitionBy(*scope, "Y", "month")
    active = F.when(F.col("single"), F.col("kpi_active")).otherwise(F.col("yoy_active"))
    tagged = tagged.withColumn("has_cur", F.bool_or("is_cur").over(ws)).withColumn(
        "fallback", ~F.bool_or(F.col("is_cur") & active).over(ws)
    )
    chosen = F.bool_or(F.col("is_cur") & (active | F.col("fallback"))).over(wm)
    return tagged.where("has_cur").withColumn("chosen", chosen).where("chosen")


def comparison_frame(stats: DataFrame, workbooks: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """Month stats of both compared years restricted to the comparison months."""
    return _choose_months(_tag_configured(stats, workbooks), unit)


def comparison_months(stats: DataFrame, workbooks: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """Per scope the report-year month labels used for both compared years."""
    frame = comparison_frame(stats, workbooks, unit)
    return frame.where("is_cur").select(*scope_columns(unit), "month", "fallback")


def _pair_kpis(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current and prior KPIs per group from a comparison frame, as seven rows
    (metric, current, prior, diff, pct_change).  No prior rows give zeros."""
    agg = frame.groupBy(*keys).agg(
        *_partials(F.col("is_cur"), "c_"), *_partials(F.col("is_pri"), "p_")
    )
    cur, pri = _kpis("c_", zero_if_empty=True), _kpis("p_", zero_if_empty=True)
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), cur[m].alias("current"), pri[m].alias("prior"))
        for m in KPI_METRICS
    ])
    return (
        agg.select(*keys, F.inline(pairs))
        .withColumn("diff", F.col("current") - F.col("prior"))
        .withColumn("pct_change", ratios.change_pct(F.col("current"), F.col("prior")))
    )


def _yoy(stats: DataFrame, workbooks: DataFrame, unit: Sequence[str]) -> DataFrame:
    return _pair_kpis(comparison_frame(stats, workbooks, unit), [*scope_columns(unit), "Y"])


def yoy_kpis(stats: DataFrame, workbooks: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """Seven rows per scope with a report-year row: KPIs over the comparison
    months of the report year and of the compare year."""
    return _yoy(stats, workbooks, unit).select(
        *scope_columns(unit), "metric", "current", "prior", "diff", "pct_change"
    )


def cpa_change_drivers(stats: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Why a workbook's cost per ad sign-up changed against the compare year, per service.

    ``price_effect`` is the part of a service that got dearer or cheaper,
    ``mix_effect`` the part of its share of the sign-ups; over all services they add
    up to the change of the portfolio's ``cpa_ad`` card, so both use the portfolio's
    comparison months.  A workbook without ad sign-ups in one of the years, or with
    sums that are not finite, has no rows.
    """
    book, month = Window.partitionBy("workbook_id"), Window.partitionBy("workbook_id", "month")
    current = F.col("is_portfolio") & F.col("is_cur")
    counted = (
        _tag_configured(stats, workbooks)
        .withColumn("fallback", ~F.bool_or(current & F.col("yoy_active")).over(book))
        .withColumn("chosen", F.bool_or(current & (F.col("yoy_active") | F.col("fallback"))).over(month))
        .where("chosen and not is_portfolio")
    )

    def total(measure: str, year: str) -> Column:
        return F.sum(F.when(F.col(year), F.col(measure)).otherwise(0.0))

    services = counted.groupBy("workbook_id", "service").agg(
        total("ad_spend", "is_cur").alias("s1"), total("ad_signups", "is_cur").alias("a1"),
        total("ad_spend", "is_pri").alias("s0"), total("ad_signups", "is_pri").alias("a0"))
    sums = services.withColumns({f"all_{c}": F.sum(c).over(book) for c in ("s1", "a1", "s0", "a0")})
    finite = [is_finite(F.col(f"all_{c}")) for c in ("s1", "a1", "s0", "a0")]
    sums = sums.where(reduce(and_, finite)).where("all_a1 > 0 and all_a0 > 0")

    def per(amount: str, signups: str) -> Column:
        return F.when(F.col(signups) > 0, F.col(amount) / F.col(signups))

    share1, share0 = per("a1", "all_a1"), per("a0", "all_a0")
    price = F.coalesce((F.col("cpa_current") - F.col("cpa_prior")) * (share0 + share1) / 2, F.lit(0.0))
    mix = (per("s1", "all_a1") - per("s0", "all_a0")
           - (share1 - share0) * (per("all_s0", "all_a0") + per("all_s1", "all_a1")) / 2 - F.col("price_effect"))

    def effect(name: str) -> Column:
        return F.when(F.abs(name) > 1e-6, F.col(name)).otherwise(0.0).alias(name)

    return (
        sums.withColumns({"cpa_current": per("s1", "a1"), "cpa_prior": per("s0", "a0")})
        .withColumn("price_effect", price).withColumn("mix_effect", mix)
        .select("workbook_id", "service", "cpa_current", "cpa_prior", effect("price_effect"), effect("mix_effect"))
    )


def yoy_all_years(stats: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """YoY of every four-digit year a scope has against the year before."""
    scope = scope_columns(unit)
    frame = _choose_months(_tag_all_years(stats), unit)
    return _pair_kpis(frame, [*scope, "Y"]).select(
        *scope, F.col("Y").alias("year"), "metric", "current", "prior", "diff", "pct_change"
    )


def scorecard(stats: DataFrame, workbooks: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """Every scope's seven cards in its workbook's mode.

    yoy mode (compare_year set): values from yoy_kpis with a direction and
    badge label.  single mode: current from year_kpis at the report year and
    no comparison columns.  ``display`` is the card's value text.  Both
    modes run through one month choice and one aggregation.
    """
    scope = scope_columns(unit)
    frame = _choose_months(_tag_configured(stats, workbooks, yoy_only=False), unit)
    pairs = _pair_kpis(frame, [*scope, "Y", "single"])
    single = F.col("single")

    def yoy_only(c):
        return F.when(~single, c)

    return pairs.select(
        *scope,
        F.when(single, F.lit("single")).otherwise(F.lit("yoy")).alias("mode"),
        F.col("Y").alias("year"), "metric", "current",
        yoy_only(F.col("prior")).alias("prior"),
        yoy_only(F.col("diff")).alias("diff"),
        yoy_only(F.col("pct_change")).alias("pct_change"),
        yoy_only(labels.direction(F.col("diff"), F.col("pct_change"))).alias("direction"),
        yoy_only(labels.yoy_label(F.col("metric"), F.col("prior"), F.col("diff"), F.col("pct_change"))).alias("label"),
        labels.kpi_display(F.col("metric"), F.col("current")).alias("display"),
    )


def trimmed_tabs(workbooks: DataFrame) -> DataFrame:
    """(workbook_id, service) for each distinct tab entry, outer space removed."""
    return (
        workbooks.select("workbook_id", F.explode("tab_services").alias("service"))
        .select("workbook_id", strip_ws(F.col("service")).alias("service"))
        .where(F.col("service").isNotNull())
        .distinct()
    )


def _tabs(workbooks: DataFrame) -> DataFrame:
    """The scope behind each dashboard tab: the portfolio and the tabbed services."""
    return (
        workbooks.select("workbook_id", F.lit(True).alias("is_portfolio"), F.lit(None).cast("string").alias("service"))
        .unionByName(trimmed_tabs(workbooks).withColumn("is_portfolio", F.lit(False)))
    )


def tab_scorecard(cards: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Scorecard rows of the portfolio and of services that have a tab."""
    tabs = _tabs(workbooks)
    return cards.join(tabs, [cards[c].eqNullSafe(tabs[c]) for c in SCOPE], "left_semi")


def no_data_tabs(stats: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Tabs (portfolio and tabbed services) without a view row in the report year."""
    wb, tabs = report_years(workbooks), _tabs(workbooks)
    seen = (
        stats.join(wb.select("workbook_id", F.col("Y").alias("year")), ["workbook_id", "year"], "left_semi")
        .select(*SCOPE, F.lit(True).alias("seen")).distinct()
    )
    mode = F.when(F.col("P").isNotNull(), F.lit("yoy")).otherwise(F.lit("single"))
    # Spark would push an anti join below the union of tabs and read the ledger twice.
    return (
        tabs.join(seen, [tabs[c].eqNullSafe(seen[c]) for c in SCOPE], "left").where("seen is null")
        .select(*[tabs[c] for c in SCOPE]).join(wb, "workbook_id")
        .select(*SCOPE, mode.alias("mode"))
    )
