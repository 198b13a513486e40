"""Reports that help to plan budgets and tabs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import cells
from .views import yoy_active


def service_share_of_portfolio(ledger: DataFrame) -> DataFrame:
    """Each service's share, in percent, of its workbook's monthly ad spend and ad sign-ups.

    A share is null where the month's total is not finite or not above 0.
    """
    sums = ledger.groupBy("workbook_id", "year", "month", "month_num", "service").agg(
        F.sum("ad_spend").alias("ad_spend"), F.sum("ad_signups").alias("ad_signups"))
    month = Window.partitionBy("workbook_id", "year", "month")

    def share(measure: str) -> Column:
        total = F.sum(measure).over(month)
        return F.when(cells.is_finite(total) & (total > 0), F.col(measure) * 100 / total)

    return sums.withColumns({"spend_share": share("ad_spend"), "signups_share": share("ad_signups")})


def _channel_points(ledger: DataFrame, *kept: str) -> DataFrame:
    """Each line's spend and sign-ups per ad channel, where both are finite and money was spent."""
    points = ledger.select("workbook_id", "service", *kept, F.inline(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}_spend").alias("spend"), F.col(f"{c}_signups").alias("signups"))
        for c in ("naver", "google")])))
    return points.where(cells.is_finite(F.col("spend")) & cells.is_finite(F.col("signups")) & (F.col("spend") > 0))


def channel_response(ledger: DataFrame) -> DataFrame:
    """What one more sign-up costs per service and ad channel, by a least-squares line through its months."""
    points = _channel_points(ledger)
    varied = (F.min("spend") < F.max("spend")) & (F.min("signups") < F.max("signups"))
    lines = points.groupBy("workbook_id", "service", "channel").agg(
        F.count("*").alias("points"), F.regr_slope("signups", "spend").alias("slope"),
        F.regr_r2("signups", "spend").alias("r2"), varied.alias("varied"))
    return lines.where((F.col("points") >= 3) & F.col("varied")).select(
        "workbook_id", "service", "channel", "points", (F.col("slope") * 1_000_000).alias("signups_per_million"),
        F.when(F.col("slope") > 0, 1 / F.col("slope")).alias("marginal_cpa"), "r2")


def tab_name_suggestions(ledger: DataFrame, tabs: DataFrame) -> DataFrame:
    """For tabs (workbook_id, service) without lines, the sheet's labels that differ only in case or spaces."""
    labels = ledger.groupBy("workbook_id", "service").agg(F.count("*").alias("lines"))

    def folded(label: str) -> Column:
        return F.lower(F.regexp_replace(label, cells.WHITESPACE, ""))

    asked = tabs.distinct().select("workbook_id", F.col("service").alias("tab"), folded("service").alias("folded"))
    found = asked.join(labels.withColumn("folded", folded("service")), ["workbook_id", "folded"])
    # A tab with lines of its own is among its matches.
    has_lines = F.bool_or(F.col("tab") == F.col("service")).over(Window.partitionBy("workbook_id", "tab"))
    return found.withColumn("has_lines", has_lines).where("not has_lines").select(
        "workbook_id", "tab", F.col("service").alias("suggestion"), "lines")


FORECAST_METRICS = ["ad_spend", "ad_signups", "new_paid", "new_revenue"]


def year_end_forecast(ledger: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Where each scope's figures will end the report year if the rest of it follows the year before.

    ``last_month`` is the latest report-year month with activity.  What the prior
    year brought after that month is scaled by how this year's months so far compare
    with the same months then.  Months are calendar months, whatever their label.
    The forecast is null where the prior year gives no finite basis above 0.
    """
    ago = F.col("report_year") - F.col("year").try_cast("int")
    lines = (
        ledger.where(cells.is_calendar_year(F.col("year")) & F.col("month_num").between(1, 12))
        .join(workbooks.select("workbook_id", "report_year"), "workbook_id").withColumn("ago", ago).where("ago in (0, 1)")
    )
    keys = ["workbook_id", "ago", "month_num"]
    monthly = lines.groupingSets([[*keys, "service"], keys], *keys, "service").agg(
        *[F.sum(m).alias(m) for m in FORECAST_METRICS], F.bool_or(yoy_active()).alias("active"),
        (F.grouping("service") == 1).alias("is_portfolio"))
    scope = ["workbook_id", "is_portfolio", "service"]
    last = F.max(F.when((F.col("ago") == 0) & F.col("active"), F.col("month_num"))).over(Window.partitionBy(*scope))
    begun = F.col("month_num") <= F.col("last_month")

    def total(metric: str, cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, F.col(metric)).otherwise(0.0)).alias(f"{metric}_{name}")

    periods = {"so_far": (F.col("ago") == 0) & begun, "prior_so_far": (F.col("ago") == 1) & begun, "prior_rest": (F.col("ago") == 1) & ~begun}
    sums = monthly.withColumn("last_month", last).where("last_month is not null").groupBy(*scope, "last_month").agg(
        *[total(m, cond, name) for m in FORECAST_METRICS for name, cond in periods.items()])
    long = sums.select(*scope, "last_month", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}_{name}").alias(name) for name in periods]) for m in FORECAST_METRICS])))
    so_far, before, rest = (F.col(name) for name in periods)
    known = cells.is_finite(so_far) & cells.is_finite(before) & cells.is_finite(rest) & (before > 0)
    return long.select(*scope, "metric", "last_month", *periods,
                       F.when(F.col("last_month") == 12, so_far).when(known, so_far + rest * so_far / before).alias("forecast"))


#: Exponents and logs of gains closer than this are taken for equal.
_SAME = 1e-9


def _deal(amount: float, room: np.ndarray) -> np.ndarray:
    """``amount`` dealt out in order, each part filled before the next gets any."""
    return np.clip(amount - (np.cumsum(room) - room), 0, room)


def _best_split(total: float, log_a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Split ``total`` so that the curves exp(log_a) * spend^b bring the most sign-ups together.

    The best split has one gain per won at the margin for all parts that are not at
    a bound, so that gain is searched by halving.  Straight curves (b = 1) go from
    their least to their greatest spend at one gain; flat ones (b = 0) gain nothing
    and take what no other part has room for.  Of equally good parts the first gets most.
    """
    flat, straight = b == 0, b == 1
    curved = ~flat & ~straight
    bend = np.where(curved, 1 - b, 1)
    log_slope = log_a + np.log(np.where(flat, 1, b))
    full = np.where(flat, low, high)
    if total >= full.sum():
        return full + _deal(total - full.sum(), high - full)

    def spend(gain: float) -> np.ndarray:
        inner = np.exp(np.minimum((log_slope - gain) / bend, 700))
        return np.where(curved, np.clip(inner, low, high), np.where(straight & (log_a >= gain), high, low))

    gains = np.concatenate([log_slope - bend * np.log(x) if x is not None else log_a for x in (low, high, None)])
    under, over = gains.max() + 1, gains.min() - 1
    while under - over > 1e-15 * max(1, abs(under)) and over < (middle := (under + over) / 2) < under:
        if spend(middle).sum() > total:
            over = middle
        else:
            under = middle
    plan = spend(under)
    tied = straight & (np.abs(log_a - under) <= _SAME)
    plan[tied] = low[tied]
    plan[tied] += _deal(total - plan.sum(), (high - low)[tied])
    inside = curved & (plan > low) & (plan < high)
    if inside.any():  # what rounding left over
        plan[inside] += (total - plan.sum()) * plan[inside] / plan[inside].sum()
    return np.clip(plan, low, high)


def _plan_workbook(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.sort_values(["service", "channel"])
    b = parts["b"].to_numpy().clip(0, 1)
    b = np.where(b < _SAME, 0, np.where(b > 1 - _SAME, 1, b))
    log_a = parts["log_signups"].to_numpy() - b * parts["log_spend"].to_numpy()
    now = parts["spend_now"].to_numpy()
    planned = _best_split(now.sum(), log_a, b, parts["low"].to_numpy(), parts["high"].to_numpy())
    return parts[["workbook_id", "service", "channel", "spend_now"]].assign(
        spend_planned=planned, signups_now=np.exp(log_a + b * np.log(now)), signups_planned=np.exp(log_a + b * np.log(planned)))


def budget_plan(ledger: DataFrame, workbooks: DataFrame) -> DataFrame:
    """How each workbook should split its monthly ad budget among services and channels.

    Each part (service and channel) gets a curve signups = a * spend^b with b from 0
    to 1, fitted by least squares to the logs of its lines.  The budget, the sum of
    the parts' mean spends of the report year, is then split for the most sign-ups;
    no part leaves the range of spends it has been seen with.  Parts need three
    points, two different spends and a point in the report year.  Only one row per
    part of a workbook's current sheet reaches the split.
    """
    points = _channel_points(ledger, "year").where("signups > 0").join(
        workbooks.select("workbook_id", F.col("report_year").cast("string").alias("report_year")), "workbook_id")
    spend, signups = F.ln("spend"), F.ln("signups")
    parts = points.groupBy("workbook_id", "service", "channel").agg(
        F.count("*").alias("points"), F.min("spend").alias("low"), F.max("spend").alias("high"),
        F.coalesce(F.regr_slope(signups, spend), F.lit(0.0)).alias("b"), F.avg(signups).alias("log_signups"), F.avg(spend).alias("log_spend"),
        F.avg(F.when(F.col("year") == F.col("report_year"), F.col("spend"))).alias("spend_now"))
    return parts.where("points >= 3 and low < high and spend_now is not null").groupBy("workbook_id").applyInPandas(
        _plan_workbook, "workbook_id long, service string, channel string, spend_now double, spend_planned double, "
                        "signups_now double, signups_planned double")
