"""The three division policies of the dashboard.

positive: 0 unless the denominator is above 0 (period KPIs).
finite:   the quotient, with 0 for a zero denominator or a non-finite result
          (per-service CPAs and portfolio channel CPAs).
infinite: 0 / 0 is 0, x / 0 is +/-Infinity by the sign of x, else the
          quotient; NaN becomes 0 (portfolio CPAs and conversion rate).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cells import is_finite

INF = float("inf")


def above_zero(x: Column) -> Column:
    """True above 0; NaN, which Spark orders above every number, is not."""
    return (x > 0) & ~F.isnan(x)


def positive(n: Column, d: Column) -> Column:
    return F.when(above_zero(d), n / d).otherwise(F.lit(0.0))


def finite(n: Column, d: Column) -> Column:
    q = F.when(d != 0, n / d)
    return F.when(q.isNotNull() & is_finite(q), q).otherwise(F.lit(0.0))


def infinite(n: Column, d: Column) -> Column:
    q = (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(INF))
        .when(n < 0, F.lit(-INF))
        .otherwise(F.lit(0.0))
    )
    return F.nanvl(q, F.lit(0.0))


def change_pct(current: Column, prior: Column) -> Column:
    """100 * (current - prior) / prior, null when prior is 0."""
    return F.when(prior != 0, (current - prior) * 100 / prior)


def differs(a: Column, b: Column) -> Column:
    """Whether two values are more than 1e-9 apart relative to the larger one; null equals only null."""
    scale = F.greatest(F.abs(a), F.abs(b))
    apart = (scale == float("inf")) | (F.abs(a - b) > F.lit(1e-9) * scale)
    return ~a.eqNullSafe(b) & F.coalesce(apart, F.lit(True))
