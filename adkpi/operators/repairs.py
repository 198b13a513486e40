"""What hand-typed numbers and periods that the cleaning misreads do to the cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells
from ..schema import MEASURES, SCOPE
from . import kpis, views
from .ledger import clean_lines

UNIT = ("workbook_id", "repaired")


def repaired_scorecard(current_raw: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Each card's value as shown and as it would be with the sheet repaired.

    Repairs: measures lose their thousands separators ('1,234'), years their
    unit ('2025년'), and every label of a calendar month becomes one ('03월' and
    '3' are '3월').  Every current line is taken as typed and as repaired, and
    both versions go through the scorecard together.  A value is null where
    that version has no such card.
    """
    both = current_raw.withColumn("repaired", F.explode(F.array(F.lit(False), F.lit(True))))

    def number(c: str):
        plain = F.replace(F.col(c), F.lit(","), F.lit(""))
        return F.when(F.col("repaired") & ~cells.is_readable(F.col(c)) & cells.is_readable(plain), plain).otherwise(F.col(c))

    typed = clean_lines(both.withColumns({c: number(c) for c in MEASURES if c != "roas"}), "repaired")
    ledger = typed.withColumns({
        "year": F.when(F.col("repaired"), F.regexp_replace("year", "^([0-9]{4})년$", "$1")).otherwise(F.col("year")),
        "month": F.when(F.col("repaired") & F.col("month_num").between(1, 12), F.concat("month_num", F.lit("월")))
        .otherwise(F.col("month")),
    })
    cards = kpis.scorecard(views.month_stats(ledger, UNIT), workbooks, UNIT)
    return cards.groupBy(*SCOPE, "metric").agg(
        F.max(F.when(~F.col("repaired"), F.col("current"))).alias("shown"),
        F.max(F.when(F.col("repaired"), F.col("current"))).alias("repaired"),
    )
