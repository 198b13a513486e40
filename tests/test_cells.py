"""Cell rules one value at a time: numbers, ROAS, labels, divisions and card texts.

All cell texts below, the dirty ones included, are made up for the test.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adkpi.functions import cells, ratios


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_measures(spark):
    got = _one(spark, cells.measure, ["1200", "1e3", "-5", "inf", "1,234", "12%", "1d", "1_000", "N/A", "NaN",
                                      None, " 7 ", "1.2340e+03", "#REF!", "확인중", "-", "　 3 "])
    assert got[:4] == [1200, 1000, -5, math.inf]
    assert got[4:11] == [0, 0, 0, 0, 0, 0, 0]
    assert got[11:] == [7, 1234, 0, 0, 0, 3]


def test_roas(spark):
    got = _one(spark, cells.roas, ["3.5", "10", "5%", "0.05", "10.5", "350%", "1,250%", "-2", "0", "abc", None, "#DIV/0!"])
    assert got == [350, 1000, 500, 5, 10.5, 350, 1250, -2, 0, 0, 0, 0]
    rules = _one(spark, cells.roas_rule, ["3.5", "10.5", "abc", "0"])
    assert rules == ["scaled", "kept", "unreadable", "kept"]


def test_year_and_month_labels(spark):
    assert _one(spark, cells.year_label, ["2025.0", " 2025 ", "2025년", None, "2025.00"]) == [
        "2025", "2025", "2025년", "", "2025.00"]
    assert _one(spark, cells.key_text, [" 3월 ", "\t3월\t", None, " 오름톡　"]) == ["3월", "3월", "", "오름톡"]
    assert _one(spark, cells.month_ordinal, ["3월", "03", "3.0", "10월", "Jan", "", "2025-03"]) == [
        3, 3, 3, 10, 0, 0, 2025]


def test_channel_cpa_rule(spark):
    df = spark.createDataFrame(
        [(999.0, 900.0, 6.0), (0.0, 900.0, 6.0), (-1.0, 900.0, 6.0), (0.0, 900.0, 0.0), (math.inf, 900.0, 6.0)],
        "e double, s double, n double",
    )
    got = [r[0] for r in df.select(cells.channel_cpa(F.col("e"), F.col("s"), F.col("n"))).collect()]
    assert got == [999, 150, 150, 0, 0]


def test_division_policies(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 0.0), (10.0, -2.0), (-10.0, 0.0)], "n double, d double")
    n, d = F.col("n"), F.col("d")
    pos = [r[0] for r in df.select(ratios.positive(n, d)).collect()]
    fin = [r[0] for r in df.select(ratios.finite(n, d)).collect()]
    inf = [r[0] for r in df.select(ratios.infinite(n, d)).collect()]
    assert pos == [0, 0, 0, 0]
    assert fin == [0, 0, -5, 0]
    assert inf == [0, math.inf, -5, -math.inf]


def test_readable_equals_pattern(spark):
    """The regex-free number check accepts exactly what the pattern accepts."""
    import random
    import re

    rnd = random.Random(11)
    alphabet = "0123456789+-.eE iInNfFtydDaXxp,%\t　"
    samples = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 7))) for _ in range(10000)]
    samples += ["inf", "-Infinity", "+INF", "1.", ".5", "1e5", "1e", "e5", "+", ".", "1.2.3", "0x1p3", "1f", "NaN",
                "1e999", "-1e999d", "Infinityd", "+NaN", "1.5D", "0X1P-2", "infinity ", " -inf", "1.e5", ".e5"]
    pattern = re.compile(cells.READABLE.replace("(?i:inf|infinity)", "(?:[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])"))
    ws = "".join(cells.WHITESPACE_CHARS)
    got = _one(spark, cells.read_number, samples)
    for text, value in zip(samples, got):
        assert (value is not None) == bool(pattern.fullmatch(text.strip(ws))), repr(text)
