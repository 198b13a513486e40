"""A 12-line hand-made sheet with hand-derived KPIs (all values invented for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from adkpi.schema import SHEET_EXPORTS_SCHEMA, SHEET_ROWS_SCHEMA, WORKBOOKS_SCHEMA

HEADER = ("year,month,service,ad_spend,naver_spend,google_spend,ad_signups,naver_signups,google_signups,"
          "total_signups,new_paid,new_revenue,cum_new_revenue,roas,naver_cpa").split(",")

LINES = """2025,1월,A,1000,600,400,10,6,4,20,2,2000,2000,2,
2025,2월,A,2000,1000,1000,20,10,10,30,4,3000,5000,150%,
2025,10월,A,3000,2000,500,15,10,5,25,5,6000,11000,200,
2025,1월,B,500,500,0,5,5,0,8,1,500,500,1,
2025,2월,B,500,0,500,0,0,0,4,0,0,500,,
2025,11월,D,400,0,0,0,0,0,0,0,0,0,,
2026,1월,A,1500,900,600,10,6,4,25,3,4500,4500,3,999
2026,2월,A,3000,1500,1500,25,15,10,40,5,6000,10500,200%,
2026,3월,A,,,,,,,7,,,,,
2026,10월,A,,,,,,,,,,,,
2026,1월,B,800,800,0,0,0,0,5,0,0,0,0,
2026,2월,C,,,,,,,,,,,,"""

# mode, scope, year -> spend, revenue, signups, paid_cust, cpa_ad, cpa_paid, roas
EXPECTED = {
    ("year", "A", "2025"): (6000, 11000, 45, 11, 133.3333, 545.4545, 183.3333),
    ("year", "A", "2026"): (4500, 10500, 35, 8, 128.5714, 562.5, 250),
    ("year", "B", "2025"): (1000, 500, 5, 1, 200, 1000, 50),
    ("year", "B", "2026"): (800, 0, 0, 0, 0, 0, 0),
    ("year", "C", "2026"): (0, 0, 0, 0, 0, 0, 0),
    ("year", "D", "2025"): (400, 0, 0, 0, 0, 0, 0),
    ("year", "ALL", "2025"): (7400, 0, 50, 12, 148, 616.6667, 106.25),
    ("year", "ALL", "2026"): (5300, 10500, 35, 8, 151.4286, 662.5, 125),
    ("yoy", "A", "2025"): (3000, 5000, 30, 6, 100, 500, 175),
    ("yoy", "A", "2026"): (4500, 0, 35, 8, 128.5714, 562.5, 166.6667),
    ("yoy", "B", "2025"): (500, 500, 5, 1, 100, 500, 100),
    ("yoy", "B", "2026"): (800, 0, 0, 0, 0, 0, 0),
    ("yoy", "C", "2025"): (0, 0, 0, 0, 0, 0, 0),
    ("yoy", "C", "2026"): (0, 0, 0, 0, 0, 0, 0),
    ("yoy", "ALL", "2025"): (4000, 5500, 35, 7, 114.2857, 571.4286, 112.5),
    ("yoy", "ALL", "2026"): (5300, 0, 35, 8, 151.4286, 662.5, 83.3333),
}

WORKBOOK, EXPORT = 1, 10
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def golden_tables(spark: SparkSession, extra_lines: list[dict] | None = None, compare_year: int | None = 2025,
                  report_year: int = 2026):
    rows = []
    for i, line in enumerate(LINES.splitlines(), start=1):
        cells = dict(zip(HEADER, line.split(",")))
        rows.append({"export_id": EXPORT, "row_no": i, **{k: (v if v != "" else None) for k, v in cells.items()}})
    for j, extra in enumerate(extra_lines or [], start=len(rows) + 1):
        rows.append({"export_id": EXPORT, "row_no": j, **extra})
    names = SHEET_ROWS_SCHEMA.fieldNames()
    sheet_rows = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SHEET_ROWS_SCHEMA)
    exports = spark.createDataFrame(
        [(EXPORT, WORKBOOK, T0, T0 + dt.timedelta(minutes=5), "exports/1/a.csv", HEADER)], SHEET_EXPORTS_SCHEMA
    )
    workbooks = spark.createDataFrame(
        [(WORKBOOK, "Made-up Co.", "https://sheets.example.invalid/x", T0, report_year, compare_year,
          ["A", "B", " C "])],
        WORKBOOKS_SCHEMA,
    )
    return workbooks, exports, sheet_rows
