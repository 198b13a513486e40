"""Declared ledger columns, their sheet headers and the landing table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Sheet header (after inner spaces are removed) -> ledger column, in the
# sheet's declared order.  The first three are keys, the rest measures.
SOURCE_HEADERS: list[tuple[str, str]] = [
    ("연도", "year"),
    ("월", "month"),
    ("서비스명", "service"),
    ("전체매출", "total_revenue"),
    ("전체광고비", "ad_spend"),
    ("네이버광고비", "naver_spend"),
    ("구글광고비", "google_spend"),
    ("광고가입자", "ad_signups"),
    ("네이버가입자", "naver_signups"),
    ("구글가입자", "google_signups"),
    ("전체가입자", "total_signups"),
    ("광고가입자CPA", "ad_cpa"),
    ("신규유료고객수", "new_paid"),
    ("유료고객CPA", "paid_cpa"),
    ("유료고객전환율", "conversion_rate"),
    ("신규당월매출", "new_revenue"),
    ("광고비ROAS", "roas"),
    ("매출", "revenue"),
    ("신규누적매출", "cum_new_revenue"),
    ("네이버CPA", "naver_cpa"),
    ("구글CPA", "google_cpa"),
]

# The free-text memo column is kept although it is not a declared column.
MEMO_HEADER = ("비고", "memo")

DECLARED = [name for _, name in SOURCE_HEADERS]
KEYS = ["year", "month", "service"]
MEASURES = DECLARED[3:]  # 18 measures, roas among them

# Measures summed when services are rolled up into the portfolio.
ADDITIVE = [
    "total_revenue", "ad_spend", "naver_spend", "google_spend", "ad_signups",
    "naver_signups", "google_signups", "total_signups", "new_paid",
    "new_revenue", "revenue", "cum_new_revenue",
]

# Ad channels: name, spend column, sign-up column, CPA column.
CHANNELS = [
    ("naver", "naver_spend", "naver_signups", "naver_cpa"),
    ("google", "google_spend", "google_signups", "google_cpa"),
]

# Seven dashboard KPIs, in card order.
KPI_METRICS = ["spend", "revenue", "signups", "paid_cust", "cpa_ad", "cpa_paid", "roas"]
MONEY_METRICS = {"spend", "revenue", "cpa_ad", "cpa_paid"}
COUNT_METRICS = {"signups", "paid_cust"}

# Scope key: a workbook's portfolio (service null) or one cleaned service.
SCOPE = ["workbook_id", "is_portfolio", "service"]

WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("sheet_url", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("report_year", T.IntegerType()),
    T.StructField("compare_year", T.IntegerType()),
    T.StructField("tab_services", T.ArrayType(T.StringType())),
])

SHEET_EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("workbook_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

# Every sheet cell is text as typed.
SHEET_ROWS_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in DECLARED]
    + [T.StructField("memo", T.StringType())]
)

LEDGER_COLUMNS = (
    ["workbook_id", "export_id", "exported_at", "row_no", "year", "month", "month_num", "service"]
    + MEASURES
    + ["memo"]
)
