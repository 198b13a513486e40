"""adkpi: advertising performance analytics on Spark.

Cleans hand-kept monthly advertising sheet exports into a typed ledger, keeps
each workbook's newest snapshot, rolls the lines up per service and across all
services, and computes spend, sign-ups, cost per acquisition, return on ad
spend and cumulative revenue cards with year-over-year comparisons, monthly
chart series and data-quality audits.  Every operator is a DataFrame
transformation built from Spark SQL expressions.
"""

__version__ = "0.1.0"
