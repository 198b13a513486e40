"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is one SELECT over the landing tables registered as views
``workbooks``, ``sheet_exports`` and ``sheet_rows``.  The tests run them in
DuckDB and compare with the Spark operators; they are written independently
of the operators, straight from the rules, so that they check them.
"""

from __future__ import annotations

from ..schema import ADDITIVE, CHANNELS, MEASURES, MEMO_HEADER, SOURCE_HEADERS

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_READABLE = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    t = _strip(x)
    return f"(CASE WHEN regexp_matches({t}, '{_READABLE}') THEN try_cast({t} AS DOUBLE) END)"


def _measure(x: str) -> str:
    return f"coalesce({_num(x)}, 0.0)"


def _roas(x: str) -> str:
    v = f"coalesce({_num(f"replace(replace({x}, '%', ''), ',', '')")}, 0.0)"
    return f"(CASE WHEN {v} > 0 AND {v} <= 10 THEN {v} * 100 ELSE {v} END)"


def _cpa(entered: str, spend: str, signups: str) -> str:
    v = f"(CASE WHEN {entered} > 0 THEN {entered} WHEN {signups} > 0 THEN {spend} / {signups} ELSE 0.0 END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} ELSE 0.0 END)"


def _fin(n: str, d: str) -> str:
    q = f"(CASE WHEN {d} <> 0 THEN {n} / {d} END)"
    return f"(CASE WHEN {q} IS NOT NULL AND isfinite({q}) THEN {q} ELSE 0.0 END)"


def _inf(n: str, d: str) -> str:
    q = (f"(CASE WHEN {d} <> 0 THEN {n} / {d} WHEN {n} > 0 THEN 'inf'::DOUBLE "
         f"WHEN {n} < 0 THEN '-inf'::DOUBLE ELSE 0.0 END)")
    return f"(CASE WHEN isnan({q}) THEN 0.0 ELSE {q} END)"


def _month_num(x: str) -> str:
    return f"coalesce(try_cast(nullif(regexp_extract({x}, '([0-9]+)', 1), '') AS INTEGER), 0)"


_PARSED = ",\n  ".join(
    [f"regexp_replace(coalesce({_strip('l.year')}, ''), '\\.0$', '') AS year",
     f"coalesce({_strip('l.month')}, '') AS month",
     f"coalesce({_strip('l.service')}, '') AS service"]
    + [f"{_roas('l.roas') if m == 'roas' else _measure('l.' + m)} AS {m}" for m in MEASURES]
    + ["l.memo"]
)
_LEDGER_COLS = ("workbook_id, export_id, exported_at, row_no, year, month, month_num, service, "
                + ", ".join(MEASURES) + ", memo")
_CPA_FIX = ", ".join(
    f"{_cpa(cpa, s, n)} AS {cpa}" for _, s, n, cpa in CHANNELS
)
_NON_CPA = [m for m in MEASURES if m not in ("naver_cpa", "google_cpa")]

BASE = f"""
lines AS (SELECT DISTINCT ON (export_id, row_no) * FROM sheet_rows),
parsed AS (
  SELECT e.workbook_id, l.export_id, e.exported_at, l.row_no,
  {_PARSED}
  FROM lines l JOIN sheet_exports e ON e.export_id = l.export_id
),
clean AS (
  SELECT workbook_id, export_id, exported_at, row_no, year, month, {_month_num('month')} AS month_num, service,
         {', '.join(_NON_CPA)}, {_CPA_FIX}, memo
  FROM parsed
),
latest AS (
  SELECT workbook_id, arg_max(export_id, (exported_at, export_id)) AS export_id,
         max(exported_at) AS exported_at, arg_max(received_at, (exported_at, export_id)) AS received_at,
         count(*) AS exports
  FROM sheet_exports GROUP BY workbook_id
),
cur AS (SELECT c.* FROM clean c JOIN latest USING (export_id)),
pm AS (
  SELECT workbook_id, year, month, {_month_num('month')} AS month_num,
         {', '.join(f'sum({c}) AS {c}' for c in ADDITIVE)}, avg(roas) AS roas
  FROM cur GROUP BY workbook_id, year, month
),
pmv AS (
  SELECT workbook_id, year, month, month_num, total_revenue, ad_spend, naver_spend, google_spend, ad_signups,
         naver_signups, google_signups, total_signups,
         {_inf('ad_spend', 'ad_signups')} AS ad_cpa, new_paid, {_inf('ad_spend', 'new_paid')} AS paid_cpa,
         {_inf('new_paid * 100', 'ad_signups')} AS conversion_rate, new_revenue, roas, revenue, cum_new_revenue,
         {_fin('naver_spend', 'naver_signups')} AS naver_cpa, {_fin('google_spend', 'google_signups')} AS google_cpa
  FROM pm
),
smv AS (
  SELECT workbook_id, row_no, year, month, month_num, service, total_revenue, ad_spend, naver_spend, google_spend,
         ad_signups, naver_signups, google_signups, total_signups, {_fin('ad_spend', 'ad_signups')} AS ad_cpa,
         new_paid, {_fin('ad_spend', 'new_paid')} AS paid_cpa, conversion_rate, new_revenue, roas, revenue,
         cum_new_revenue, {_fin('naver_spend', 'naver_signups')} AS naver_cpa,
         {_fin('google_spend', 'google_signups')} AS google_cpa
  FROM cur
),
v AS (
  SELECT workbook_id, true AS is_portfolio, NULL::VARCHAR AS service, NULL::INTEGER AS row_no,
         year, month, month_num, {', '.join(MEASURES)} FROM pmv
  UNION ALL
  SELECT workbook_id, false, service, row_no, year, month, month_num, {', '.join(MEASURES)} FROM smv
),
vm AS (
  SELECT workbook_id, is_portfolio, service, year, month, max(month_num) AS month_num,
         bool_or(ad_spend > 0 OR cum_new_revenue > 0 OR new_revenue > 0 OR ad_signups > 0) AS kpi_active,
         bool_or(ad_spend > 0 OR total_signups > 0 OR new_revenue > 0) AS yoy_active
  FROM v GROUP BY ALL
),
vk AS (
  SELECT v.*, m.kpi_active, m.yoy_active,
         bool_or(m.kpi_active) OVER (PARTITION BY v.workbook_id, v.is_portfolio, v.service, v.year) AS year_active
  FROM v JOIN vm m ON v.workbook_id = m.workbook_id AND v.is_portfolio = m.is_portfolio
       AND v.service IS NOT DISTINCT FROM m.service AND v.year = m.year AND v.month = m.month
),
wy AS (
  SELECT workbook_id, report_year::VARCHAR AS Y, compare_year::VARCHAR AS P FROM workbooks
),
cm AS (
  SELECT vm.workbook_id, vm.is_portfolio, vm.service, vm.month,
         NOT bool_or(vm.yoy_active) OVER (PARTITION BY vm.workbook_id, vm.is_portfolio, vm.service) AS fallback,
         vm.yoy_active
  FROM vm JOIN wy ON vm.workbook_id = wy.workbook_id AND wy.P IS NOT NULL AND vm.year = wy.Y
),
cms AS (SELECT workbook_id, is_portfolio, service, month, fallback FROM cm WHERE yoy_active OR fallback)
"""


def _kpi_select(src: str, extra_keys: str) -> str:
    """Seven KPIs over rows of ``src`` grouped by scope + extra keys."""
    return f"""
  SELECT workbook_id, is_portfolio, service, {extra_keys}
         sum(ad_spend) AS spend,
         arg_max(cum_new_revenue, (month_num, month, cum_new_revenue)) AS revenue,
         sum(ad_signups) AS signups, sum(new_paid) AS paid_cust,
         CASE WHEN sum(ad_signups) > 0 THEN sum(ad_spend) / sum(ad_signups) ELSE 0.0 END AS cpa_ad,
         CASE WHEN sum(new_paid) > 0 THEN sum(ad_spend) / sum(new_paid) ELSE 0.0 END AS cpa_paid,
         avg(roas) AS roas
  FROM {src} GROUP BY ALL"""


CLEAN_LEDGER = f"WITH {BASE} SELECT {_LEDGER_COLS} FROM clean"
CURRENT_LEDGER = f"WITH {BASE} SELECT {_LEDGER_COLS} FROM cur"
LATEST_SNAPSHOT = f"WITH {BASE} SELECT workbook_id, export_id, exported_at, received_at, exports FROM latest"
PORTFOLIO_MONTHLY = f"WITH {BASE} SELECT * FROM pmv"
SERVICE_MONTHLY = f"WITH {BASE} SELECT * FROM smv"
ACTIVE_MONTHS = f"WITH {BASE} SELECT workbook_id, is_portfolio, service, year, month, month_num, kpi_active, yoy_active FROM vm"
COMPARISON_MONTHS = f"WITH {BASE} SELECT * FROM cms"
YEAR_KPIS = f"""WITH {BASE}, kept AS (SELECT * FROM vk WHERE kpi_active OR NOT year_active)
{_kpi_select('kept', 'year,')}"""

_YOY_SIDES = f"""
sides AS (
  SELECT v.*, CASE WHEN v.year = wy.Y THEN 'c' ELSE 'p' END AS side
  FROM v JOIN wy ON v.workbook_id = wy.workbook_id AND wy.P IS NOT NULL AND v.year IN (wy.Y, wy.P)
  JOIN cms ON cms.workbook_id = v.workbook_id AND cms.is_portfolio = v.is_portfolio
       AND cms.service IS NOT DISTINCT FROM v.service AND cms.month = v.month
),
k AS ({_kpi_select('sides', 'side,')}),
scopes AS (SELECT DISTINCT workbook_id, is_portfolio, service FROM cms),
metrics AS (SELECT * FROM (VALUES ('spend'), ('revenue'), ('signups'), ('paid_cust'), ('cpa_ad'), ('cpa_paid'), ('roas')) t(metric)),
kl AS (
  SELECT workbook_id, is_portfolio, service, side, metric,
         CASE metric WHEN 'spend' THEN spend WHEN 'revenue' THEN revenue WHEN 'signups' THEN signups
              WHEN 'paid_cust' THEN paid_cust WHEN 'cpa_ad' THEN cpa_ad WHEN 'cpa_paid' THEN cpa_paid
              ELSE roas END AS value
  FROM k CROSS JOIN metrics
),
yk AS (
  SELECT s.workbook_id, s.is_portfolio, s.service, m.metric, c.value AS current, coalesce(p.value, 0.0) AS prior
  FROM scopes s CROSS JOIN metrics m
  JOIN kl c ON c.side = 'c' AND c.metric = m.metric AND c.workbook_id = s.workbook_id
       AND c.is_portfolio = s.is_portfolio AND c.service IS NOT DISTINCT FROM s.service
  LEFT JOIN kl p ON p.side = 'p' AND p.metric = m.metric AND p.workbook_id = s.workbook_id
       AND p.is_portfolio = s.is_portfolio AND p.service IS NOT DISTINCT FROM s.service
)"""

YOY_KPIS = f"""WITH {BASE}, {_YOY_SIDES}
SELECT workbook_id, is_portfolio, service, metric, current, prior, current - prior AS diff,
       CASE WHEN prior <> 0 THEN (current - prior) / prior * 100 END AS pct_change
FROM yk"""

_DISPLAY = """CASE WHEN metric IN ('spend', 'revenue', 'cpa_ad', 'cpa_paid') THEN format('{:,.0f}', current) || '원'
     WHEN metric IN ('signups', 'paid_cust') THEN format('{:,.0f}', current) || '명'
     ELSE format('{:.1f}', current) || '%' END"""

SCORECARD = f"""WITH {BASE}, {_YOY_SIDES},
yoy AS (
  SELECT yk.workbook_id, is_portfolio, service, 'yoy' AS mode, wy.Y AS year, metric, current, prior,
         current - prior AS diff, CASE WHEN prior <> 0 THEN (current - prior) / prior * 100 END AS pct_change
  FROM yk JOIN wy USING (workbook_id)
),
kept AS (SELECT * FROM vk WHERE kpi_active OR NOT year_active),
yk1 AS ({_kpi_select('kept', 'year,')}),
single AS (
  SELECT yk1.workbook_id, is_portfolio, service, 'single' AS mode, year, metric,
         CASE metric WHEN 'spend' THEN spend WHEN 'revenue' THEN revenue WHEN 'signups' THEN signups
              WHEN 'paid_cust' THEN paid_cust WHEN 'cpa_ad' THEN cpa_ad WHEN 'cpa_paid' THEN cpa_paid
              ELSE roas END AS current,
         NULL::DOUBLE AS prior, NULL::DOUBLE AS diff, NULL::DOUBLE AS pct_change
  FROM yk1 JOIN wy ON wy.workbook_id = yk1.workbook_id AND wy.P IS NULL AND yk1.year = wy.Y
  CROSS JOIN metrics
),
cards AS (SELECT * FROM yoy UNION ALL SELECT * FROM single)
SELECT workbook_id, is_portfolio, service, mode, year, metric, current, prior, diff, pct_change,
       CASE WHEN pct_change IS NULL THEN NULL WHEN diff > 0 THEN 'up' WHEN diff < 0 THEN 'down' ELSE 'flat' END AS direction,
       CASE WHEN mode = 'single' THEN NULL
            WHEN prior = 0 THEN 'YoY: -'
            ELSE 'YoY: ' || CASE WHEN diff >= 0 THEN '↑ +' ELSE '↓ ' END || format('{{:.1f}}', pct_change)
                 || CASE WHEN metric = 'roas' THEN '%p' ELSE '%' END END AS label,
       {_DISPLAY} AS display
FROM cards"""

CHANNEL_SPEND_SHARE = f"""WITH {BASE},
s AS (SELECT workbook_id, is_portfolio, service, year, sum(naver_spend) AS n, sum(google_spend) AS g FROM v GROUP BY ALL)
SELECT workbook_id, is_portfolio, service, year, 'naver' AS channel, n AS spend, 100 * n / (n + g) AS share FROM s WHERE n + g > 0
UNION ALL
SELECT workbook_id, is_portfolio, service, year, 'google', g, 100 * g / (n + g) FROM s WHERE n + g > 0"""

QUERIES = {
    "clean_ledger": CLEAN_LEDGER,
    "current_ledger": CURRENT_LEDGER,
    "latest_snapshot": LATEST_SNAPSHOT,
    "portfolio_monthly": PORTFOLIO_MONTHLY,
    "service_monthly": SERVICE_MONTHLY,
    "active_months": ACTIVE_MONTHS,
    "comparison_months": COMPARISON_MONTHS,
    "year_kpis": YEAR_KPIS,
    "yoy_kpis": YOY_KPIS,
    "scorecard": SCORECARD,
    "channel_spend_share": CHANNEL_SPEND_SHARE,
}


# ---- audits -----------------------------------------------------------------

_SRC_MAP = "MAP {" + ", ".join(f"'{s}': '{n}'" for s, n in SOURCE_HEADERS + [MEMO_HEADER]) + "}"
_SRC_LIST = "[" + ", ".join(f"'{s}'" for s, _ in SOURCE_HEADERS) + "]"

HEADER_MAP = f"""WITH h AS (
  SELECT export_id, unnest(generate_series(1, len(header))) AS position, unnest(header) AS raw FROM sheet_exports
)
SELECT export_id, position::INTEGER AS position, raw, replace({_strip('raw')}, ' ', '') AS normalized,
       {_SRC_MAP}[replace({_strip('raw')}, ' ', '')] AS "column"
FROM h"""

HEADER_DRIFT_REPORT = f"""WITH h AS (
  SELECT export_id, workbook_id, unnest(generate_series(1, len(header))) AS pos, unnest(header) AS raw
  FROM sheet_exports
), n AS (SELECT export_id, workbook_id, pos, replace({_strip('raw')}, ' ', '') AS norm FROM h),
decl AS (SELECT unnest({_SRC_LIST}) AS src, unnest(generate_series(1, {len(SOURCE_HEADERS)})) AS ord,
                unnest([{', '.join(f"'{n}'" for _, n in SOURCE_HEADERS)}]) AS name),
miss AS (
  SELECT e.export_id, list(d.name ORDER BY d.ord) AS missing
  FROM sheet_exports e CROSS JOIN decl d
  WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.export_id = e.export_id AND n.norm = d.src)
  GROUP BY e.export_id
),
ext AS (SELECT export_id, list(norm ORDER BY pos) AS extra FROM n WHERE NOT list_contains({_SRC_LIST}, norm) GROUP BY export_id),
firsts AS (SELECT export_id, norm, min(pos) AS p, count(*) AS c FROM n GROUP BY export_id, norm),
col AS (SELECT export_id, list(norm ORDER BY p) AS collisions FROM firsts WHERE c > 1 GROUP BY export_id)
SELECT e.export_id, e.workbook_id, coalesce(missing, []::VARCHAR[]) AS missing, coalesce(extra, []::VARCHAR[]) AS extra,
       coalesce(collisions, []::VARCHAR[]) AS collisions, coalesce(len(collisions), 0) = 0 AS valid
FROM sheet_exports e LEFT JOIN miss USING (export_id) LEFT JOIN ext USING (export_id) LEFT JOIN col USING (export_id)"""


def _bad(c: str) -> str:
    text = f"replace(replace({c}, '%', ''), ',', '')" if c == "roas" else c
    return (f"({c} IS NOT NULL AND {_strip(c)} <> '' AND "
            f"NOT coalesce(regexp_matches({_strip(text)}, '{_READABLE}'), false))")


COERCION_AUDIT = f"""WITH lines AS (SELECT DISTINCT ON (export_id, row_no) * FROM sheet_rows),
u AS (
  {' UNION ALL '.join(f"SELECT export_id, '{c}' AS column_name FROM lines WHERE {_bad(c)}" for c in MEASURES)}
)
SELECT u.export_id, e.workbook_id, column_name, count(*) AS zeroed
FROM u JOIN sheet_exports e USING (export_id) GROUP BY ALL"""

PERIOD_LABELS = f"""WITH lines AS (SELECT DISTINCT ON (export_id, row_no) * FROM sheet_rows)
SELECT year AS raw_year, month AS raw_month,
       regexp_replace(coalesce({_strip('year')}, ''), '\\.0$', '') AS year,
       coalesce({_strip('month')}, '') AS month, {_month_num(f"coalesce({_strip('month')}, '')")} AS month_num,
       count(*) AS lines
FROM lines GROUP BY ALL"""

_RT = _strip("replace(replace(roas, '%', ''), ',', '')")
ROAS_AUDIT = f"""WITH lines AS (SELECT DISTINCT ON (export_id, row_no) * FROM sheet_rows),
r AS (SELECT export_id, row_no, roas AS raw,
             CASE WHEN regexp_matches({_RT}, '{_READABLE}') THEN try_cast({_RT} AS DOUBLE) END AS x
      FROM lines WHERE roas IS NOT NULL)
SELECT export_id, row_no, raw,
       CASE WHEN x IS NULL THEN 0.0 WHEN x > 0 AND x <= 10 THEN x * 100 ELSE x END AS roas,
       CASE WHEN x IS NULL THEN 'unreadable' WHEN x > 0 AND x <= 10 THEN 'scaled' ELSE 'kept' END AS rule
FROM r"""

MANUAL_CPA_OVERRIDES = f"""WITH {BASE},
raw AS (SELECT l.*, c.workbook_id, c.year AS cy, c.month AS cmo, c.service AS cs,
               c.naver_spend AS ns, c.naver_signups AS nn, c.google_spend AS gs, c.google_signups AS gn
        FROM lines l JOIN cur c USING (export_id, row_no)),
u AS (
  SELECT workbook_id, row_no, cy AS year, cmo AS month, cs AS service, 'naver' AS channel,
         {_num('naver_cpa')} AS entered, CASE WHEN nn > 0 AND isfinite(ns / nn) THEN ns / nn END AS computed FROM raw
  UNION ALL
  SELECT workbook_id, row_no, cy, cmo, cs, 'google', {_num('google_cpa')},
         CASE WHEN gn > 0 AND isfinite(gs / gn) THEN gs / gn END FROM raw
)
SELECT * FROM u WHERE entered IS NOT NULL AND isfinite(entered) AND entered > 0"""

DUPLICATE_GRAIN_REPORT = f"""WITH {BASE}
SELECT workbook_id, year, month, service, count(*) AS lines, list_sort(list(row_no)) AS row_nos,
       count(DISTINCT ({', '.join(MEASURES)})) = 1 AS identical
FROM cur GROUP BY ALL HAVING count(*) > 1"""

MONTH_LABEL_CONFLICTS = f"""WITH {BASE}
SELECT workbook_id, service, year, month_num, list_sort(list(DISTINCT month)) AS labels, count(*) AS lines
FROM cur WHERE month_num > 0 GROUP BY ALL HAVING count(DISTINCT month) >= 2"""

SERVICE_NAME_VARIANTS = f"""WITH {BASE}
SELECT workbook_id, lower(regexp_replace(service, '{_WS}', '', 'g')) AS folded,
       list_sort(list(DISTINCT service)) AS variants, count(*) AS lines
FROM cur GROUP BY ALL HAVING count(DISTINCT service) >= 2"""

UNREADABLE_PERIODS = f"""WITH {BASE}, f AS (
  SELECT *, NOT regexp_matches(year, '^[0-9]{{4}}$') AS bad_y, NOT (month_num BETWEEN 1 AND 12) AS bad_m FROM cur)
SELECT workbook_id, row_no, year, month, month_num, service,
       CASE WHEN bad_y AND bad_m THEN 'both' WHEN bad_y THEN 'year' ELSE 'month' END AS reason
FROM f WHERE bad_y OR bad_m"""

CUM_REVENUE_CHECK = f"""WITH {BASE}, c AS (SELECT * FROM cur WHERE month_num BETWEEN 0 AND 12),
x AS (SELECT a.workbook_id, a.row_no, a.year, a.month, a.month_num, a.service, a.cum_new_revenue AS supplied,
             (SELECT sum(b.new_revenue) FROM c b WHERE b.workbook_id = a.workbook_id AND b.service = a.service
                AND b.year = a.year AND b.month_num <= a.month_num) AS expected
      FROM c a)
SELECT * FROM x WHERE month_num > 0 AND supplied <> expected AND abs(supplied - expected) > 0.5"""

_TABS = f"""tabs AS (SELECT DISTINCT workbook_id, {_strip('t')} AS service
          FROM (SELECT workbook_id, unnest(tab_services) AS t FROM workbooks) WHERE t IS NOT NULL)"""

TAB_COVERAGE = f"""WITH {BASE}, {_TABS},
have AS (SELECT workbook_id, service, count(*) AS lines FROM cur GROUP BY ALL)
SELECT coalesce(h.workbook_id, t.workbook_id) AS workbook_id, coalesce(h.service, t.service) AS service,
       h.workbook_id IS NOT NULL AS has_rows, t.workbook_id IS NOT NULL AS has_tab, coalesce(h.lines, 0) AS lines
FROM have h FULL OUTER JOIN tabs t ON h.workbook_id = t.workbook_id AND h.service = t.service"""

# ---- exports ----------------------------------------------------------------

REPEATED_DELIVERIES = """WITH c AS (SELECT export_id, row_no, count(*) AS n FROM sheet_rows GROUP BY ALL)
SELECT c.export_id, e.workbook_id, count(*) AS lines, sum(n - 1)::BIGINT AS extra_copies
FROM c JOIN sheet_exports e USING (export_id) GROUP BY ALL HAVING sum(n - 1) > 0"""

LATE_EXPORTS = """SELECT e.export_id, e.workbook_id, e.exported_at, e.received_at, count(*) AS overtaken_by,
       (epoch_us(e.received_at) - epoch_us(e.exported_at)) / 1e6 AS lag_seconds
FROM sheet_exports e JOIN sheet_exports f ON f.workbook_id = e.workbook_id AND f.received_at < e.received_at
     AND (f.exported_at > e.exported_at OR (f.exported_at = e.exported_at AND f.export_id > e.export_id))
GROUP BY ALL"""

EXPORT_FRESHNESS = """WITH l AS (
  SELECT workbook_id, count(*) AS exports, min(received_at) AS first_received_at, max(exported_at) AS last_exported_at,
         arg_max(received_at, (exported_at, export_id)) AS last_received_at
  FROM sheet_exports GROUP BY workbook_id)
SELECT w.workbook_id, coalesce(exports, 0) AS exports, first_received_at, last_exported_at, last_received_at
FROM workbooks w LEFT JOIN l USING (workbook_id)"""

_PAIRS = """pairs AS (
  SELECT workbook_id, export_id,
         lag(export_id) OVER (PARTITION BY workbook_id ORDER BY exported_at, export_id) AS previous_export_id
  FROM sheet_exports)"""

SNAPSHOT_DIFF = f"""WITH {BASE}, {_PAIRS},
tup AS (SELECT export_id, year, month, service, ({', '.join(MEASURES)}) AS t, count(*) AS n FROM clean GROUP BY ALL),
keys AS (
  SELECT p.workbook_id, p.export_id, p.previous_export_id, k.year, k.month, k.service,
         (SELECT count(*) FROM clean c WHERE c.export_id = p.export_id AND c.year = k.year AND c.month = k.month AND c.service = k.service) AS cn,
         (SELECT count(*) FROM clean c WHERE c.export_id = p.previous_export_id AND c.year = k.year AND c.month = k.month AND c.service = k.service) AS pn
  FROM pairs p JOIN (SELECT DISTINCT export_id, year, month, service FROM clean) k
       ON k.export_id IN (p.export_id, p.previous_export_id)
  WHERE p.previous_export_id IS NOT NULL
  GROUP BY ALL
),
multiset_diff AS (
  SELECT k.*, EXISTS (
    SELECT 1 FROM (SELECT t, n FROM tup WHERE export_id = k.export_id AND year = k.year AND month = k.month AND service = k.service) a
    FULL OUTER JOIN (SELECT t, n FROM tup WHERE export_id = k.previous_export_id AND year = k.year AND month = k.month AND service = k.service) b
    ON a.t = b.t WHERE a.n IS DISTINCT FROM b.n) AS differs
  FROM keys k
)
SELECT workbook_id, export_id, previous_export_id, year, month, service,
       CASE WHEN pn = 0 THEN 'added' WHEN cn = 0 THEN 'removed' ELSE 'changed' END AS change
FROM multiset_diff WHERE pn = 0 OR cn = 0 OR differs"""

LEDGER_VERSIONS = f"""WITH {BASE},
ordered AS (SELECT workbook_id, export_id, exported_at, row_number() OVER w AS k, lead(exported_at) OVER w AS next_at
            FROM sheet_exports WINDOW w AS (PARTITION BY workbook_id ORDER BY exported_at, export_id)),
held AS (SELECT workbook_id, export_id, year, month, service, {', '.join(MEASURES)}, count(*) AS copies FROM clean GROUP BY ALL),
runs AS (SELECT h.*, o.exported_at, o.next_at, o.k,
                o.k - row_number() OVER (PARTITION BY h.workbook_id, year, month, service, {', '.join(MEASURES)}, copies ORDER BY o.k) AS run
         FROM held h JOIN ordered o USING (export_id))
SELECT workbook_id, year, month, service, {', '.join(MEASURES)}, copies,
       arg_min(export_id, k) AS first_export_id, arg_max(export_id, k) AS last_export_id, count(*) AS exports,
       min(exported_at) AS valid_from, arg_max(struct_pack(t := next_at), k).t AS valid_to
FROM runs GROUP BY workbook_id, year, month, service, {', '.join(MEASURES)}, copies, run"""

_PER_EXPORT = f"""
pe_lines AS (SELECT c.* FROM clean c JOIN workbooks w ON w.workbook_id = c.workbook_id AND c.year = w.report_year::VARCHAR),
pe_pm AS (SELECT workbook_id, export_id, exported_at, year, month, {_month_num('month')} AS month_num,
                 sum(ad_spend) AS ad_spend, sum(ad_signups) AS ad_signups, sum(new_paid) AS new_paid,
                 sum(cum_new_revenue) AS cum_new_revenue, sum(new_revenue) AS new_revenue, avg(roas) AS roas
          FROM pe_lines GROUP BY ALL),
pe_v AS (
  SELECT workbook_id, export_id, exported_at, true AS is_portfolio, NULL::VARCHAR AS service, year, month, month_num,
         ad_spend, ad_signups, new_paid, cum_new_revenue, new_revenue, roas FROM pe_pm
  UNION ALL
  SELECT workbook_id, export_id, exported_at, false, service, year, month, month_num,
         ad_spend, ad_signups, new_paid, cum_new_revenue, new_revenue, roas FROM pe_lines
),
pe_f AS (
  SELECT *, bool_or(ad_spend > 0 OR cum_new_revenue > 0 OR new_revenue > 0 OR ad_signups > 0)
              OVER (PARTITION BY export_id, is_portfolio, service, year, month) AS m_act
  FROM pe_v
),
pe_k AS (SELECT *, bool_or(m_act) OVER (PARTITION BY export_id, is_portfolio, service, year) AS y_act FROM pe_f),
per_export AS (
  SELECT export_id, workbook_id, exported_at, is_portfolio, service,
         sum(ad_spend) AS spend, arg_max(cum_new_revenue, (month_num, month, cum_new_revenue)) AS revenue,
         sum(ad_signups) AS signups, sum(new_paid) AS paid_cust,
         CASE WHEN sum(ad_signups) > 0 THEN sum(ad_spend) / sum(ad_signups) ELSE 0.0 END AS cpa_ad,
         CASE WHEN sum(new_paid) > 0 THEN sum(ad_spend) / sum(new_paid) ELSE 0.0 END AS cpa_paid,
         avg(roas) AS roas
  FROM pe_k WHERE m_act OR NOT y_act GROUP BY ALL
)"""

KPIS_PER_EXPORT = f"WITH {BASE}, {_PER_EXPORT} SELECT * FROM per_export"

KPI_REVISIONS = f"""WITH {BASE}, {_PER_EXPORT}, {_PAIRS},
metrics AS (SELECT * FROM (VALUES ('spend'), ('revenue'), ('signups'), ('paid_cust'), ('cpa_ad'), ('cpa_paid'), ('roas')) t(metric)),
pl AS (
  SELECT export_id, is_portfolio, service, metric,
         CASE metric WHEN 'spend' THEN spend WHEN 'revenue' THEN revenue WHEN 'signups' THEN signups
              WHEN 'paid_cust' THEN paid_cust WHEN 'cpa_ad' THEN cpa_ad WHEN 'cpa_paid' THEN cpa_paid
              ELSE roas END AS value
  FROM per_export CROSS JOIN metrics
),
sides AS (
  SELECT p.workbook_id, p.export_id, p.previous_export_id, pl.is_portfolio, pl.service, pl.metric, pl.value, 'c' AS s
  FROM pairs p JOIN pl ON pl.export_id = p.export_id WHERE p.previous_export_id IS NOT NULL
  UNION ALL
  SELECT p.workbook_id, p.export_id, p.previous_export_id, pl.is_portfolio, pl.service, pl.metric, pl.value, 'p'
  FROM pairs p JOIN pl ON pl.export_id = p.previous_export_id WHERE p.previous_export_id IS NOT NULL
),
g AS (
  SELECT workbook_id, export_id, previous_export_id, is_portfolio, service, metric,
         max(value) FILTER (WHERE s = 'p') AS previous, max(value) FILTER (WHERE s = 'c') AS current,
         bool_or(s = 'c') AS hc, bool_or(s = 'p') AS hp
  FROM sides GROUP BY ALL
)
SELECT workbook_id, export_id, previous_export_id, is_portfolio, service, metric, previous, current
FROM g WHERE hc <> hp OR abs(current - previous) > 1e-9 * greatest(abs(current), abs(previous))"""

# ---- tabs, basis rows, order ------------------------------------------------

NO_DATA_TABS = f"""WITH {BASE}, {_TABS},
t AS (SELECT workbook_id, true AS is_portfolio, NULL::VARCHAR AS service FROM workbooks
      UNION ALL SELECT workbook_id, false, service FROM tabs)
SELECT t.workbook_id, t.is_portfolio, t.service, CASE WHEN wy.P IS NOT NULL THEN 'yoy' ELSE 'single' END AS mode
FROM t JOIN wy USING (workbook_id)
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.workbook_id = t.workbook_id AND v.is_portfolio = t.is_portfolio
                  AND v.service IS NOT DISTINCT FROM t.service AND v.year = wy.Y)"""

TAB_SCORECARD = f"""WITH sc AS ({SCORECARD}), {_TABS.replace('tabs AS', 'tabs2 AS')}
SELECT * FROM sc WHERE is_portfolio OR EXISTS (SELECT 1 FROM tabs2 WHERE tabs2.workbook_id = sc.workbook_id AND tabs2.service = sc.service)"""

KPI_BASIS_ROWS = f"""WITH {BASE}
SELECT workbook_id, is_portfolio, service, year, month, row_no, NOT year_active AS fallback
FROM vk WHERE kpi_active OR NOT year_active"""

YOY_BASIS_ROWS = f"""WITH {BASE}
SELECT v.workbook_id, v.is_portfolio, v.service, CASE WHEN v.year = wy.Y THEN 'current' ELSE 'prior' END AS role,
       v.year, v.month, v.row_no
FROM v JOIN wy ON v.workbook_id = wy.workbook_id AND wy.P IS NOT NULL AND v.year IN (wy.Y, wy.P)
JOIN cms ON cms.workbook_id = v.workbook_id AND cms.is_portfolio = v.is_portfolio
     AND cms.service IS NOT DISTINCT FROM v.service AND cms.month = v.month"""

CHRONOLOGICAL_VIEW = f"""WITH {BASE}
SELECT workbook_id, is_portfolio, service, year, month, month_num, row_no,
       row_number() OVER (PARTITION BY workbook_id, is_portfolio, service ORDER BY year, month_num, month, row_no)::INTEGER AS position
FROM v"""


def _series_sql(metrics: list[tuple[str, str]], yoy: bool) -> str:
    src = "v"
    gate = ""
    if yoy:
        src = "yv"
        gate = f""", yv AS (
  SELECT v.* FROM v JOIN wy ON v.workbook_id = wy.workbook_id AND wy.P IS NOT NULL AND v.year IN (wy.Y, wy.P)
  WHERE EXISTS (SELECT 1 FROM v v2 WHERE v2.workbook_id = v.workbook_id AND v2.is_portfolio = v.is_portfolio
                AND v2.service IS NOT DISTINCT FROM v.service AND v2.year = wy.Y))"""
    parts = " UNION ALL ".join(
        f"SELECT workbook_id, is_portfolio, service, year, month, month_num, row_no, '{m}' AS metric, "
        f"({expr})::DOUBLE AS value FROM {src}"
        for m, expr in metrics
    )
    return f"WITH {BASE}{gate} {parts}"


_E = "100000000.0"
YOY_SPEND_SERIES = _series_sql([("ad_spend", f"ad_spend / {_E}")], True)
YOY_FUNNEL_SERIES = _series_sql([(m, m) for m in ("total_signups", "ad_signups", "new_paid")], True)
YOY_CUM_REVENUE_SERIES = _series_sql([("cum_new_revenue", f"cum_new_revenue / {_E}")], True)
YOY_CPA_SERIES = _series_sql([(m, m) for m in ("ad_cpa", "paid_cpa")], True)
YOY_CHANNEL_CPA_SERIES = _series_sql([(m, m) for m in ("naver_cpa", "google_cpa")], True)
FUNNEL_SERIES = _series_sql([(m, m) for m in ("total_signups", "ad_signups", "new_paid")], False)
REVENUE_SERIES = _series_sql([("new_revenue", f"new_revenue / {_E}"), ("cum_new_revenue", f"cum_new_revenue / {_E}")], False)
CPA_SERIES = _series_sql([(m, m) for m in ("ad_cpa", "paid_cpa", "naver_cpa", "google_cpa")], False)

MONTHLY_CHANNEL_SHARE = f"""WITH {BASE},
s AS (SELECT workbook_id, is_portfolio, service, year, month, sum(naver_spend) AS n, sum(google_spend) AS g FROM v GROUP BY ALL)
SELECT workbook_id, is_portfolio, service, year, month, 'naver' AS channel, n AS spend, 100 * n / (n + g) AS share FROM s WHERE n + g > 0
UNION ALL
SELECT workbook_id, is_portfolio, service, year, month, 'google', g, 100 * g / (n + g) FROM s WHERE n + g > 0"""

MONTHLY_YOY_DELTAS = f"""WITH {BASE},
m AS (SELECT v.workbook_id, is_portfolio, service, month, year, max(month_num) AS month_num,
             sum(ad_spend) AS ad_spend, sum(ad_signups) AS ad_signups, sum(new_paid) AS new_paid, sum(new_revenue) AS new_revenue
      FROM v GROUP BY ALL),
c AS (SELECT m.* FROM m JOIN wy ON m.workbook_id = wy.workbook_id AND wy.P IS NOT NULL AND m.year = wy.Y),
p AS (SELECT m.* FROM m JOIN wy ON m.workbook_id = wy.workbook_id AND wy.P IS NOT NULL AND m.year = wy.P),
j AS (SELECT c.workbook_id, c.is_portfolio, c.service, c.month, c.month_num,
             c.ad_spend AS c1, p.ad_spend AS p1, c.ad_signups AS c2, p.ad_signups AS p2,
             c.new_paid AS c3, p.new_paid AS p3, c.new_revenue AS c4, p.new_revenue AS p4
      FROM c JOIN p ON c.workbook_id = p.workbook_id AND c.is_portfolio = p.is_portfolio
           AND c.service IS NOT DISTINCT FROM p.service AND c.month = p.month),
l AS (
  SELECT workbook_id, is_portfolio, service, month, month_num, 'ad_spend' AS metric, c1 AS current, p1 AS prior FROM j
  UNION ALL SELECT workbook_id, is_portfolio, service, month, month_num, 'ad_signups', c2, p2 FROM j
  UNION ALL SELECT workbook_id, is_portfolio, service, month, month_num, 'new_paid', c3, p3 FROM j
  UNION ALL SELECT workbook_id, is_portfolio, service, month, month_num, 'new_revenue', c4, p4 FROM j
)
SELECT *, current - prior AS diff, CASE WHEN prior <> 0 THEN (current - prior) / prior * 100 END AS pct_change FROM l"""

QUERIES.update({
    "header_map": HEADER_MAP,
    "header_drift_report": HEADER_DRIFT_REPORT,
    "coercion_audit": COERCION_AUDIT,
    "period_labels": PERIOD_LABELS,
    "roas_audit": ROAS_AUDIT,
    "manual_cpa_overrides": MANUAL_CPA_OVERRIDES,
    "duplicate_grain_report": DUPLICATE_GRAIN_REPORT,
    "month_label_conflicts": MONTH_LABEL_CONFLICTS,
    "service_name_variants": SERVICE_NAME_VARIANTS,
    "unreadable_periods": UNREADABLE_PERIODS,
    "cum_revenue_check": CUM_REVENUE_CHECK,
    "tab_coverage": TAB_COVERAGE,
    "repeated_deliveries": REPEATED_DELIVERIES,
    "late_exports": LATE_EXPORTS,
    "export_freshness": EXPORT_FRESHNESS,
    "snapshot_diff": SNAPSHOT_DIFF,
    "ledger_versions": LEDGER_VERSIONS,
    "kpis_per_export": KPIS_PER_EXPORT,
    "kpi_revisions": KPI_REVISIONS,
    "no_data_tabs": NO_DATA_TABS,
    "tab_scorecard": TAB_SCORECARD,
    "kpi_basis_rows": KPI_BASIS_ROWS,
    "yoy_basis_rows": YOY_BASIS_ROWS,
    "chronological_view": CHRONOLOGICAL_VIEW,
    "yoy_spend_series": YOY_SPEND_SERIES,
    "yoy_funnel_series": YOY_FUNNEL_SERIES,
    "yoy_cum_revenue_series": YOY_CUM_REVENUE_SERIES,
    "yoy_cpa_series": YOY_CPA_SERIES,
    "yoy_channel_cpa_series": YOY_CHANNEL_CPA_SERIES,
    "funnel_series": FUNNEL_SERIES,
    "revenue_series": REVENUE_SERIES,
    "cpa_series": CPA_SERIES,
    "monthly_channel_share": MONTHLY_CHANNEL_SHARE,
    "monthly_yoy_deltas": MONTHLY_YOY_DELTAS,
})

ROAS_WEIGHTING_GAP = f"""WITH {BASE},
lw AS (SELECT workbook_id, year, month, sum(roas * ad_spend) AS rs FROM cur GROUP BY ALL),
sw AS (SELECT workbook_id, service, year, month, sum(roas * ad_spend) AS rs FROM cur GROUP BY ALL),
kept AS (
  SELECT vk.*, CASE WHEN vk.is_portfolio THEN lw.rs ELSE sw.rs END AS month_rs,
         row_number() OVER (PARTITION BY vk.workbook_id, vk.is_portfolio, vk.service, vk.year, vk.month ORDER BY vk.row_no) AS k
  FROM vk
  LEFT JOIN lw ON vk.is_portfolio AND lw.workbook_id = vk.workbook_id AND lw.year = vk.year AND lw.month = vk.month
  LEFT JOIN sw ON NOT vk.is_portfolio AND sw.workbook_id = vk.workbook_id AND sw.service = vk.service
       AND sw.year = vk.year AND sw.month = vk.month
  WHERE vk.kpi_active OR NOT vk.year_active
)
SELECT workbook_id, is_portfolio, service, year, sum(ad_spend) AS spend, avg(roas) AS card_roas,
       CASE WHEN sum(ad_spend) > 0 THEN sum(month_rs) FILTER (WHERE k = 1) / sum(ad_spend) END AS weighted_roas,
       CASE WHEN sum(ad_spend) > 0 THEN sum(new_revenue) * 100 / sum(ad_spend) END AS revenue_roas
FROM kept GROUP BY ALL"""

QUERIES["roas_weighting_gap"] = ROAS_WEIGHTING_GAP

_SHOWN = ["year", "month", "service", "ad_spend", "naver_spend", "google_spend", "ad_signups", "naver_signups",
          "google_signups", "total_signups", "new_paid", "new_revenue", "roas", "cum_new_revenue"]
_SHOWN_LIST = ", ".join(f"'{source}'" for source, name in SOURCE_HEADERS if name in _SHOWN)
_IN_ORDER = "PARTITION BY workbook_id ORDER BY exported_at, export_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
GUARDED_REFRESH = f"""WITH r AS (SELECT export_id, unnest(header) AS raw FROM sheet_exports),
h AS (SELECT export_id, replace({_strip('raw')}, ' ', '') AS norm, count(*) AS c FROM r GROUP BY ALL),
f AS (SELECT export_id, count(*) FILTER (WHERE norm IN ({_SHOWN_LIST})) AS found,
             bool_or(c > 1 AND list_contains({_SRC_LIST}, norm)) AS clash FROM h GROUP BY export_id),
n AS (SELECT export_id, count(DISTINCT row_no) AS lines FROM sheet_rows GROUP BY export_id),
e AS (SELECT workbook_id, export_id, exported_at, coalesce(lines, 0) AS lines, coalesce(found, 0) AS found, coalesce(clash, false) AS clash
      FROM sheet_exports LEFT JOIN f USING (export_id) LEFT JOIN n USING (export_id)),
p AS (SELECT *, last_value(nullif(lines, 0) IGNORE NULLS) OVER ({_IN_ORDER} 1 PRECEDING) AS earlier FROM e),
c AS (SELECT workbook_id, export_id, exported_at, lines, list_filter([
        CASE WHEN found < {len(_SHOWN)} THEN 'missing column' END, CASE WHEN clash THEN 'colliding headers' END,
        CASE WHEN lines = 0 THEN 'no lines' END, CASE WHEN lines > 0 AND lines < earlier / 2.0 THEN 'few lines' END],
        lambda x: x IS NOT NULL) AS reasons FROM p)
SELECT *, last_value(CASE WHEN len(reasons) = 0 THEN export_id END IGNORE NULLS) OVER ({_IN_ORDER} CURRENT ROW) AS published_export_id FROM c"""

_FORECAST = ("ad_spend", "ad_signups", "new_paid", "new_revenue")
YEAR_END_FORECAST = f"""WITH {BASE},
l AS (SELECT cur.*, w.report_year - try_cast(cur.year AS INTEGER) AS ago FROM cur JOIN workbooks w USING (workbook_id)
      WHERE regexp_full_match(cur.year, '[0-9]{{4}}') AND month_num BETWEEN 1 AND 12),
s AS (SELECT * REPLACE (NULL AS service), true AS is_portfolio FROM l WHERE ago IN (0, 1)
      UNION ALL SELECT *, false FROM l WHERE ago IN (0, 1)),
m AS (SELECT workbook_id, is_portfolio, service, max(month_num) AS last_month FROM s
      WHERE ago = 0 AND (ad_spend > 0 OR total_signups > 0 OR new_revenue > 0) GROUP BY ALL),
u AS ({' UNION ALL '.join(f"SELECT workbook_id, is_portfolio, service, ago, month_num, '{m}' AS metric, {m} AS x FROM s" for m in _FORECAST)}),
t AS (SELECT m.workbook_id, m.is_portfolio, m.service, metric, last_month,
             coalesce(sum(x) FILTER (WHERE ago = 0 AND month_num <= last_month), 0) AS so_far,
             coalesce(sum(x) FILTER (WHERE ago = 1 AND month_num <= last_month), 0) AS prior_so_far,
             coalesce(sum(x) FILTER (WHERE ago = 1 AND month_num > last_month), 0) AS prior_rest
      FROM m JOIN u ON m.workbook_id = u.workbook_id AND m.is_portfolio = u.is_portfolio AND m.service IS NOT DISTINCT FROM u.service
      GROUP BY ALL)
SELECT *, CASE WHEN last_month = 12 THEN so_far
               WHEN prior_so_far > 0 AND isfinite(so_far) AND isfinite(prior_so_far) AND isfinite(prior_rest)
               THEN so_far + prior_rest * so_far / prior_so_far END AS forecast FROM t"""

CPA_CHANGE_DRIVERS = f"""WITH {BASE},
k AS (SELECT cur.workbook_id, cur.service,
             coalesce(sum(ad_spend) FILTER (WHERE year = Y), 0) AS s1, coalesce(sum(ad_signups) FILTER (WHERE year = Y), 0) AS a1,
             coalesce(sum(ad_spend) FILTER (WHERE year = P), 0) AS s0, coalesce(sum(ad_signups) FILTER (WHERE year = P), 0) AS a0
      FROM cur JOIN wy ON cur.workbook_id = wy.workbook_id AND cur.year IN (Y, P)
      JOIN cms ON cms.workbook_id = cur.workbook_id AND cms.is_portfolio AND cms.month = cur.month GROUP BY ALL),
w AS (SELECT workbook_id, sum(s1) AS ws1, sum(a1) AS wa1, sum(s0) AS ws0, sum(a0) AS wa0 FROM k GROUP BY ALL),
c AS (SELECT *, CASE WHEN a1 > 0 THEN s1 / a1 END AS cpa_current, CASE WHEN a0 > 0 THEN s0 / a0 END AS cpa_prior
      FROM k JOIN w USING (workbook_id)
      WHERE wa1 > 0 AND wa0 > 0 AND isfinite(ws1) AND isfinite(wa1) AND isfinite(ws0) AND isfinite(wa0)),
e AS (SELECT *, coalesce((cpa_current - cpa_prior) * (a0 / wa0 + a1 / wa1) / 2, 0) AS price FROM c),
f AS (SELECT *, s1 / wa1 - s0 / wa0 - (a1 / wa1 - a0 / wa0) * (ws0 / wa0 + ws1 / wa1) / 2 - price AS mix FROM e)
SELECT workbook_id, service, cpa_current, cpa_prior, CASE WHEN abs(price) > 1e-6 THEN price ELSE 0 END AS price_effect,
       CASE WHEN abs(mix) > 1e-6 THEN mix ELSE 0 END AS mix_effect FROM f"""

QUERIES.update({
    "guarded_refresh": GUARDED_REFRESH,
    "year_end_forecast": YEAR_END_FORECAST,
    "cpa_change_drivers": CPA_CHANGE_DRIVERS,
})
