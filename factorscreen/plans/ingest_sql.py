"""Reference SQL (DuckDB dialect) of the ingestion queries, over views
named after the raw tables.  Tests run these against the Spark jobs; they
are a second statement of the cleaning rules, not used by the jobs."""

from factorscreen.plans.screening_sql import _CLEAN

# Shanghai code prefixes get exchange 1, all other codes exchange 0.
_EXCHANGE_ID = (
    "CASE WHEN substr(code, 1, 3) IN ('600', '601', '603', '605', '688', '689') "
    "THEN '1.' || code ELSE '0.' || code END"
)

SECURITY_MASTER_SQL = _CLEAN + f"x AS (SELECT 1)\nSELECT code, name, {_EXCHANGE_ID} AS exchange_id FROM master"

EXCHANGE_IDS_SQL = (
    _CLEAN
    + f"x AS (SELECT 1)\nSELECT DISTINCT code, {_EXCHANGE_ID} AS exchange_id FROM ("
    "SELECT CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code FROM ("
    r"SELECT regexp_replace(code, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS c FROM securities))"
)

DIVIDEND_EFFECTIVE_SQL = _CLEAN + "x AS (SELECT 1)\nSELECT code, effective_date, cash_per_10 FROM dividends"

VALUATION_METRICS_SQL = (
    _CLEAN
    + "x AS (SELECT 1)\nSELECT as_of, code, price, pe, pb, market_cap / 1e8 AS market_cap_100m, "
    "CASE WHEN pe IS NOT NULL AND pb IS NOT NULL AND pb <> 0 THEN pe * (pb - 1.0) / pb END AS valuation "
    "FROM quote_daily"
)

QUOTE_NORMALIZE_SQL = _CLEAN + "x AS (SELECT 1)\nSELECT fetched_at, as_of, code, name, price, pe, pb, market_cap FROM q_norm"

INCOME_TYPED_SQL = _CLEAN + r"""x AS (SELECT 1)
SELECT CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code,
       regexp_replace(name, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS name,
       period_end,
       CASE WHEN CAST(revenue AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE revenue END AS revenue,
       CASE WHEN CAST(revenue_yoy AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE revenue_yoy END AS revenue_yoy,
       CASE WHEN CAST(net_profit AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE net_profit END AS net_profit,
       CASE WHEN CAST(profit_yoy AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE profit_yoy END AS profit_yoy,
       CASE WHEN CAST(roe AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE roe END AS roe,
       CASE WHEN CAST(ocf_per_share AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ocf_per_share END AS ocf_per_share,
       industry,
       CASE WHEN regexp_full_match(announced, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?')
            THEN CAST(try_strptime(substr(announced, 1, 10), '%Y-%m-%d') AS DATE) END AS income_announced
FROM (SELECT DISTINCT *, regexp_replace(code, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS c FROM income_reports)"""

BALANCE_TYPED_SQL = _CLEAN + "x AS (SELECT 1)\nSELECT code, period_end, debt_ratio, balance_announced FROM balance"

# Income rows, then balance rows, each with its own announcement date.
REPORT_PANEL_SQL = _CLEAN + """x AS (SELECT 1)
SELECT 'income' AS kind, code, period_end, income_announced AS announced, revenue, net_profit,
       CAST(NULL AS DOUBLE) AS debt_ratio
FROM income
UNION ALL
SELECT 'balance' AS kind, code, period_end, balance_announced AS announced, CAST(NULL AS DOUBLE) AS revenue,
       CAST(NULL AS DOUBLE) AS net_profit, debt_ratio
FROM balance"""

# Every calendar day of 2021 to 2024 as candidates; weekdays only when the
# calendar is empty.
TRADING_DAY_FILTER_SQL = """
SELECT DISTINCT CAST(d AS DATE) AS run_date
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) IN (SELECT trade_date FROM trading_days)
   OR (NOT EXISTS (SELECT 1 FROM trading_days) AND isodow(d) <= 5)
"""

# Spells of one quoted name per code: islands of consecutive quote days.
NAME_HISTORY_SQL = _CLEAN + """x AS (SELECT 1)
SELECT code, name, min(as_of) AS first_date, max(as_of) AS last_date, count(*) AS days FROM (
  SELECT code, name, as_of,
         row_number() OVER (PARTITION BY code ORDER BY as_of)
         - row_number() OVER (PARTITION BY code, name ORDER BY as_of) AS run
  FROM quote_daily
) GROUP BY code, name, run"""

# Every income version against every balance version of one report; one
# version per announcement date on each side, codes of six digits only.
REPORT_STORE_MERGE_SQL = _CLEAN + """iv AS (
  SELECT code, period_end, income_announced, revenue, net_profit FROM (
    SELECT *, row_number() OVER (PARTITION BY code, period_end, income_announced
                                 ORDER BY revenue DESC NULLS LAST, net_profit DESC NULLS LAST) AS rn
    FROM income
  ) WHERE rn = 1
),
bv AS (SELECT code, period_end, balance_announced, max(debt_ratio) AS debt_ratio FROM balance GROUP BY ALL)
SELECT * FROM (
  SELECT coalesce(i.code, b.code) AS code, coalesce(i.period_end, b.period_end) AS period_end,
         i.income_announced, b.balance_announced, i.revenue, i.net_profit, b.debt_ratio
  FROM iv i FULL JOIN bv b ON i.code = b.code AND i.period_end = b.period_end
) WHERE regexp_full_match(code, '[0-9]{6}')"""

# The maintained master after an upsert equals the cleaned master.
MASTER_UPSERT_SQL = SECURITY_MASTER_SQL
