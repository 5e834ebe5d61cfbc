"""Reference SQL (DuckDB dialect) of the holding-list queries, over views
named after the raw tables; tests compare the Spark jobs with it."""

from factorscreen.config import ADVICE_HOLD, ADVICE_SELL, REASON_AMBIGUOUS, REASON_UNRESOLVED
from factorscreen.plans.screening_sql import _CHECKS, _CLEAN, _FACTORS, FACTOR_TABLE_SQL

# Split on ASCII commas, trim Unicode white space, drop empty pieces and
# number the kept ones from 1; exact repeat lists count once.
HOLDING_TOKENS_SQL = r"""
SELECT account_id, seq, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, unnest(tokens) AS token
FROM (
  SELECT account_id, seq,
         list_filter(list_transform(string_split(raw, ','), lambda x:
                     regexp_replace(x, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), lambda x: x <> '') AS tokens
  FROM (SELECT DISTINCT * FROM holding_lists)
  WHERE raw IS NOT NULL
)
"""

# Tokens resolved against the master, as common table expressions after
# the cleaning ones; ends with ``resolved`` (first token per account and
# code, every failed token).  Six ASCII digits in total match on code,
# anything else must equal a name.
_RESOLVED = (
    "tokens AS ("
    + HOLDING_TOKENS_SQL
    + r"""),
matched AS (
  SELECT t.account_id, t.seq, t.position, t.token AS input, count(DISTINCT m.code) AS n, min(m.code) AS code
  FROM (SELECT *, regexp_replace(token, '[^0-9]', '', 'g') AS digits FROM tokens) t
  LEFT JOIN master m ON CASE WHEN length(t.digits) = 6 THEN m.code = t.digits ELSE m.name = t.token END
  GROUP BY t.account_id, t.seq, t.position, t.token
),
resolved AS (
  SELECT account_id, seq, position, input, status, code, reason FROM (
    SELECT account_id, seq, position, input,
           CASE WHEN n = 1 THEN 'resolved' WHEN n = 0 THEN 'unresolved' ELSE 'ambiguous' END AS status,
           CASE WHEN n = 1 THEN code END AS code,
           CASE WHEN n = 0 THEN '{unresolved}' WHEN n > 1 THEN '{ambiguous}' END AS reason,
           row_number() OVER (PARTITION BY account_id, n = 1, CASE WHEN n = 1 THEN code END ORDER BY seq, position) AS rn
    FROM matched
  ) WHERE status <> 'resolved' OR rn = 1
)
""".format(unresolved=REASON_UNRESOLVED, ambiguous=REASON_AMBIGUOUS)
)

RESOLVE_HOLDINGS_SQL = _CLEAN + _RESOLVED + "SELECT * FROM resolved"

# Factor rows of 2024-12-31 for the codes resolved from account
# 880000000000.
UNIVERSE_RESTRICT_SQL = (
    _CLEAN
    + _FACTORS
    + _RESOLVED
    + """SELECT as_of, code, name, valuation, ttm_yield, profit_cagr FROM factors
WHERE as_of = DATE '2024-12-31'
  AND code IN (SELECT code FROM resolved WHERE account_id = 880000000000 AND status = 'resolved')"""
)

# Verdict of every resolved holding on 2024-12-31: failed fields in rule
# order; a holding without a factor row fails every rule.
HOLDING_CHECK_SQL = (
    _CHECKS
    + ",\n"
    + _RESOLVED
    + """,
failed AS (
  SELECT code, list(field ORDER BY rule_no) AS failures FROM checks
  WHERE NOT ok AND as_of = DATE '2024-12-31' GROUP BY code
),
verdicts AS (
  SELECT r.account_id, r.code, r.input, coalesce(f.name, mc.name) AS name, f.period_end,
         CASE WHEN f.code IS NULL
              THEN ['valuation', 'ttm_yield', 'market_cap_100m', 'avg_net_margin', 'profit_cagr',
                    'revenue_streak', 'profit_streak', 'debt_ratio']
              ELSE coalesce(v.failures, []) END AS failures
  FROM resolved r
  LEFT JOIN factors f ON f.code = r.code AND f.as_of = DATE '2024-12-31'
  LEFT JOIN failed v ON v.code = r.code
  LEFT JOIN master_codes mc ON mc.code = r.code
  WHERE r.status = 'resolved'
)
SELECT account_id, code, input, name, period_end, len(failures) = 0 AS passed,
       CASE WHEN len(failures) = 0 THEN '{hold}' ELSE '{sell}' END AS advice, failures
FROM verdicts""".replace("{hold}", ADVICE_HOLD).replace("{sell}", ADVICE_SELL)
)

HOLDING_CHECK_RUN_SQL = (
    "SELECT account_id, code, input, passed, advice, failures FROM (" + HOLDING_CHECK_SQL + ")"
)

# Each submitted list checked as of the latest trading day on or before its
# submission day: factors are evaluated on exactly those days and tokens are
# resolved within one list.  A list submitted more than once keeps the
# verdict of its latest day per code (a pass over a fail on the same day).
_RUN_DATES = """run_dates AS (
  SELECT DISTINCT trade_date AS as_of FROM trading_days
  WHERE trade_date BETWEEN DATE '2021-01-04' AND DATE '2024-12-31'
),"""
_LIST_DATES = """list_days AS (
  SELECT h.account_id, h.seq, h.raw,
         (SELECT max(t.trade_date) FROM trading_days t WHERE t.trade_date <= CAST(h.submitted_at AS DATE)) AS as_of
  FROM (SELECT DISTINCT account_id, seq, submitted_at, raw FROM holding_lists) h
),
run_dates AS (SELECT DISTINCT as_of FROM list_days WHERE as_of IS NOT NULL),"""
HOLDING_CHECK_STREAM_SQL = (
    _CHECKS.replace(_RUN_DATES, _LIST_DATES, 1)
    + r""",
list_tokens AS (
  SELECT account_id, seq, as_of, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, unnest(tokens) AS token
  FROM (
    SELECT account_id, seq, as_of,
           list_filter(list_transform(string_split(raw, ','), lambda x:
                       regexp_replace(x, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), lambda x: x <> '') AS tokens
    FROM (SELECT DISTINCT account_id, seq, as_of, raw FROM list_days WHERE as_of IS NOT NULL AND raw IS NOT NULL)
  )
),
list_matched AS (
  SELECT t.account_id, t.seq, t.as_of, t.position, count(DISTINCT m.code) AS n, min(m.code) AS code
  FROM (SELECT *, regexp_replace(token, '[^0-9]', '', 'g') AS digits FROM list_tokens) t
  LEFT JOIN master m ON CASE WHEN length(t.digits) = 6 THEN m.code = t.digits ELSE m.name = t.token END
  GROUP BY t.account_id, t.seq, t.as_of, t.position, t.token
),
list_codes AS (SELECT DISTINCT account_id, seq, as_of, code FROM list_matched WHERE n = 1),
failed AS (SELECT as_of, code, count(*) AS n_failed FROM checks WHERE NOT ok GROUP BY as_of, code),
verdicts AS (
  SELECT r.account_id, r.seq, r.code, r.as_of, f.code IS NOT NULL AND coalesce(v.n_failed, 0) = 0 AS passed
  FROM list_codes r
  LEFT JOIN factors f ON f.as_of = r.as_of AND f.code = r.code
  LEFT JOIN failed v ON v.as_of = r.as_of AND v.code = r.code
)
SELECT account_id, seq, code, as_of, passed, CASE WHEN passed THEN '{hold}' ELSE '{sell}' END AS advice FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, seq, code ORDER BY as_of DESC, passed DESC) AS rn FROM verdicts
) WHERE rn = 1""".replace("{hold}", ADVICE_HOLD).replace("{sell}", ADVICE_SELL)
)
assert _RUN_DATES in _CHECKS

# The stock's factors beside every checked holding.
HOLDING_METRICS_SQL = f"""
SELECT h.account_id, h.code, f.period_end, f.cagr_end, f.cagr_start, f.dual_streak, f.revenue_streak, f.profit_streak,
       round(f.revenue, 4) AS revenue, round(f.net_profit, 4) AS net_profit, round(f.pe, 4) AS pe, round(f.pb, 4) AS pb,
       round(f.valuation, 4) AS valuation, round(f.ttm_yield, 4) AS ttm_yield,
       round(f.market_cap_100m, 4) AS market_cap_100m, round(f.avg_net_margin, 4) AS avg_net_margin,
       round(f.revenue_cagr, 4) AS revenue_cagr, round(f.profit_cagr, 4) AS profit_cagr,
       round(f.debt_ratio, 4) AS debt_ratio
FROM ({HOLDING_CHECK_SQL}) h
LEFT JOIN (SELECT * FROM ({FACTOR_TABLE_SQL}) WHERE as_of = DATE '2024-12-31') f USING (code)"""
