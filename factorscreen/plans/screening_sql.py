"""Reference SQL (DuckDB dialect) of the screening queries, with default
parameters, over views named after the raw tables.  Tests run these against
the Spark jobs on the same tables; they are a second, independent statement
of the rules, not used by the jobs themselves."""

# Cleaning macros shared by the statements below, as common table
# expressions over the raw views.  NaN is tested through its text form:
# parquet min/max statistics leave NaN out, so a statistics-based rewrite
# could fold ``isnan`` to false on a column that does hold NaN.
_CLEAN = r"""
WITH
run_dates AS (
  SELECT DISTINCT trade_date AS as_of FROM trading_days
  WHERE trade_date BETWEEN DATE '2021-01-04' AND DATE '2024-12-31'
),
master AS (
  SELECT DISTINCT code, name FROM (
    SELECT CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code, n AS name
    FROM (SELECT regexp_replace(code, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS c,
                 regexp_replace(name, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS n
          FROM securities)
    WHERE c <> ''
  ) WHERE name IS NOT NULL AND name <> ''
),
master_codes AS (SELECT code, min(name) AS name FROM master GROUP BY code),
q_norm AS (
  SELECT fetched_at, as_of, code, name,
         CASE WHEN price_n = floor(price_n) THEN price_n / 100 ELSE price_n END AS price,
         CASE WHEN pe_n = floor(pe_n) AND abs(pe_n) >= 200 THEN pe_n / 100 ELSE pe_n END AS pe,
         CASE WHEN pb_n = floor(pb_n) AND abs(pb_n) >= 20 THEN pb_n / 100 ELSE pb_n END AS pb,
         cap_n AS market_cap
  FROM (
    SELECT fetched_at, CAST(as_of AS DATE) AS as_of,
      CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code,
      regexp_replace(name, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS name,
      CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(price AS DOUBLE) END AS price_n,
      coalesce(CASE WHEN regexp_full_match(pe_ttm, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pe_ttm AS DOUBLE) END,
               CASE WHEN regexp_full_match(pe_dynamic, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pe_dynamic AS DOUBLE) END) AS pe_n,
      CASE WHEN regexp_full_match(pb, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pb AS DOUBLE) END AS pb_n,
      CASE WHEN regexp_full_match(market_cap, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(market_cap AS DOUBLE) END AS cap_n
    FROM (SELECT *, regexp_replace(code, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS c FROM quote_snapshots)
  )
),
quote_daily AS (
  SELECT as_of, code, name, price, pe, pb, market_cap, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, code ORDER BY fetched_at DESC, price DESC NULLS LAST,
              market_cap DESC NULLS LAST, name DESC NULLS LAST, pe DESC NULLS LAST, pb DESC NULLS LAST) AS rn
    FROM q_norm
    WHERE as_of IN (SELECT trade_date FROM trading_days) AND regexp_full_match(code, '[0-9]{6}')
  ) WHERE rn = 1
),
income AS (
  SELECT CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code,
         CAST(period_end AS DATE) AS period_end,
         CASE WHEN CAST(revenue AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE revenue END AS revenue,
         CASE WHEN CAST(revenue_yoy AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE revenue_yoy END AS revenue_yoy,
         CASE WHEN CAST(net_profit AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE net_profit END AS net_profit,
         CASE WHEN CAST(profit_yoy AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE profit_yoy END AS profit_yoy,
         CASE WHEN CAST(roe AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE roe END AS roe,
         CASE WHEN CAST(ocf_per_share AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ocf_per_share END AS ocf_per_share,
         industry,
         CASE WHEN regexp_full_match(announced, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?')
              THEN CAST(try_strptime(substr(announced, 1, 10), '%Y-%m-%d') AS DATE) END AS income_announced
  FROM (SELECT DISTINCT *, regexp_replace(code, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS c FROM income_reports)
),
balance AS (
  SELECT CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code,
         CAST(period_end AS DATE) AS period_end,
         CASE WHEN CAST(debt_ratio AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE debt_ratio END AS debt_ratio,
         CASE WHEN regexp_full_match(announced, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?')
              THEN CAST(try_strptime(substr(announced, 1, 10), '%Y-%m-%d') AS DATE) END AS balance_announced
  FROM (SELECT DISTINCT *, regexp_replace(code, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS c FROM balance_reports)
),
dividends AS (
  SELECT code, effective_date, cash_per_10 FROM (
    SELECT CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code,
      coalesce(
        CASE WHEN regexp_full_match(pay_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?')
             THEN CAST(try_strptime(substr(pay_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(ex_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?')
             THEN CAST(try_strptime(substr(ex_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS effective_date,
      CASE WHEN CAST(cash_per_10 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cash_per_10 END AS cash_per_10
    FROM (SELECT *, regexp_replace(code, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS c FROM dividend_events)
  ) WHERE effective_date IS NOT NULL AND cash_per_10 > 0
),
"""

# Point-in-time fundamentals and factors, as further common table
# expressions; ends with the factor table ``factors``.
_FACTORS = r"""
qp AS (
  SELECT as_of, i,
         last_day(CAST((date_trunc('quarter', as_of + INTERVAL 1 DAY) - INTERVAL 1 DAY) AS DATE) - to_months(3 * i)) AS period_end
  FROM run_dates, range(0, 4) t(i)
),
ap AS (
  SELECT as_of, i, make_date(CAST(year(as_of + INTERVAL 1 DAY) - 1 - i AS BIGINT), 12, 31) AS period_end
  FROM run_dates, range(0, 8) t(i)
),
inc_v AS (
  SELECT DISTINCT code, period_end, income_announced, revenue, revenue_yoy, net_profit, profit_yoy, roe, ocf_per_share, industry
  FROM income WHERE income_announced IS NOT NULL
),
bal_v AS (
  SELECT code, period_end, balance_announced, max(debt_ratio) AS debt_ratio
  FROM balance WHERE balance_announced IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT i.*, b.balance_announced, b.debt_ratio, greatest(i.income_announced, b.balance_announced) AS visible_from
  FROM inc_v i JOIN bal_v b USING (code, period_end)
),
fin AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT qp.as_of, p.*, row_number() OVER (PARTITION BY qp.as_of, p.code ORDER BY p.period_end DESC,
           p.income_announced DESC, p.balance_announced DESC, p.revenue DESC NULLS LAST, p.net_profit DESC NULLS LAST,
           p.revenue_yoy DESC NULLS LAST, p.profit_yoy DESC NULLS LAST, p.roe DESC NULLS LAST,
           p.ocf_per_share DESC NULLS LAST, p.industry DESC NULLS LAST, p.debt_ratio DESC NULLS LAST) AS rn
    FROM pairs p JOIN qp USING (period_end) WHERE p.visible_from <= qp.as_of
  ) WHERE rn = 1
),
hist0 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT ap.as_of, i.code, year(i.period_end) AS year, i.revenue, i.net_profit, i.revenue_yoy, i.profit_yoy, i.roe,
           i.ocf_per_share,
           row_number() OVER (PARTITION BY ap.as_of, i.code, year(i.period_end) ORDER BY i.income_announced DESC,
             i.revenue DESC NULLS LAST, i.net_profit DESC NULLS LAST, i.revenue_yoy DESC NULLS LAST,
             i.profit_yoy DESC NULLS LAST, i.roe DESC NULLS LAST, i.ocf_per_share DESC NULLS LAST) AS rn
    FROM income i JOIN ap USING (period_end)
    WHERE month(i.period_end) = 12 AND day(i.period_end) = 31
      AND i.income_announced IS NOT NULL AND i.income_announced <= ap.as_of
  ) WHERE rn = 1
),
hist AS (
  SELECT as_of, code, year, CAST(max(year) OVER (PARTITION BY as_of, code) - year AS INTEGER) AS "offset",
         revenue, net_profit, revenue_yoy, profit_yoy, roe, ocf_per_share
  FROM hist0
),
three0 AS (
  SELECT as_of, code,
    max(CASE WHEN "offset" = 0 THEN year END) AS end_year,
    bool_or("offset" = 3) AS has_start,
    max(CASE WHEN "offset" = 0 THEN revenue END) AS revenue_end,
    max(CASE WHEN "offset" = 3 THEN revenue END) AS revenue_start,
    max(CASE WHEN "offset" = 0 THEN net_profit END) AS profit_end,
    max(CASE WHEN "offset" = 3 THEN net_profit END) AS profit_start,
    count(CASE WHEN "offset" < 3 AND revenue > 0 AND net_profit IS NOT NULL THEN 1 END) AS n_margin,
    avg(CASE WHEN "offset" < 3 AND revenue > 0 AND net_profit IS NOT NULL THEN net_profit / revenue * 100 END) AS margin_mean,
    count(CASE WHEN "offset" < 3 THEN roe END) AS n_roe,
    avg(CASE WHEN "offset" < 3 THEN roe END) AS roe_mean,
    count(CASE WHEN "offset" < 3 AND revenue_yoy > 0 THEN 1 END) AS n_rev_up,
    count(CASE WHEN "offset" < 3 AND profit_yoy > 0 THEN 1 END) AS n_prof_up,
    count(CASE WHEN "offset" < 3 THEN ocf_per_share END) AS n_ocf,
    max(CASE WHEN "offset" = 0 THEN ocf_per_share END) AS x0,
    max(CASE WHEN "offset" = 1 THEN ocf_per_share END) AS x1,
    max(CASE WHEN "offset" = 2 THEN ocf_per_share END) AS x2
  FROM hist GROUP BY as_of, code
),
three AS (
  SELECT as_of, code,
    make_date(CAST(end_year AS BIGINT), 12, 31) AS cagr_end,
    make_date(CAST(end_year - 3 AS BIGINT), 12, 31) AS cagr_start,
    revenue_end, revenue_start, profit_end, profit_start,
    CASE WHEN revenue_end > 0 AND revenue_start > 0 THEN (pow(revenue_end / revenue_start, 1.0 / 3) - 1) * 100 END AS revenue_cagr,
    CASE WHEN profit_end > 0 AND profit_start > 0 THEN (pow(profit_end / profit_start, 1.0 / 3) - 1) * 100 END AS profit_cagr,
    CASE WHEN n_margin = 3 THEN margin_mean END AS avg_net_margin,
    CASE WHEN n_roe = 3 THEN roe_mean END AS avg_roe,
    CASE WHEN n_ocf = 3 AND (x2 <> 0 OR x1 <> 0) THEN
      (coalesce(CASE WHEN x2 <> 0 THEN (x1 - x2) / abs(x2) * 100 END, 0)
       + coalesce(CASE WHEN x1 <> 0 THEN (x0 - x1) / abs(x1) * 100 END, 0))
      / ((CASE WHEN x2 <> 0 THEN 1 ELSE 0 END) + (CASE WHEN x1 <> 0 THEN 1 ELSE 0 END)) END AS cash_flow_growth,
    n_rev_up = 3 AS revenue_streak,
    n_prof_up = 3 AS profit_streak,
    n_rev_up = 3 AND n_prof_up = 3 AS dual_streak
  FROM three0 WHERE has_start
),
div_sum AS (
  SELECT r.as_of, d.code, sum(d.cash_per_10) AS cash
  FROM dividends d JOIN run_dates r
    ON d.effective_date <= r.as_of AND d.effective_date > r.as_of - INTERVAL 365 DAY
  GROUP BY ALL
),
qt AS (
  SELECT r.as_of, m.code, m.name, q.price, q.pe, q.pb, q.market_cap / 1e8 AS market_cap_100m,
         CASE WHEN q.pe IS NOT NULL AND q.pb IS NOT NULL AND q.pb <> 0 THEN q.pe * (q.pb - 1.0) / q.pb END AS valuation
  FROM master_codes m CROSS JOIN run_dates r
  LEFT JOIN quote_daily q ON q.as_of = r.as_of AND q.code = m.code
),
factors AS (
  SELECT qt.as_of, qt.code, qt.name, qt.price, qt.pe, qt.pb, qt.market_cap_100m, qt.valuation,
    CASE WHEN qt.price > 0 THEN ds.cash / 10 / qt.price * 100 END AS ttm_yield,
    fin.period_end, fin.revenue, fin.net_profit, fin.industry, fin.debt_ratio,
    three.cagr_end, three.cagr_start, three.revenue_cagr, three.profit_cagr, three.avg_net_margin, three.avg_roe,
    three.cash_flow_growth, three.revenue_streak, three.profit_streak, three.dual_streak
  FROM qt
  LEFT JOIN fin ON fin.as_of = qt.as_of AND fin.code = qt.code
  LEFT JOIN three ON three.as_of = qt.as_of AND three.code = qt.code
  LEFT JOIN div_sum ds ON ds.as_of = qt.as_of AND ds.code = qt.code
),
"""

_TECH = "('半导体', '计算机设备', '软件开发', '通信设备', '通信服务', '光学光电子', '消费电子', '元件', '其他电子Ⅱ', '电子化学品Ⅱ', 'IT服务Ⅱ', '数字媒体')"

# Screen flags with default thresholds; the continuous-growth switch is a
# format field.
_FLAGS = r"""
flags AS (
  SELECT *,
    coalesce(valuation < 10 AND cash_flow_growth > 0 AND market_cap_100m > 100 AND debt_ratio < 50
             AND avg_net_margin > 10 AND profit_cagr > 5 AND revenue_streak AND profit_streak {div_dual}, false) AS is_dividend_candidate,
    coalesce(market_cap_100m > 100 AND industry IN {tech} AND debt_ratio < 50 AND avg_roe > 10
             AND avg_net_margin > 10 AND profit_cagr > 20 AND revenue_cagr > 20 AND revenue_streak AND profit_streak
             AND pe < profit_cagr AND pe < revenue_cagr {gro_dual}, false) AS is_growth_pick
  FROM factors
),
picks AS (
  SELECT *, is_dividend_candidate AND coalesce(ttm_yield > 3, false) AS is_dividend_pick FROM flags
)
"""


def _flags(dual: bool) -> str:
    extra = "AND dual_streak" if dual else ""
    return _FLAGS.format(div_dual=extra, gro_dual=extra, tech=_TECH)


FACTOR_TABLE_SQL = _CLEAN + _FACTORS + "x AS (SELECT 1)\nSELECT * FROM factors"

QUOTE_DAILY_SQL = _CLEAN + "x AS (SELECT 1)\nSELECT * FROM quote_daily"

FINANCIALS_AS_OF_SQL = (
    _CLEAN
    + _FACTORS
    + "x AS (SELECT 1)\nSELECT as_of, code, period_end, revenue, revenue_yoy, net_profit, profit_yoy, roe, "
    "ocf_per_share, industry, income_announced, debt_ratio, balance_announced, "
    "'latest_disclosed_as_of_quote_date' AS mode FROM fin"
)

ANNUAL_HISTORY_SQL = _CLEAN + _FACTORS + "x AS (SELECT 1)\nSELECT * FROM hist"

CAGR_ENDPOINTS_SQL = (
    _CLEAN
    + _FACTORS
    + "x AS (SELECT 1)\nSELECT as_of, code, cagr_end, cagr_start, revenue_end, revenue_start, profit_end, "
    "profit_start FROM three"
)

TTM_DIVIDEND_YIELD_SQL = (
    _CLEAN
    + _FACTORS
    + "x AS (SELECT 1)\nSELECT q.as_of, q.code, CASE WHEN q.price > 0 THEN ds.cash / 10 / q.price * 100 END AS ttm_yield "
    "FROM quote_daily q JOIN run_dates r USING (as_of) LEFT JOIN div_sum ds USING (as_of, code)"
)

DIVIDEND_SCREEN_SQL = (
    _CLEAN
    + _FACTORS
    + _flags(False)
    + "SELECT as_of, code, name, ttm_yield, pb, valuation, profit_cagr FROM picks WHERE is_dividend_pick"
)

GROWTH_SCREEN_SQL = (
    _CLEAN
    + _FACTORS
    + _flags(False)
    + "SELECT as_of, code, name, industry, pe, revenue_cagr, profit_cagr, ttm_yield FROM picks WHERE is_growth_pick"
)

DIVIDEND_CANDIDATES_SQL = (
    _CLEAN + _FACTORS + _flags(False) + "SELECT as_of, code, name FROM picks WHERE is_dividend_candidate"
)

CANDIDATE_UNION_SQL = (
    _CLEAN
    + _FACTORS
    + _flags(False)
    + "SELECT as_of, code, name, is_dividend_candidate, is_growth_pick, ttm_yield FROM picks "
    "WHERE is_dividend_candidate OR is_growth_pick"
)

STAGE_COUNTS_SQL = (
    _CLEAN
    + _FACTORS
    + _flags(True)
    + "SELECT as_of, count(*) AS quote_stage, count(*) FILTER (WHERE is_dividend_pick) AS dividend_final, "
    "count(*) FILTER (WHERE is_growth_pick) AS growth_final FROM picks GROUP BY as_of"
)

SCREEN_RESULTS_SQL = (
    _CLEAN
    + _FACTORS
    + _flags(False)
    + r""",
tagged AS (
  SELECT *, 'dividend' AS strategy FROM picks WHERE is_dividend_pick
  UNION ALL
  SELECT *, 'growth' AS strategy FROM picks WHERE is_growth_pick
)
SELECT as_of, strategy,
  CAST(row_number() OVER (PARTITION BY as_of, strategy ORDER BY pb ASC NULLS LAST, ttm_yield DESC NULLS LAST, code) AS INTEGER) AS rank,
  code, name, period_end, revenue, net_profit, pe, pb, valuation, ttm_yield, market_cap_100m, cagr_end, cagr_start,
  dual_streak, revenue_streak, profit_streak, avg_roe, avg_net_margin, cash_flow_growth, industry, revenue_cagr,
  profit_cagr, debt_ratio
FROM tagged"""
)

VALUATION_FILTER_SQL = (
    _CLEAN + _FACTORS + "x AS (SELECT 1)\nSELECT as_of, code, valuation FROM factors WHERE valuation < 10"
)

# Three-year factors and period lists: columns of the common expressions.
_ALL = _CLEAN + _FACTORS + "x AS (SELECT 1)\n"

GROWTH_CAGR_SQL = _ALL + "SELECT as_of, code, revenue_cagr, profit_cagr FROM three"

AVG_NET_MARGIN_SQL = _ALL + "SELECT as_of, code, avg_net_margin FROM three"

AVG_ROE_SQL = _ALL + "SELECT as_of, code, avg_roe FROM three"

GROWTH_STREAKS_SQL = _ALL + "SELECT as_of, code, revenue_streak, profit_streak, dual_streak FROM three"

CASH_FLOW_GROWTH_SQL = _ALL + "SELECT as_of, code, cash_flow_growth FROM three"

QUARTER_PERIODS_SQL = _ALL + "SELECT as_of, CAST(i AS INTEGER) AS i, period_end FROM qp"

ANNUAL_PERIODS_SQL = _ALL + "SELECT as_of, CAST(i AS INTEGER) AS i, period_end FROM ap"

QUOTE_TABLE_SQL = _ALL + "SELECT as_of, code, name, price, pe, pb, market_cap_100m, valuation FROM qt"

# Every visible version on every candidate period, exact repeats once.
DISCLOSED_REPORTS_SQL = (
    _ALL
    + "SELECT qp.as_of, i.code, i.period_end, i.income_announced, i.revenue, i.net_profit "
    "FROM (SELECT DISTINCT * FROM income) i JOIN qp USING (period_end) "
    "WHERE i.income_announced IS NOT NULL AND i.income_announced <= qp.as_of"
)

STATEMENT_PAIRS_SQL = (
    _ALL
    + "SELECT qp.as_of, i.code, i.period_end, i.income_announced, b.balance_announced, i.revenue, "
    "i.net_profit, b.debt_ratio "
    "FROM (SELECT DISTINCT * FROM income) i JOIN (SELECT DISTINCT * FROM balance) b USING (code, period_end) JOIN qp USING (period_end) "
    "WHERE i.income_announced <= qp.as_of AND b.balance_announced <= qp.as_of"
)

# Pairs of the pinned period 2023-12-31, newest visible pair per date.
FINANCIALS_FIXED_PERIOD_SQL = _ALL + """SELECT as_of, code, period_end, revenue, net_profit, industry, debt_ratio,
       income_announced, balance_announced, 'fixed_report_date' AS mode
FROM (
  SELECT r.as_of, p.*, row_number() OVER (PARTITION BY r.as_of, p.code ORDER BY p.income_announced DESC,
         p.balance_announced DESC, p.revenue DESC NULLS LAST, p.net_profit DESC NULLS LAST,
         p.revenue_yoy DESC NULLS LAST, p.profit_yoy DESC NULLS LAST, p.roe DESC NULLS LAST,
         p.ocf_per_share DESC NULLS LAST, p.industry DESC NULLS LAST, p.debt_ratio DESC NULLS LAST) AS rn
  FROM pairs p JOIN run_dates r ON p.visible_from <= r.as_of
  WHERE p.period_end = DATE '2023-12-31'
) WHERE rn = 1"""

# Picks of both screens per run date, with each run date's place in the
# calendar, as common expressions after ``picks``.
_TAGGED = """,
rd AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS idx FROM run_dates),
tagged AS (
  SELECT as_of, code, 'dividend' AS strategy FROM picks WHERE is_dividend_pick
  UNION ALL
  SELECT as_of, code, 'growth' AS strategy FROM picks WHERE is_growth_pick
)"""

# Held, added and removed per strategy and run date, against the run date
# before it.
SCREEN_TURNOVER_SQL = (
    _CLEAN
    + _FACTORS
    + _flags(False)
    + _TAGGED
    + """,
grid AS (
  SELECT rd.as_of, p.as_of AS prev, s.strategy
  FROM rd LEFT JOIN rd p ON p.idx = rd.idx - 1 CROSS JOIN (VALUES ('dividend'), ('growth')) s(strategy)
),
cur AS (SELECT g.as_of, g.strategy, t.code FROM grid g JOIN tagged t ON t.as_of = g.as_of AND t.strategy = g.strategy),
prv AS (SELECT g.as_of, g.strategy, t.code FROM grid g JOIN tagged t ON t.as_of = g.prev AND t.strategy = g.strategy),
both_days AS (
  SELECT coalesce(c.as_of, p.as_of) AS as_of, coalesce(c.strategy, p.strategy) AS strategy,
         c.code IS NOT NULL AS now_held, p.code IS NOT NULL AS held_before
  FROM cur c FULL JOIN prv p ON c.as_of = p.as_of AND c.strategy = p.strategy AND c.code = p.code
)
SELECT g.as_of, g.strategy,
       count(*) FILTER (WHERE b.now_held) AS held,
       count(*) FILTER (WHERE b.now_held AND NOT b.held_before) AS added,
       count(*) FILTER (WHERE b.held_before AND NOT b.now_held) AS removed
FROM grid g LEFT JOIN both_days b ON b.as_of = g.as_of AND b.strategy = g.strategy
GROUP BY g.as_of, g.strategy"""
)

# Holding spells: islands of consecutive run dates per strategy and code,
# with the switch on; ends with ``ph``.
_SPELLS = (
    _CLEAN
    + _FACTORS
    + _flags(True)
    + _TAGGED
    + """,
isl AS (
  SELECT t.strategy, t.code, rd.as_of, rd.idx,
         rd.idx - row_number() OVER (PARTITION BY t.strategy, t.code ORDER BY rd.idx) AS grp
  FROM tagged t JOIN rd USING (as_of)
),
spells AS (SELECT strategy, code, min(as_of) AS entry_date, max(idx) AS last_idx FROM isl GROUP BY strategy, code, grp),
ph AS (
  SELECT s.strategy, s.code, s.entry_date, qe.price AS entry_price, nx.as_of AS exit_date, qx.price AS exit_price,
         CASE WHEN nx.as_of IS NULL THEN NULL
              WHEN qe.price > 0 THEN qx.price / qe.price - 1 ELSE 0 END AS pnl
  FROM spells s
  LEFT JOIN rd nx ON nx.idx = s.last_idx + 1
  LEFT JOIN quote_daily qe ON qe.as_of = s.entry_date AND qe.code = s.code
  LEFT JOIN quote_daily qx ON qx.as_of = nx.as_of AND qx.code = s.code
)"""
)

POSITION_HISTORY_SQL = _SPELLS + "\nSELECT * FROM ph"

# Closed spells per strategy and over all strategies.
BACKTEST_STATS_SQL = (
    _SPELLS
    + """,
closed AS (SELECT * FROM ph WHERE exit_date IS NOT NULL AND pnl IS NOT NULL),
curves AS (SELECT strategy AS curve, pnl FROM closed UNION ALL SELECT 'ALL' AS curve, pnl FROM closed)
SELECT curve AS strategy, count(*) AS trades, count(*) FILTER (WHERE pnl > 0) * 100.0 / count(*) AS win_rate,
       sum(pnl * 100) AS total_return_pct, sum(pnl * 100) AS curve_end
FROM curves GROUP BY curve"""
)

# Holding rules in reporting order (switch off), one row per rule and stock
# with whether it passes; ends with ``checks``.
_CHECKS = (
    _CLEAN
    + _FACTORS
    + """checks AS (
  SELECT as_of, code, 1 AS rule_no, 'valuation' AS field, valuation AS v, coalesce(valuation < 10, false) AS ok FROM factors
  UNION ALL SELECT as_of, code, 2, 'ttm_yield', ttm_yield, coalesce(ttm_yield > 3, false) FROM factors
  UNION ALL SELECT as_of, code, 3, 'market_cap_100m', market_cap_100m, coalesce(market_cap_100m > 100, false) FROM factors
  UNION ALL SELECT as_of, code, 4, 'avg_net_margin', avg_net_margin, coalesce(avg_net_margin > 10, false) FROM factors
  UNION ALL SELECT as_of, code, 5, 'profit_cagr', profit_cagr, coalesce(profit_cagr > 5, false) FROM factors
  UNION ALL SELECT as_of, code, 6, 'revenue_streak', CASE WHEN revenue_streak THEN 1.0 WHEN NOT revenue_streak THEN 0.0 END,
                   coalesce(revenue_streak, false) FROM factors
  UNION ALL SELECT as_of, code, 7, 'profit_streak', CASE WHEN profit_streak THEN 1.0 WHEN NOT profit_streak THEN 0.0 END,
                   coalesce(profit_streak, false) FROM factors
  UNION ALL SELECT as_of, code, 8, 'debt_ratio', debt_ratio, coalesce(debt_ratio < 50, false) FROM factors
)
"""
)

RULE_VIOLATIONS_SQL = (
    _CHECKS
    + "SELECT as_of, code, CAST(rule_no AS INTEGER) AS rule_no, field, round(v, 4) AS value, v IS NULL AS missing "
    "FROM checks WHERE NOT ok AND as_of = DATE '2024-12-31'"
)

RULE_FAILURE_COUNTS_SQL = (
    _CHECKS
    + "SELECT as_of, field, count(*) AS failing, count(*) FILTER (WHERE v IS NULL) AS missing "
    "FROM checks WHERE NOT ok GROUP BY as_of, field"
)

# Deepest fall of each running-return curve (per strategy and 'ALL') from
# its earlier peak.  The curve starts at 0 on the entry date of its first
# trade; the peak of a point is the first point reaching the running max.
CURVE_DRAWDOWN_SQL = (
    _SPELLS
    + """,
closed AS (SELECT * FROM ph WHERE exit_date IS NOT NULL AND pnl IS NOT NULL),
curves AS (
  SELECT strategy AS curve, strategy, code, entry_date, exit_date, pnl FROM closed
  UNION ALL
  SELECT 'ALL' AS curve, strategy, code, entry_date, exit_date, pnl FROM closed
),
pts AS (
  SELECT curve, entry_date, exit_date AS d,
         row_number() OVER (PARTITION BY curve ORDER BY exit_date, strategy, code) AS seq,
         sum(pnl * 100) OVER (PARTITION BY curve ORDER BY exit_date, strategy, code
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM curves
),
allp AS (
  SELECT curve, 0 AS seq, coalesce(entry_date, d) AS d, 0.0 AS v FROM pts WHERE seq = 1
  UNION ALL
  SELECT curve, seq, d, v FROM pts
),
peaks AS (
  SELECT *, max(v) OVER (PARTITION BY curve ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk
  FROM allp
),
records AS (
  SELECT p.curve, p.pk, a.d AS peak_date FROM (SELECT curve, pk, min(seq) AS pseq FROM peaks GROUP BY curve, pk) p
  JOIN allp a ON a.curve = p.curve AND a.seq = p.pseq
),
falls AS (
  SELECT k.curve, k.seq, k.pk - k.v AS fall, r.peak_date, k.d AS trough_date,
         row_number() OVER (PARTITION BY k.curve ORDER BY k.pk - k.v DESC, k.seq) AS rn
  FROM peaks k JOIN records r ON r.curve = k.curve AND r.pk = k.pk
)
SELECT curve AS strategy, fall AS max_drawdown_pct, peak_date, trough_date FROM falls WHERE rn = 1"""
)


def _ranked(dual: bool, clean: str = _CLEAN) -> str:
    """Ranked picks of both screens on every run date, all factor columns."""
    return (
        clean
        + _FACTORS
        + _flags(dual)
        + """,
tagged AS (
  SELECT *, 'dividend' AS strategy FROM picks WHERE is_dividend_pick
  UNION ALL
  SELECT *, 'growth' AS strategy FROM picks WHERE is_growth_pick
)
SELECT *, CAST(row_number() OVER (PARTITION BY as_of, strategy
                                  ORDER BY pb ASC NULLS LAST, ttm_yield DESC NULLS LAST, code) AS INTEGER) AS rank
FROM tagged"""
    )


# Screen results of every run date with the continuous-growth switch on.
SCREEN_HISTORY_BACKFILL_SQL = (
    "SELECT as_of, strategy, rank, code, name, pb, ttm_yield FROM (" + _ranked(True) + ")"
)

# One day's screen results (switch on) from what was known that day: quotes
# fetched on a later day are left out.
_CLEAN_KNOWN_BY_DAY = _CLEAN.replace(
    "FROM quote_snapshots)",
    "FROM quote_snapshots WHERE CAST(fetched_at AS DATE) <= DATE '2024-12-31')",
    1,
)
DAILY_SCREEN_RUN_SQL = (
    "SELECT as_of, strategy, rank, code, name, pb, ttm_yield, valuation, profit_cagr, revenue_cagr FROM ("
    + _ranked(True, _CLEAN_KNOWN_BY_DAY)
    + ") WHERE as_of = DATE '2024-12-31'"
)

# Manifest of each run date of the scheduled run (switch on): candidate
# periods as YYYYMMDD text, newest first; every threshold as compact JSON
# text, nulls kept; stage counts.
RUN_EXPORT_SQL = (
    _CLEAN
    + _FACTORS
    + _flags(True)
    + """,
counts AS (
  SELECT as_of, count(*) AS quote_stage, count(*) FILTER (WHERE is_dividend_pick) AS dividend_final,
         count(*) FILTER (WHERE is_growth_pick) AS growth_final
  FROM picks GROUP BY as_of
),
periods AS (SELECT as_of, list(strftime(period_end, '%Y%m%d') ORDER BY i) AS candidate_report_dates FROM qp GROUP BY as_of)
SELECT r.as_of, 'screen_all' AS mode, 'latest_disclosed_as_of_quote_date' AS financial_selection_mode,
       p.candidate_report_dates, CAST(NULL AS VARCHAR) AS report_date,
       CAST(json_object(
         'valuation_formula_max', 10.0::DOUBLE, 'dividend_yield_min', 3.0::DOUBLE, 'market_cap_min_yi', 100.0::DOUBLE,
         'avg_net_profit_margin_min', 10.0::DOUBLE, 'require_continuous_growth', true,
         'profit_cagr_min', 5.0::DOUBLE, 'growth_profit_cagr_min', 20.0::DOUBLE, 'growth_revenue_cagr_min', 20.0::DOUBLE,
         'growth_roe_min', 10.0::DOUBLE, 'debt_ratio_max', 50.0::DOUBLE, 'report_date', NULL) AS VARCHAR) AS thresholds,
       coalesce(c.quote_stage, 0) AS quote_stage, coalesce(c.dividend_final, 0) AS dividend_final,
       coalesce(c.growth_final, 0) AS growth_final
FROM run_dates r LEFT JOIN periods p USING (as_of) LEFT JOIN counts c USING (as_of)"""
)

# Picks per industry, and their share of the strategy's picks of the day.
SECTOR_EXPOSURE_SQL = f"""
SELECT as_of, strategy, industry, count(*) AS picks,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY as_of, strategy) AS share_pct
FROM ({SCREEN_RESULTS_SQL}) GROUP BY as_of, strategy, industry"""

# Years counted back one by one from the last one that can have paid.
DIVIDEND_CONSISTENCY_SQL = _CLEAN.replace("WITH", "WITH RECURSIVE", 1) + """paid AS (
  SELECT code, year(effective_date) AS y, min(effective_date) AS since FROM dividends GROUP BY ALL
),
run AS (
  SELECT code, y AS last, y AS first FROM paid
  UNION ALL
  SELECT r.code, r.last, p.y FROM run r JOIN paid p ON p.code = r.code AND p.y = r.first - 1
),
length AS (SELECT code, last, count(*) AS n FROM run GROUP BY ALL),
days AS (SELECT trade_date AS as_of FROM trading_days WHERE trade_date BETWEEN DATE '2021-01-04' AND DATE '2024-12-31'),
stocks AS (SELECT DISTINCT code FROM master)
SELECT d.as_of, s.code,
       CAST(coalesce(CASE WHEN p.since <= d.as_of THEN a.n ELSE b.n END, 0) AS INTEGER) AS dividend_years
FROM stocks s CROSS JOIN days d
LEFT JOIN paid p ON p.code = s.code AND p.y = year(d.as_of)
LEFT JOIN length a ON a.code = s.code AND a.last = year(d.as_of)
LEFT JOIN length b ON b.code = s.code AND b.last = year(d.as_of) - 1"""
