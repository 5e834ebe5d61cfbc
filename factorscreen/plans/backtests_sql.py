"""Reference SQL (DuckDB dialect) of the backtest queries and sell alerts, over
views named after the raw tables; tests compare the Spark jobs with it."""

from factorscreen.plans.holdings_sql import HOLDING_TOKENS_SQL
from factorscreen.plans.screening_sql import _CHECKS, _CLEAN, _FACTORS, _SPELLS, _TECH

# Every threshold alone at 0.5 to 1.5 times its default, with the
# continuous-growth switch on.
THRESHOLD_SENSITIVITY_SQL = (
    _CLEAN
    + _FACTORS
    + f"""rd AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS idx FROM run_dates),
varied AS (
  SELECT strategy, parameter, standard * factor AS value
  FROM (VALUES ('dividend', 'valuation_formula_max', 10.0::DOUBLE), ('dividend', 'dividend_yield_min', 3.0),
               ('dividend', 'market_cap_min_yi', 100.0), ('dividend', 'avg_net_profit_margin_min', 10.0),
               ('dividend', 'profit_cagr_min', 5.0), ('dividend', 'debt_ratio_max', 50.0),
               ('growth', 'market_cap_min_yi', 100.0), ('growth', 'avg_net_profit_margin_min', 10.0),
               ('growth', 'growth_profit_cagr_min', 20.0), ('growth', 'growth_revenue_cagr_min', 20.0),
               ('growth', 'growth_roe_min', 10.0), ('growth', 'debt_ratio_max', 50.0)) AS t(strategy, parameter, standard),
       (VALUES (0.5::DOUBLE), (0.75), (1.0), (1.25), (1.5)) AS f(factor)
),
settings AS (
  SELECT strategy, parameter, value,
         CASE parameter WHEN 'valuation_formula_max' THEN value ELSE 10 END AS valuation_max,
         CASE parameter WHEN 'dividend_yield_min' THEN value ELSE 3 END AS yield_min,
         CASE parameter WHEN 'market_cap_min_yi' THEN value ELSE 100 END AS cap_min,
         CASE parameter WHEN 'avg_net_profit_margin_min' THEN value ELSE 10 END AS margin_min,
         CASE parameter WHEN 'profit_cagr_min' THEN value ELSE 5 END AS cagr_min,
         CASE parameter WHEN 'debt_ratio_max' THEN value ELSE 50 END AS debt_max,
         CASE parameter WHEN 'growth_profit_cagr_min' THEN value ELSE 20 END AS growth_profit_min,
         CASE parameter WHEN 'growth_revenue_cagr_min' THEN value ELSE 20 END AS growth_revenue_min,
         CASE parameter WHEN 'growth_roe_min' THEN value ELSE 10 END AS roe_min
  FROM varied
),
picked AS (
  SELECT s.strategy, s.parameter, s.value, f.as_of, f.code
  FROM (SELECT * FROM factors WHERE dual_streak) f JOIN settings s
    ON f.market_cap_100m > s.cap_min AND f.debt_ratio < s.debt_max AND f.avg_net_margin > s.margin_min
   AND CASE s.strategy
       WHEN 'dividend' THEN f.valuation < s.valuation_max AND f.cash_flow_growth > 0 AND f.profit_cagr > s.cagr_min
                            AND f.ttm_yield > s.yield_min
       ELSE f.industry IN {_TECH} AND f.avg_roe > s.roe_min AND f.profit_cagr > s.growth_profit_min
            AND f.revenue_cagr > s.growth_revenue_min AND f.pe < f.profit_cagr AND f.pe < f.revenue_cagr END
),
isl AS (
  SELECT p.* EXCLUDE (as_of), rd.idx,
         rd.idx - row_number() OVER (PARTITION BY strategy, parameter, value, code ORDER BY rd.idx) AS grp
  FROM picked p JOIN rd USING (as_of)
),
spells AS (
  SELECT strategy, parameter, value, code, min(idx) AS first_idx, max(idx) AS last_idx, count(*) AS picks
  FROM isl GROUP BY strategy, parameter, value, code, grp
),
priced AS (
  SELECT s.*, CASE WHEN nx.as_of IS NULL THEN NULL WHEN qe.price > 0 THEN qx.price / qe.price - 1 ELSE 0 END AS pnl
  FROM spells s JOIN rd en ON en.idx = s.first_idx LEFT JOIN rd nx ON nx.idx = s.last_idx + 1
  LEFT JOIN quote_daily qe ON qe.as_of = en.as_of AND qe.code = s.code
  LEFT JOIN quote_daily qx ON qx.as_of = nx.as_of AND qx.code = s.code
)
SELECT v.strategy, v.parameter, v.value, CAST(coalesce(sum(p.picks), 0) AS BIGINT) AS picks, count(p.pnl) AS trades,
       CASE WHEN count(p.pnl) > 0 THEN count(*) FILTER (WHERE p.pnl > 0) * 100.0 / count(p.pnl) END AS win_rate,
       sum(p.pnl * 100) AS total_return_pct
FROM varied v LEFT JOIN priced p USING (strategy, parameter, value) GROUP BY ALL"""
)

# Entries of the holding spells after 20, 60 and 250 run dates.
PICK_FORWARD_RETURNS_SQL = (
    _SPELLS
    + """,
px AS (SELECT q.code, rd.idx, q.price FROM quote_daily q JOIN rd USING (as_of) WHERE q.price > 0),
entry AS (
  SELECT ph.strategy, ph.code, rd.idx, h.horizon
  FROM ph JOIN rd ON rd.as_of = ph.entry_date CROSS JOIN (VALUES (20), (60), (250)) AS h(horizon)
),
moves AS (
  SELECT p.idx, p.horizon, a.code, (b.price / a.price - 1) * 100 AS r
  FROM (SELECT DISTINCT idx, horizon FROM entry) p JOIN px a ON a.idx = p.idx
  JOIN px b ON b.code = a.code AND b.idx = p.idx + p.horizon
),
market AS (SELECT idx, horizon, median(r) AS m FROM moves GROUP BY ALL)
SELECT strategy, horizon, count(*) AS entries, median(r) AS median_return_pct, median(r - m) AS median_excess_pct,
       count(*) FILTER (WHERE r > m) * 100.0 / count(*) AS beat_share_pct
FROM entry JOIN moves USING (idx, horizon, code) JOIN market USING (idx, horizon) GROUP BY strategy, horizon"""
)

# Price and total return of each holding spell; open ones end at the last run date.
POSITION_TOTAL_RETURNS_SQL = (
    _SPELLS
    + """,
ended AS (
  SELECT ph.strategy, ph.code, ph.entry_date, coalesce(ph.exit_date, l.last) AS end_date, ph.entry_price,
         CASE WHEN ph.exit_date IS NULL THEN q.price ELSE ph.exit_price END AS end_price
  FROM ph CROSS JOIN (SELECT max(as_of) AS last FROM run_dates) l
  LEFT JOIN quote_daily q ON q.code = ph.code AND q.as_of = l.last
),
paid AS (
  SELECT e.strategy, e.code, e.entry_date, sum(d.cash_per_10 / 10) AS cash
  FROM ended e JOIN dividends d ON d.code = e.code AND d.effective_date > e.entry_date AND d.effective_date <= e.end_date
  GROUP BY ALL
)
SELECT e.*, coalesce(p.cash, 0) AS dividends_per_share,
       CASE WHEN entry_price > 0 THEN (end_price / entry_price - 1) * 100 ELSE 0 END AS price_return_pct,
       CASE WHEN entry_price > 0 THEN ((end_price + coalesce(p.cash, 0)) / entry_price - 1) * 100 ELSE 0 END AS total_return_pct
FROM ended e LEFT JOIN paid p USING (strategy, code, entry_date)"""
)

# Stocks that passed every holding rule on the run date before and fail one
# now, for each account that held them by then.
SELL_ALERTS_SQL = (
    _CHECKS
    + ",\ndated_tokens AS ("
    + HOLDING_TOKENS_SQL.replace("account_id, seq,", "account_id, seq, submitted_at,")
    + """),
matched AS (
  SELECT t.account_id, t.submitted_at, t.seq, t.position, t.token, count(DISTINCT m.code) AS n, min(m.code) AS code
  FROM (SELECT *, regexp_replace(token, '[^0-9]', '', 'g') AS digits FROM dated_tokens) t
  LEFT JOIN master m ON CASE WHEN length(t.digits) = 6 THEN m.code = t.digits ELSE m.name = t.token END
  GROUP BY ALL
),
holds AS (SELECT account_id, code, min(CAST(submitted_at AS DATE)) AS since FROM matched WHERE n = 1 GROUP BY ALL),
rd AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS idx FROM run_dates),
verdicts AS (
  SELECT code, rd.idx, c.as_of, bool_and(ok) AS passed, list(field ORDER BY rule_no) FILTER (WHERE NOT ok) AS failures,
         bool_and(v IS NULL) FILTER (WHERE NOT ok) AS missing_only
  FROM checks c JOIN rd USING (as_of) GROUP BY ALL
)
SELECT n.as_of, h.account_id, n.code, n.failures, n.missing_only
FROM verdicts n JOIN verdicts b ON b.code = n.code AND b.idx = n.idx - 1 AND b.passed AND NOT n.passed
JOIN holds h ON h.code = n.code AND h.since <= b.as_of"""
)

# Stocks that a day's responses were asked for and none returned.
QUOTE_REFETCH_LIST_SQL = r"""
WITH responses AS (
  SELECT DISTINCT as_of, response_id, secids, CASE WHEN json_valid(body) THEN body END AS body FROM quote_payloads
),
asked AS (
  SELECT DISTINCT as_of, response_id, trim(substr(id, instr(id, '.') + 1)) AS c
  FROM (SELECT as_of, response_id, unnest(string_split(secids, ',')) AS id FROM responses) WHERE instr(id, '.') > 0
),
returned AS (
  SELECT as_of, response_id, trim(x ->> '$.f12') AS c
  FROM (SELECT as_of, response_id, unnest(json_extract(body, '$.data.diff[*]')) AS x FROM responses)
),
a AS (SELECT DISTINCT as_of, response_id, CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code FROM asked),
r AS (SELECT as_of, response_id, CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS code FROM returned)
SELECT as_of, code, count(*) AS requests,
       count(*) FILTER (WHERE response_id NOT IN (SELECT response_id FROM returned)) AS unanswered
FROM a WHERE (as_of, code) NOT IN (SELECT as_of, code FROM r WHERE code IS NOT NULL) GROUP BY as_of, code
"""
