"""Reference SQL (DuckDB dialect) of the saved-state queries, over a view
``run_documents``; tests compare the Spark jobs with it.  A bare NaN in a
document is rewritten to null before the JSON is validated."""

from factorscreen.config import STRATEGY_LABELS
from factorscreen.plans.screening_sql import _CLEAN, _FACTORS, _flags

# Distinct saved rows with NaN numbers as null and whether the document is
# valid JSON; as the first common table expressions.  NaN can follow a
# separator that an earlier match consumed, so the rewrite runs twice.
_DOCS = r"""
WITH
docs AS (SELECT DISTINCT portfolio_id, saved_at, doc FROM run_documents),
nan_free AS (
  SELECT portfolio_id, saved_at,
         regexp_replace(regexp_replace(doc, '([:\[,]\s*)NaN(\s*[,\]}])', '\1null\2', 'g'),
                        '([:\[,]\s*)NaN(\s*[,\]}])', '\1null\2', 'g') AS j
  FROM docs
),
checked AS (
  SELECT portfolio_id, saved_at, coalesce(json_valid(j), false) AS valid, j FROM nan_free
),
parsed AS (
  SELECT portfolio_id, saved_at, readable, CASE WHEN readable THEN j END AS j FROM (
    SELECT portfolio_id, saved_at, valid AND json_type(CASE WHEN valid THEN j END) = 'OBJECT' AS readable, j
    FROM checked
  )
),
"""

_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?'"


def _date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_ISO}) THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END"


def _num(x: str) -> str:
    return f"CASE WHEN json_type({x}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST({x} AS DOUBLE) END"


# One row per trade_history element of every readable document.
_TRADES = f"""
trades AS (
  SELECT portfolio_id, saved_at, CAST(u.i AS INTEGER) AS position,
         t->>'strategy' AS strategy, t->>'name' AS name,
         {_date("t->>'entry_date'")} AS entry_date, {_num("t->'entry_price'")} AS entry_price,
         {_date("t->>'exit_date'")} AS exit_date, {_num("t->'exit_price'")} AS exit_price,
         {_num("t->'pnl'")} AS pnl
  FROM (
    SELECT portfolio_id, saved_at, unnest(CAST(j->'trade_history' AS JSON[])) AS t,
           generate_subscripts(CAST(j->'trade_history' AS JSON[]), 1) AS i
    FROM parsed WHERE readable AND json_type(j->'trade_history') = 'ARRAY'
  ) u
),
"""

STATE_TRADES_RESTORE_SQL = _DOCS + _TRADES + "x AS (SELECT 1)\nSELECT * FROM trades"

# One row per doc.portfolio.<strategy>.<name> entry of every readable
# document.
STATE_RESTORE_SQL = (
    _DOCS
    + f"""x AS (SELECT 1)
SELECT p.portfolio_id, p.saved_at, s.key AS strategy, n.key AS name,
       {_date("n.value->>'entry_date'")} AS entry_date, {_num("n.value->'entry_price'")} AS entry_price
FROM parsed p, json_each(p.j->'portfolio') s, json_each(s.value) n
WHERE p.readable AND json_type(p.j->'portfolio') = 'OBJECT' AND json_type(s.value) = 'OBJECT'"""
)

# Trades of each portfolio's newest readable document that have an exit
# date and a return.
_COMPLETED = (
    _DOCS
    + _TRADES
    + """latest AS (SELECT portfolio_id, max(saved_at) AS saved_at FROM parsed WHERE readable GROUP BY portfolio_id),
completed AS (
  SELECT t.portfolio_id, t.position, coalesce(t.strategy, 'unknown') AS strategy, t.name, t.entry_date, t.entry_price,
         t.exit_date, t.exit_price, t.pnl
  FROM trades t JOIN latest l USING (portfolio_id, saved_at)
  WHERE t.exit_date IS NOT NULL AND t.pnl IS NOT NULL
),
curves AS (
  SELECT portfolio_id, strategy AS curve, * EXCLUDE (portfolio_id) FROM completed
  UNION ALL
  SELECT portfolio_id, 'ALL' AS curve, * EXCLUDE (portfolio_id) FROM completed
)
"""
)

COMPLETED_TRADES_SQL = _COMPLETED + "SELECT portfolio_id, position, strategy, name, exit_date, pnl FROM completed"

# Per portfolio, each strategy and 'ALL': trades, win rate, summed return.
STRATEGY_STATS_SQL = (
    _COMPLETED
    + """SELECT portfolio_id, curve AS strategy, count(*) AS trades,
       count(*) FILTER (WHERE pnl > 0) * 100.0 / count(*) AS win_rate, sum(pnl * 100) AS total_return_pct
FROM curves GROUP BY portfolio_id, curve"""
)

# Running summed return per portfolio and curve, from a point 0 on the
# entry date of the first trade (its exit date when that is missing).
EQUITY_CURVE_SQL = (
    _COMPLETED
    + """, pts AS (
  SELECT portfolio_id, curve, entry_date, exit_date,
         row_number() OVER w AS seq,
         sum(pnl * 100) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM curves
  WINDOW w AS (PARTITION BY portfolio_id, curve ORDER BY exit_date, strategy, name, position)
)
SELECT portfolio_id, curve AS strategy, 0 AS seq, coalesce(entry_date, exit_date) AS date, 0.0 AS cumulative_return_pct
FROM pts WHERE seq = 1
UNION ALL
SELECT portfolio_id, curve AS strategy, CAST(seq AS INTEGER) AS seq, exit_date AS date, v AS cumulative_return_pct FROM pts"""
)

_LABEL = (
    "CASE strategy "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STRATEGY_LABELS.items())
    + " ELSE strategy END"
)

# Closed trades per portfolio, newest first, with display label and outcome.
TRADE_LEDGER_SQL = (
    _COMPLETED
    + f"""SELECT portfolio_id,
       CAST(row_number() OVER (PARTITION BY portfolio_id
                               ORDER BY exit_date DESC, strategy DESC, name DESC, position DESC) AS INTEGER) AS rank,
       {_LABEL} AS label, name, entry_date, entry_price, exit_date, exit_price, pnl * 100 AS return_pct,
       CASE WHEN pnl > 0 THEN 'win' WHEN pnl < 0 THEN 'loss' ELSE 'flat' END AS outcome
FROM completed"""
)

# Saved positions, plus one position per saved result item for strategies
# whose saved portfolio is absent or empty.
_POSITION_CTES = (
    f"""held AS (
  SELECT p.portfolio_id, p.saved_at, s.key AS strategy, n.key AS name,
         {_date("n.value->>'entry_date'")} AS entry_date, {_num("n.value->'entry_price'")} AS entry_price,
         false AS backfilled
  FROM parsed p, json_each(p.j->'portfolio') s, json_each(s.value) n
  WHERE p.readable AND json_type(p.j->'portfolio') = 'OBJECT' AND json_type(s.value) = 'OBJECT'
),
kept AS (
  SELECT p.portfolio_id, p.saved_at, s.key AS strategy
  FROM parsed p, json_each(p.j->'portfolio') s
  WHERE p.readable AND json_type(p.j->'portfolio') = 'OBJECT'
    AND json_type(s.value) = 'OBJECT' AND len(json_keys(s.value)) > 0
),
rebuilt AS (
  SELECT p.portfolio_id, p.saved_at, r.key AS strategy, i.value->>'股票简称' AS name,
         CAST(NULL AS DATE) AS entry_date,
         CASE WHEN i.value->>'最新价' IS NULL THEN 0.0 ELSE TRY_CAST(i.value->>'最新价' AS DOUBLE) END AS entry_price,
         true AS backfilled
  FROM parsed p, json_each(p.j->'results') r, json_each(r.value) i
  WHERE p.readable AND json_type(p.j->'results') = 'OBJECT' AND json_type(r.value) = 'ARRAY'
    AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.portfolio_id = p.portfolio_id AND k.saved_at = p.saved_at
                    AND k.strategy = r.key)
),
positions AS (SELECT * FROM held UNION ALL SELECT * FROM rebuilt)
"""
)
_POSITIONS = _DOCS + _POSITION_CTES

POSITIONS_BACKFILL_SQL = _POSITIONS + "SELECT * FROM positions"

# Per saved row: readable flag, positions it yields and trades it holds.
STATE_IMPORT_SQL = (
    _POSITIONS
    + """, npos AS (SELECT portfolio_id, saved_at, count(*) AS n FROM positions GROUP BY ALL)
SELECT p.portfolio_id, p.saved_at, p.readable,
       CASE WHEN p.readable THEN coalesce(n.n, 0) ELSE 0 END AS positions,
       CASE WHEN p.readable AND json_type(p.j->'trade_history') = 'ARRAY' THEN json_array_length(p.j->'trade_history')
            ELSE 0 END AS trades
FROM parsed p LEFT JOIN npos n USING (portfolio_id, saved_at)"""
)

# One run date's rebalance of every portfolio: prior positions of its newest
# readable document (names mapped to codes through names that belong to
# exactly one master code) against the day's picks, which every portfolio
# receives; ``reb`` holds kept, added and removed rows with the day's price.
_REBALANCE = (
    _CLEAN
    + _FACTORS
    + _flags(False)
    + ",\n"
    + _DOCS.replace("WITH\n", "", 1)
    + _TRADES
    + _POSITION_CTES
    + """,
names AS (SELECT name, min(code) AS code FROM master GROUP BY name HAVING count(DISTINCT code) = 1),
latest_doc AS (SELECT portfolio_id, max(saved_at) AS saved_at FROM parsed WHERE readable GROUP BY portfolio_id),
prior AS (
  SELECT p.portfolio_id, p.strategy, nm.code, p.name AS prior_name, p.entry_date, p.entry_price
  FROM positions p JOIN latest_doc l USING (portfolio_id, saved_at) JOIN names nm USING (name)
),
ledger AS (
  SELECT t.portfolio_id, t.strategy, nm.code, t.name, t.entry_date, t.entry_price, t.exit_date, t.exit_price, t.pnl
  FROM trades t JOIN latest_doc l USING (portfolio_id, saved_at) LEFT JOIN names nm USING (name)
),
ports AS (SELECT DISTINCT portfolio_id FROM run_documents),
day_picks AS (
  SELECT code, name, 'dividend' AS strategy FROM picks WHERE as_of = DATE '2024-12-31' AND is_dividend_pick
  UNION ALL
  SELECT code, name, 'growth' AS strategy FROM picks WHERE as_of = DATE '2024-12-31' AND is_growth_pick
),
port_picks AS (SELECT ports.portfolio_id, d.strategy, d.code, d.name AS pick_name FROM ports CROSS JOIN day_picks d),
day_price AS (SELECT code, price FROM quote_daily WHERE as_of = DATE '2024-12-31'),
both_sides AS (
  SELECT coalesce(o.portfolio_id, n.portfolio_id) AS portfolio_id, coalesce(o.strategy, n.strategy) AS strategy,
         coalesce(o.code, n.code) AS code, o.code IS NOT NULL AS held, n.code IS NOT NULL AS picked,
         n.pick_name, o.prior_name, o.entry_date, o.entry_price
  FROM prior o FULL JOIN port_picks n
    ON o.portfolio_id = n.portfolio_id AND o.strategy = n.strategy AND o.code = n.code
),
reb AS (
  SELECT b.portfolio_id, b.strategy, b.code,
         CASE WHEN b.held AND b.picked THEN 'kept' WHEN b.picked THEN 'added' ELSE 'removed' END AS action,
         coalesce(b.pick_name, b.prior_name) AS name, b.prior_name,
         CASE WHEN b.held THEN b.entry_date ELSE DATE '2024-12-31' END AS entry_date,
         CASE WHEN b.held THEN b.entry_price ELSE q.price END AS entry_price,
         q.price
  FROM both_sides b LEFT JOIN day_price q ON q.code = b.code
)
"""
)

# Return of a closed trade: missing without an exit price, 0 unless the
# entry price is positive.
_PNL = "CASE WHEN entry_price > 0 THEN price / entry_price - 1 ELSE 0.0 END"

PORTFOLIO_UPDATE_SQL = (
    _REBALANCE
    + "SELECT portfolio_id, strategy, code, name, entry_date, entry_price FROM reb WHERE action <> 'removed'"
)

REBALANCE_DIFF_SQL = (
    _REBALANCE
    + f"""SELECT portfolio_id, strategy, action, code, CASE WHEN action = 'removed' THEN prior_name ELSE name END AS name,
       entry_price, CASE WHEN action = 'removed' THEN price END AS exit_price,
       CASE WHEN action = 'removed' THEN {_PNL} END AS pnl
FROM reb WHERE action <> 'kept'"""
)

MARK_TO_MARKET_SQL = (
    _REBALANCE
    + """SELECT portfolio_id, strategy, code, entry_price, price,
       CASE WHEN entry_price > 0 THEN (price / entry_price - 1) * 100 ELSE 0.0 END AS return_pct
FROM reb WHERE action <> 'removed'"""
)

CLOSED_TRADES_SQL = (
    _REBALANCE
    + f"""SELECT portfolio_id, strategy, code, name, entry_date, entry_price, exit_date, exit_price, pnl FROM ledger
UNION ALL
SELECT portfolio_id, strategy, code, prior_name AS name, entry_date, entry_price, DATE '2024-12-31' AS exit_date,
       price AS exit_price, {_PNL} AS pnl
FROM reb WHERE action = 'removed'"""
)


def _two(x: str) -> str:
    """Two decimals, half away from zero on the number's shortest decimal
    text."""
    return f"printf('%.2f', round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 10)), 2))"


# One line per readable document, strategy and action of its rebalance
# diff: items in list order joined by ', ', numbers missing as 0.
_ITEM_NUM = "coalesce(" + _num("item->'{f}'") + ", 0.0)"
REBALANCE_DIGEST_SQL = (
    _DOCS
    + f"""lists AS (
  SELECT p.portfolio_id, p.saved_at, d.key AS strategy, a.action, d.value->a.action AS items
  FROM parsed p, json_each(p.j->'diff') d, (VALUES ('added'), ('removed')) a(action)
  WHERE p.readable AND json_type(p.j->'diff') = 'OBJECT' AND json_type(d.value) = 'OBJECT'
    AND json_type(d.value->a.action) = 'ARRAY' AND json_array_length(d.value->a.action) > 0
),
items AS (
  SELECT portfolio_id, saved_at, strategy, action,
         unnest(CAST(items AS JSON[])) AS item, generate_subscripts(CAST(items AS JSON[]), 1) AS i
  FROM lists
),
rendered AS (
  SELECT portfolio_id, saved_at, strategy, action, i,
    CASE WHEN json_type(item) = 'VARCHAR' THEN item->>'$'
         WHEN json_type(item) <> 'OBJECT' THEN CAST(item AS VARCHAR)
         WHEN action = 'added' THEN coalesce(item->>'name', 'null') || ' (入选价: ' || {_two(_ITEM_NUM.format(f="entry_price"))} || ')'
         ELSE coalesce(item->>'name', 'null') || ' (入选价: ' || {_two(_ITEM_NUM.format(f="entry_price"))}
              || ', 剔除价: ' || {_two(_ITEM_NUM.format(f="exit_price"))}
              || ', 盈亏: ' || {_two(_ITEM_NUM.format(f="pnl") + " * 100")} || '%)' END AS text
  FROM items
)
SELECT portfolio_id, saved_at, strategy, action, string_agg(text, ', ' ORDER BY i) AS line
FROM rendered GROUP BY portfolio_id, saved_at, strategy, action"""
)


def _text(x: str) -> str:
    return f"coalesce({_two(x)}, '')"


# Display rows of the day's screen results with the return since entry of
# portfolio 900000000.
REPORT_TABLES_SQL = (
    _REBALANCE
    + f""", sr AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY strategy ORDER BY pb ASC NULLS LAST, ttm_yield DESC NULLS LAST, code)
                 AS INTEGER) AS rank
  FROM (
    SELECT *, 'dividend' AS strategy FROM picks WHERE as_of = DATE '2024-12-31' AND is_dividend_pick
    UNION ALL
    SELECT *, 'growth' AS strategy FROM picks WHERE as_of = DATE '2024-12-31' AND is_growth_pick
  )
),
mtm AS (
  SELECT strategy, code,
         CASE WHEN entry_price > 0 THEN (price / entry_price - 1) * 100 ELSE 0.0 END AS r
  FROM reb WHERE action <> 'removed' AND portfolio_id = 900000000
)
SELECT sr.strategy, sr.rank, sr.code, sr.name, {_text("sr.pb")} AS pb, {_text("sr.ttm_yield")} AS ttm_yield,
       {_text("sr.valuation")} AS valuation, {_text("sr.market_cap_100m")} AS market_cap_100m,
       CASE WHEN m.r IS NULL THEN '' WHEN m.r > 0 THEN '+' || {_two("m.r")} || '%' ELSE {_two("m.r")} || '%' END
         AS return_pct_text,
       CASE WHEN m.r > 0 THEN 'gain' ELSE 'loss' END AS return_class
FROM sr LEFT JOIN mtm m ON m.strategy = sr.strategy AND m.code = sr.code"""
)
