import datetime as dt
import json

import pytest
from factorscreen.sources import run_documents as rd

# Made-up saved run documents for the test: one complete, one with a bare
# NaN and an unknown entry date, one cut off mid-way.
FULL = json.dumps(
    {
        "portfolio": {"dividend": {"甲": {"entry_date": "2024-01-01", "entry_price": 10.0}}, "growth": {}},
        "trade_history": [
            {"strategy": "growth", "name": "乙", "entry_date": "2024-01-01", "entry_price": 5.0,
             "exit_date": "2024-02-01", "exit_price": 6.0, "pnl": 0.2},
            {"name": "丙", "entry_date": "未知", "entry_price": 5.0, "exit_date": "2024-02-02", "pnl": -0.1},
        ],
        "results": {"growth": [{"股票简称": "丁", "最新价": 7.5}, {"股票简称": "戊"}],
                    "dividend": [{"股票简称": "甲"}]},
        "diff": {
            "dividend": {"added": [{"name": "甲", "entry_price": 10.0}, "己"], "removed": []},
            "growth": {"added": [],
                       "removed": [{"name": "乙", "entry_price": 5.0, "exit_price": 6.0, "pnl": 0.2}]},
        },
    },
    ensure_ascii=False,
)
WITH_NAN = '{"portfolio": {"dividend": {"庚": {"entry_date": "未知", "entry_price": NaN}}}}'
CUT = '{"portfolio": {"dividend": {"辛": {"entry_'


@pytest.fixture
def docs(spark):
    t = dt.datetime(2024, 3, 1, 14, 0)
    raw = spark.createDataFrame(
        [(1, t, FULL), (1, t, FULL), (2, t, WITH_NAN), (3, t, CUT)],
        "portfolio_id bigint, saved_at timestamp, doc string",
    )
    return rd.parse_documents(raw)


def test_readability(docs):
    assert sorted((r.portfolio_id, r.readable) for r in docs.collect()) == [(1, True), (2, True), (3, False)]


def test_state_restore(docs):
    got = sorted((r.portfolio_id, r.strategy, r.name, r.entry_date, r.entry_price) for r in rd.state_restore(docs).collect())
    assert got == [(1, "dividend", "甲", dt.date(2024, 1, 1), 10.0), (2, "dividend", "庚", None, None)]


def test_trades_restore(docs):
    got = [(r.position, r.strategy, r.name, r.entry_date, r.exit_price, r.pnl)
           for r in rd.state_trades_restore(docs).orderBy("position").collect()]
    assert got == [(1, "growth", "乙", dt.date(2024, 1, 1), 6.0, 0.2), (2, None, "丙", None, None, -0.1)]


def test_backfill_only_for_empty_strategies(docs):
    got = sorted((r.strategy, r.name, r.entry_price, r.backfilled)
                 for r in rd.positions_backfill(docs).where("portfolio_id = 1").collect())
    assert got == [("dividend", "甲", 10.0, False), ("growth", "丁", 7.5, True), ("growth", "戊", 0.0, True)]


def test_import_summary(docs):
    got = sorted((r.portfolio_id, r.readable, r.positions, r.trades) for r in rd.state_import_summary(docs).collect())
    assert got == [(1, True, 3, 2), (2, True, 1, 0), (3, False, 0, 0)]


# Documents made up for the test: broken or unusual in one place each.
@pytest.mark.parametrize(
    "text, readable",
    [
        ("{} trailing", False),
        ("{}, {}", False),
        ("{}] [", False),
        ('{"portfolio": Infinity}', False),
        ("{'portfolio': {}}", False),
        ("", False),
        (None, False),
        ('{"mode": "a, NaN, b", "n": [NaN, NaN]}', True),
        ('{"trade_history": [{"entry_price": "unknown", "pnl": 0.5}]}', True),
        ('{"portfolio": []}', True),
    ],
)
def test_only_valid_json_is_readable(spark, text, readable):
    raw = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), text)], "portfolio_id bigint, saved_at timestamp, doc string")
    docs = rd.parse_documents(raw)
    assert [r.readable for r in docs.collect()] == [readable]
    if text and "trade_history" in text:
        assert [(r.entry_price, r.pnl) for r in rd.state_trades_restore(docs).collect()] == [(None, 0.5)]


def test_null_and_nan_prices_are_missing_alike(spark):
    text = '{"results": {"growth": [{"股票简称": "a", "最新价": NaN}, {"股票简称": "b", "最新价": null}, {"股票简称": "c"}]}}'
    raw = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), text)], "portfolio_id bigint, saved_at timestamp, doc string")
    found = {r.name: r.entry_price for r in rd.positions_backfill(rd.parse_documents(raw)).collect()}
    assert found == {"a": None, "b": None, "c": 0.0}
