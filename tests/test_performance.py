import pytest

from factorscreen.operators.performance import equity_curve, max_drawdown, strategy_stats, trade_ledger
from tests.builders import D

TRADES = [
    # strategy, name, entry, exit, pnl, position
    ("dividend", "a", D(2024, 1, 1), D(2024, 1, 3), 0.20, 1),
    ("dividend", "b", D(2024, 1, 2), D(2024, 1, 4), -0.25, 2),
    ("growth", "c", D(2024, 1, 2), D(2024, 1, 4), 0.0, 3),
    ("growth", "d", D(2024, 1, 3), D(2024, 1, 5), 0.10, 4),
]


def trades(spark):
    return spark.createDataFrame(
        [(1, s, n, e, x, p, pos, 1.0, 1.0) for s, n, e, x, p, pos in TRADES],
        "portfolio_id bigint, strategy string, name string, entry_date date, exit_date date, pnl double, "
        "position int, entry_price double, exit_price double",
    )


def test_strategy_stats(spark):
    got = {r.strategy: (r.trades, r.win_rate, r.total_return_pct)
           for r in strategy_stats(trades(spark), ("portfolio_id",)).collect()}
    assert got["dividend"] == (2, 50.0, pytest.approx(-5.0))
    assert got["growth"] == (2, 50.0, pytest.approx(10.0))
    assert got["ALL"] == (4, 50.0, pytest.approx(5.0))
    assert strategy_stats(trades(spark).limit(0), ("portfolio_id",)).count() == 0


def test_equity_curve_ends_at_totals(spark):
    curve = equity_curve(trades(spark), ("portfolio_id",)).collect()
    overall = [r.cumulative_return_pct for r in sorted((r for r in curve if r.strategy == "ALL"), key=lambda r: r.seq)]
    assert overall == pytest.approx([0, 20, -5, -5, 5])
    first = [r for r in curve if r.strategy == "ALL" and r.seq == 0][0]
    assert first.date == D(2024, 1, 1)
    totals = {r.strategy: r.total_return_pct for r in strategy_stats(trades(spark), ("portfolio_id",)).collect()}
    for s in totals:
        last = max((r for r in curve if r.strategy == s), key=lambda r: r.seq)
        assert last.cumulative_return_pct == pytest.approx(totals[s])


def test_drawdown(spark):
    curve = equity_curve(trades(spark), ("portfolio_id",))
    got = {r.strategy: (r.max_drawdown_pct, r.peak_date, r.trough_date) for r in max_drawdown(curve, ("portfolio_id",)).collect()}
    assert got["ALL"] == (pytest.approx(25.0), D(2024, 1, 3), D(2024, 1, 4))
    assert got["growth"][0] == pytest.approx(0.0)


def test_ledger_order_and_labels(spark):
    got = [(r.rank, r.label, r.name, r.outcome) for r in trade_ledger(trades(spark)).orderBy("rank").collect()]
    assert got == [(1, "高增成长", "d", "win"), (2, "高增成长", "c", "flat"), (3, "稳健红利", "b", "loss"),
                   (4, "稳健红利", "a", "win")]


def test_drawdown_inside_and_across_days(spark):
    points = [(0, D(2024, 1, 9), 0.0), (1, D(2024, 1, 3), 30.0), (2, D(2024, 1, 3), 10.0), (3, D(2024, 1, 4), 29.0),
              (4, D(2024, 1, 5), 5.0), (5, D(2024, 1, 5), 30.0)]
    curve = spark.createDataFrame([("x", *p) for p in points], "strategy string, seq int, date date, cumulative_return_pct double")
    (got,) = max_drawdown(curve).collect()
    assert (got.max_drawdown_pct, got.peak_date, got.trough_date) == (25.0, D(2024, 1, 3), D(2024, 1, 5))
