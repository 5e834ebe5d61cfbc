"""Screen and holding rules as Spark columns.

A strategy is an ordered list of rules.  The same list drives both a screen
(the conjunction) and the explanation of a holding (the failed rules), so no
Python UDF is involved.  Every comparison is strict and a missing value fails
its rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorscreen.config import TECH_INDUSTRIES, ScreenConfig


@dataclass(frozen=True)
class Rule:
    rule_no: int
    field: str
    value: Column
    passes: Column
    is_flag: bool = False


def _flag_value(c: str) -> Column:
    return F.when(F.col(c), F.lit(1.0)).when(~F.col(c), F.lit(0.0))


def holding_rules(cfg: ScreenConfig) -> list[Rule]:
    """Rules a held stock must keep passing, in reporting order.

    This is the dividend screen without its cash-flow rule; the continuous
    growth rule is added only when the switch is on.
    """
    rules = [
        Rule(1, "valuation", F.col("valuation"), F.col("valuation") < cfg.valuation_formula_max),
        Rule(2, "ttm_yield", F.col("ttm_yield"), F.col("ttm_yield") > cfg.dividend_yield_min),
        Rule(3, "market_cap_100m", F.col("market_cap_100m"), F.col("market_cap_100m") > cfg.market_cap_min_yi),
        Rule(4, "avg_net_margin", F.col("avg_net_margin"), F.col("avg_net_margin") > cfg.avg_net_profit_margin_min),
        Rule(5, "profit_cagr", F.col("profit_cagr"), F.col("profit_cagr") > cfg.profit_cagr_min),
        Rule(6, "revenue_streak", _flag_value("revenue_streak"), F.col("revenue_streak"), True),
        Rule(7, "profit_streak", _flag_value("profit_streak"), F.col("profit_streak"), True),
        Rule(8, "debt_ratio", F.col("debt_ratio"), F.col("debt_ratio") < cfg.debt_ratio_max),
    ]
    if cfg.require_continuous_growth:
        rules.append(Rule(9, "dual_streak", _flag_value("dual_streak"), F.col("dual_streak"), True))
    return rules


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & F.coalesce(c, F.lit(False))
    return out


def dividend_conditions(cfg: ScreenConfig) -> list[tuple[str | None, Column]]:
    """Every dividend rule except the yield test, each with the name of the
    threshold that it compares with, if any."""
    conds = [
        ("valuation_formula_max", F.col("valuation") < cfg.valuation_formula_max),
        (None, F.col("cash_flow_growth") > 0),
        ("market_cap_min_yi", F.col("market_cap_100m") > cfg.market_cap_min_yi),
        ("debt_ratio_max", F.col("debt_ratio") < cfg.debt_ratio_max),
        ("avg_net_profit_margin_min", F.col("avg_net_margin") > cfg.avg_net_profit_margin_min),
        ("profit_cagr_min", F.col("profit_cagr") > cfg.profit_cagr_min),
        (None, F.col("revenue_streak")),
        (None, F.col("profit_streak")),
    ]
    if cfg.require_continuous_growth:
        conds.append((None, F.col("dual_streak")))
    return conds


def dividend_pick_conditions(cfg: ScreenConfig) -> list[tuple[str | None, Column]]:
    return [*dividend_conditions(cfg), ("dividend_yield_min", F.col("ttm_yield") > cfg.dividend_yield_min)]


def growth_conditions(cfg: ScreenConfig) -> list[tuple[str | None, Column]]:
    """Technology stocks with fast, steady growth.  PE must sit below both
    CAGRs, each compared on its own; the yield is not tested."""
    conds = [
        ("market_cap_min_yi", F.col("market_cap_100m") > cfg.market_cap_min_yi),
        (None, F.col("industry").isin(*TECH_INDUSTRIES)),
        ("debt_ratio_max", F.col("debt_ratio") < cfg.debt_ratio_max),
        ("growth_roe_min", F.col("avg_roe") > cfg.growth_roe_min),
        ("avg_net_profit_margin_min", F.col("avg_net_margin") > cfg.avg_net_profit_margin_min),
        ("growth_profit_cagr_min", F.col("profit_cagr") > cfg.growth_profit_cagr_min),
        ("growth_revenue_cagr_min", F.col("revenue_cagr") > cfg.growth_revenue_cagr_min),
        (None, F.col("revenue_streak")),
        (None, F.col("profit_streak")),
        (None, F.col("pe") < F.col("profit_cagr")),
        (None, F.col("pe") < F.col("revenue_cagr")),
    ]
    if cfg.require_continuous_growth:
        conds.append((None, F.col("dual_streak")))
    return conds


def dividend_candidate(cfg: ScreenConfig) -> Column:
    return _all([c for _, c in dividend_conditions(cfg)])


def dividend_pick(cfg: ScreenConfig) -> Column:
    return _all([c for _, c in dividend_pick_conditions(cfg)])


def growth_pick(cfg: ScreenConfig) -> Column:
    return _all([c for _, c in growth_conditions(cfg)])


def rule_checks(cfg: ScreenConfig) -> Column:
    """``array<struct<rule_no, field, value, missing, ok>>`` of the holding
    rules for the current row; ``value`` is rounded to 4 places."""
    return F.array(
        *[
            F.struct(
                F.lit(r.rule_no).alias("rule_no"),
                F.lit(r.field).alias("field"),
                F.round(r.value.cast("double"), 4).alias("value"),
                r.value.isNull().alias("missing"),
                F.coalesce(r.passes, F.lit(False)).alias("ok"),
            )
            for r in holding_rules(cfg)
        ]
    )


def failed_checks(cfg: ScreenConfig) -> Column:
    return F.filter(rule_checks(cfg), lambda r: ~r["ok"])
