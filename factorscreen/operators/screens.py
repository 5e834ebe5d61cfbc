"""Screens over the factor table: candidates, picks, ranked results and
per-date counts.  Both screens are flags of one projection, so a factor
table is read once for both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.config import ScreenConfig
from factorscreen.operators.rules import dividend_candidate, dividend_pick, growth_pick

RESULT_COLUMNS = (
    "as_of",
    "strategy",
    "rank",
    "code",
    "name",
    "period_end",
    "revenue",
    "net_profit",
    "pe",
    "pb",
    "valuation",
    "ttm_yield",
    "market_cap_100m",
    "cagr_end",
    "cagr_start",
    "dual_streak",
    "revenue_streak",
    "profit_streak",
    "avg_roe",
    "avg_net_margin",
    "cash_flow_growth",
    "industry",
    "revenue_cagr",
    "profit_cagr",
    "debt_ratio",
)


def valuation_filter(factors: DataFrame, valuation_max: float = 10.0) -> DataFrame:
    """Rows whose valuation formula is present and below the maximum."""
    return factors.where(F.col("valuation").isNotNull() & (F.col("valuation") < valuation_max))


def dividend_candidates(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    return factors.where(dividend_candidate(cfg))


def dividend_screen(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    return factors.where(dividend_pick(cfg))


def growth_screen(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    return factors.where(growth_pick(cfg))


def with_screen_flags(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    return factors.withColumns(
        {
            "is_dividend_candidate": dividend_candidate(cfg),
            "is_dividend_pick": dividend_pick(cfg),
            "is_growth_pick": growth_pick(cfg),
        }
    )


def candidate_union(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    """Stocks that are dividend candidates (before the yield test) or growth
    picks; a stock in both appears once with both flags."""
    return with_screen_flags(factors, cfg).where(
        F.col("is_dividend_candidate") | F.col("is_growth_pick")
    )


def screen_picks(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    """Factor rows of both screens with a ``strategy`` column."""
    flagged = with_screen_flags(factors, cfg)
    strategies = F.filter(
        F.array(
            F.when(F.col("is_dividend_pick"), F.lit("dividend")),
            F.when(F.col("is_growth_pick"), F.lit("growth")),
        ),
        lambda s: s.isNotNull(),
    )
    return (
        flagged.where(F.col("is_dividend_pick") | F.col("is_growth_pick"))
        .withColumn("strategy", F.explode(strategies))
        .drop("is_dividend_candidate", "is_dividend_pick", "is_growth_pick")
    )


def rank_results(picks: DataFrame) -> DataFrame:
    """Rank 1, 2, ... within ``(as_of, strategy)`` by PB ascending, then
    yield descending (missing last in both), then code."""
    order = Window.partitionBy("as_of", "strategy").orderBy(
        F.asc_nulls_last("pb"), F.desc_nulls_last("ttm_yield"), F.asc("code")
    )
    return picks.withColumn("rank", F.row_number().over(order)).select(*RESULT_COLUMNS)


def screen_results(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    return rank_results(screen_picks(factors, cfg))


def sector_exposure(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    """Picks per run date, strategy and industry, and their share of the
    strategy's picks that day in percent."""
    counts = screen_picks(factors, cfg).groupBy("as_of", "strategy", "industry").agg(F.count(F.lit(1)).alias("picks"))
    total = F.sum("picks").over(Window.partitionBy("as_of", "strategy"))
    return counts.withColumn("share_pct", F.col("picks") / total * 100)


def stage_counts(factors: DataFrame, cfg: ScreenConfig) -> DataFrame:
    """Per run date: universe size (unquoted stocks included) and the size of
    each final screen."""
    return factors.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("quote_stage"),
        F.count_if(dividend_pick(cfg)).alias("dividend_final"),
        F.count_if(growth_pick(cfg)).alias("growth_final"),
    )


def universe_restrict(df: DataFrame, watchlist: DataFrame | None) -> DataFrame:
    """Rows whose code is in the watchlist.  No list keeps every row, an
    empty list keeps none, repeats in the list do not repeat rows."""
    if watchlist is None:
        return df
    return df.join(watchlist.select("code").distinct(), "code", "left_semi")
