"""Backtests of many threshold settings over one factor table.

Each setting is one bit.  A factor row carries the settings under which it is a
pick as a whole number, and only changes of a bit from one run date to the next
are spread out into holding spells.  So the factors are computed once, and what
is shuffled grows with trades rather than with picks times settings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorscreen.config import ScreenConfig
from factorscreen.operators.portfolio import indexed_dates, price_spells
from factorscreen.operators.rules import dividend_pick_conditions, growth_conditions
from factorscreen.operators.sizing import bounded_broadcast

CONDITIONS = {"dividend": dividend_pick_conditions, "growth": growth_conditions}
#: Each threshold varies alone, to its default times these.
FACTORS = (0.5, 0.75, 1.0, 1.25, 1.5)


@dataclass(frozen=True)
class Setting:
    """One strategy with one threshold changed; ``bit`` marks it among the strategy's settings."""

    strategy: str
    parameter: str
    value: float
    bit: int


def threshold_settings(cfg: ScreenConfig, factors: tuple[float, ...] = FACTORS) -> list[Setting]:
    """Every threshold of every strategy, times each factor."""
    out = []
    for strategy, conditions in CONDITIONS.items():
        varied = [(p, getattr(cfg, p) * f) for p, _ in conditions(cfg) if p for f in factors]
        if len(varied) > 63:
            raise ValueError(f"{strategy} has {len(varied)} settings; a whole number holds 63")
        out += [Setting(strategy, p, value, bit) for bit, (p, value) in enumerate(varied)]
    return out


def _bits(settings: list[Setting]) -> Column:
    return F.lit(sum(1 << s.bit for s in settings)).cast("bigint")


def pick_mask(strategy: str, cfg: ScreenConfig, settings: list[Setting]) -> Column:
    """Bits of the settings under which a factor row is a pick of ``strategy``.

    A rule passes for all settings that leave its threshold alone at once; only
    the others are compared one by one.  Rules without a threshold come first, as
    a row that fails one of them is no pick under any setting.
    """
    own = [s for s in settings if s.strategy == strategy]
    conditions, none = CONDITIONS[strategy], F.lit(0).cast("bigint")
    changed = {s: conditions(cfg.with_(**{s.parameter: s.value})) for s in own}
    masks, fixed = [], F.lit(True)
    for place, (parameter, passes) in enumerate(conditions(cfg)):
        if parameter is None:
            fixed = fixed & passes
            continue
        mask = F.when(passes, _bits([s for s in own if s.parameter != parameter])).otherwise(none)
        for s in own:
            if s.parameter == parameter:
                mask = mask.bitwiseOR(F.when(changed[s][place][1], _bits([s])).otherwise(none))
        masks.append(mask)
    return F.when(fixed, reduce(Column.bitwiseAND, masks)).otherwise(none)


def setting_picks(factors: DataFrame, cfg: ScreenConfig, settings: list[Setting]) -> DataFrame:
    """``as_of, strategy, code, mask`` of the factor rows that any setting picks."""
    masks = [F.struct(F.lit(name).alias("strategy"), pick_mask(name, cfg, settings).alias("mask")) for name in CONDITIONS]
    return factors.select("as_of", "code", F.inline(F.array(*masks))).where("mask <> 0")


def setting_spells(picks: DataFrame, days: DataFrame) -> DataFrame:
    """``strategy, bit, code, first_idx, last_idx``: maximal runs of consecutive
    run dates on which a setting picks a stock.  ``days`` is the run-date index."""
    order = Window.partitionBy("strategy", "code").orderBy("idx")

    def beside(step: int) -> Column:
        """Mask of the neighbouring run date, 0 where the stock isn't picked."""
        return F.when(F.lag("idx", step).over(order) == F.col("idx") - step, F.lag("mask", step).over(order)).otherwise(0)

    changes = (
        picks.join(days, "as_of")
        .withColumns({"before": beside(1), "after": beside(-1)})
        .select(
            "strategy", "code", "idx",
            F.col("mask").bitwiseAND(F.bitwise_not("before")).alias("begin"),
            F.col("mask").bitwiseAND(F.bitwise_not("after")).alias("end"),
        )
        .where("begin <> 0 OR end <> 0")
    )
    each = changes.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(62))))
    marked = lambda c: F.when(F.getbit(c, F.col("bit")) == 1, F.col("idx"))
    # A stock's spells under one setting are bounded by the run dates; the k-th begin meets the k-th end.
    spells = (
        each.select("strategy", "bit", "code", marked("begin").alias("begin"), marked("end").alias("end"))
        .where("begin IS NOT NULL OR end IS NOT NULL")
        .groupBy("strategy", "bit", "code")
        .agg(F.sort_array(F.collect_list("begin")).alias("first_idx"), F.sort_array(F.collect_list("end")).alias("last_idx"))
    )
    return spells.select("strategy", "bit", "code", F.inline(F.arrays_zip("first_idx", "last_idx")))


def threshold_sensitivity(
    factors: DataFrame, dates: DataFrame, prices: DataFrame, cfg: ScreenConfig, steps: tuple[float, ...] = FACTORS
) -> DataFrame:
    """One row per setting: picks, trades, win rate and summed return.

    Trades are closed spells with a return; a setting without trades has neither
    rate nor return, one without picks has 0 of them.
    """
    settings = threshold_settings(cfg, steps)
    days = bounded_broadcast(indexed_dates(dates))
    spells = price_spells(setting_spells(setting_picks(factors, cfg, settings), days), days, prices)
    trade = F.col("pnl").isNotNull()
    stats = spells.groupBy("strategy", "bit").agg(
        F.sum(F.col("last_idx") - F.col("first_idx") + 1).alias("picks"),
        F.count_if(trade).alias("trades"),
        F.count_if(F.col("pnl") > 0).alias("wins"),
        F.sum(F.col("pnl") * 100).alias("total_return_pct"),
    )
    rows = [(s.strategy, s.parameter, float(s.value), s.bit) for s in settings]
    listed = factors.sparkSession.createDataFrame(rows, "strategy string, parameter string, value double, bit int")
    return listed.join(stats, ["strategy", "bit"], "left").select(
        "strategy",
        "parameter",
        "value",
        F.coalesce("picks", F.lit(0)).cast("bigint").alias("picks"),
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.when(F.col("trades") > 0, F.col("wins") / F.col("trades") * 100).alias("win_rate"),
        "total_return_pct",
    )
