"""Screen thresholds and fixed vocabularies.

All threshold comparisons are strict.  Percent values hold 10.0 for 10 %.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from dataclasses import dataclass

# Industries the growth screen accepts, exactly as the feed spells them
# (the Roman numeral is U+2161).
TECH_INDUSTRIES = (
    "半导体",
    "计算机设备",
    "软件开发",
    "通信设备",
    "通信服务",
    "光学光电子",
    "消费电子",
    "元件",
    "其他电子Ⅱ",
    "电子化学品Ⅱ",
    "IT服务Ⅱ",
    "数字媒体",
)

# Exchange prefixes of Shanghai-listed codes; every other code is Shenzhen.
SHANGHAI_PREFIXES = ("600", "601", "603", "605", "688", "689")

# Display labels of the strategies; unknown strategies show their own name.
STRATEGY_LABELS = {
    "dividend": "稳健红利",
    "growth": "高增成长",
    "hot_spot": "热点战法",
}

# Advice texts of the holding check.
ADVICE_HOLD = "继续持有"
ADVICE_SELL = "卖出提醒"

# Reasons attached to holding tokens that do not resolve to one stock.
REASON_UNRESOLVED = "无法识别：没有代码或名称与之相同的股票"
REASON_AMBIGUOUS = "名称不唯一：请输入股票代码"

STRATEGIES = ("dividend", "growth")

# Default run history of the batch jobs.
HISTORY_START = dt.date(2021, 1, 4)
HISTORY_END = dt.date(2024, 12, 31)
DEFAULT_AS_OF = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class ScreenConfig:
    """Every parameter of a screening run."""

    valuation_formula_max: float = 10.0
    dividend_yield_min: float = 3.0
    market_cap_min_yi: float = 100.0
    avg_net_profit_margin_min: float = 10.0
    require_continuous_growth: bool = False
    profit_cagr_min: float = 5.0
    growth_profit_cagr_min: float = 20.0
    growth_revenue_cagr_min: float = 20.0
    growth_roe_min: float = 10.0
    debt_ratio_max: float = 50.0
    report_date: dt.date | None = None
    quarter_lookback: int = 4
    annual_lookback: int = 8
    cagr_years: int = 3
    dividend_window_days: int = 365

    def with_(self, **changes) -> "ScreenConfig":
        return dataclasses.replace(self, **changes)

    def thresholds(self) -> dict:
        """The eleven user-facing parameters, in the order runs record them."""
        return {
            "valuation_formula_max": float(self.valuation_formula_max),
            "dividend_yield_min": float(self.dividend_yield_min),
            "market_cap_min_yi": float(self.market_cap_min_yi),
            "avg_net_profit_margin_min": float(self.avg_net_profit_margin_min),
            "require_continuous_growth": bool(self.require_continuous_growth),
            "profit_cagr_min": float(self.profit_cagr_min),
            "growth_profit_cagr_min": float(self.growth_profit_cagr_min),
            "growth_revenue_cagr_min": float(self.growth_revenue_cagr_min),
            "growth_roe_min": float(self.growth_roe_min),
            "debt_ratio_max": float(self.debt_ratio_max),
            "report_date": self.report_date.isoformat() if self.report_date else None,
        }

    def thresholds_json(self) -> str:
        return json.dumps(self.thresholds(), ensure_ascii=False)


DEFAULT_CONFIG = ScreenConfig()
# The scheduled daily run turns the continuous-growth switch on.
DAILY_RUN = ScreenConfig(require_continuous_growth=True)
