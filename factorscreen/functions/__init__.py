"""Column expressions shared by every stage."""

from factorscreen.functions.text import (
    clean_code,
    exchange_id,
    is_six_digits,
    nan_to_null,
    parse_iso_date,
    parse_plain_number,
    trim_unicode,
)
from factorscreen.functions.periods import (
    annual_period_end,
    latest_quarter_end,
    quarter_period_end,
)

__all__ = [
    "annual_period_end",
    "clean_code",
    "exchange_id",
    "is_six_digits",
    "latest_quarter_end",
    "nan_to_null",
    "parse_iso_date",
    "parse_plain_number",
    "quarter_period_end",
    "trim_unicode",
]
