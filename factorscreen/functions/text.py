"""Cleaning and parsing expressions for feed text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorscreen.config import SHANGHAI_PREFIXES

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space (U+3000).
UNICODE_SPACES = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A plain decimal: optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An ISO date, optionally followed by a time of day.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Strip Unicode white space at both ends; inner characters are kept."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def clean_code(c) -> Column:
    """Trim, then left-pad with zeros to six characters when shorter.

    Longer codes are left as they are (``lpad`` alone would cut them).
    """
    t = trim_unicode(c)
    return F.when(F.length(t) < 6, F.lpad(t, 6, "0")).otherwise(t)


def is_six_digits(c) -> Column:
    return _col(c).rlike(r"^[0-9]{6}$")


def exchange_id(code) -> Column:
    """``1.<code>`` for Shanghai prefixes, ``0.<code>`` otherwise."""
    c = _col(code)
    shanghai = F.substring(c, 1, 3).isin(*SHANGHAI_PREFIXES)
    return F.concat(F.when(shanghai, F.lit("1.")).otherwise(F.lit("0.")), c)


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that missing values fail every comparison."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def parse_plain_number(c) -> Column:
    """A double when the text is a plain decimal, else NULL (never NaN)."""
    x = _col(c)
    return F.when(x.rlike(_PLAIN_DECIMAL), x.cast("double"))


def parse_iso_date(c) -> Column:
    """The first ten characters as a date when the text is ``YYYY-MM-DD``,
    optionally followed by a time; anything else (``--``, empty, impossible
    days) is NULL."""
    x = _col(c)
    return F.when(x.rlike(_ISO_DATE), F.try_to_date(F.substring(x, 1, 10), "yyyy-MM-dd"))
