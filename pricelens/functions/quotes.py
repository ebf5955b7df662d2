"""Parsing of the raw text fields of a price quote.

Quotes land as text. These expressions turn the month and price into typed
values with one fixed rule each, so every flow reads a quote the same way.
They are built-in Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month is exactly six digits, yyyyMM, with MM from 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"

# A usable price is an optional minus, digits, and optionally a point with 1-4 digits.
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,4})?\z"

# Price texts that mean "no price was recorded" (compared case-insensitively after trimming).
MISSING_PRICE_TOKENS = ("", "na", "n/a", "nan", "null")

PRICE_TYPE = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(message: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), c))


def month_of(c: Column | str, on_error: str = "null") -> Column:
    """First day of the quote month; text that is not exactly yyyyMM gives null.

    With ``on_error="raise"`` such text (other than null) fails the job instead.
    """
    c = _col(c)
    month = F.make_date(c.substr(1, 4).cast("int"), c.substr(5, 2).cast("int"), F.lit(1))
    if on_error == "raise":
        return F.when(c.isNull(), F.lit(None).cast("date")).when(c.rlike(MONTH_PATTERN), month).otherwise(
            _fail("Unparseable quote month: ", c)
        )
    return F.when(c.rlike(MONTH_PATTERN), month)


def price_is_valid(c: Column | str) -> Column:
    """True when the trimmed price text is a usable number (null text gives false)."""
    return F.coalesce(F.trim(_col(c)).rlike(PRICE_PATTERN), F.lit(False))


def price_of(c: Column | str, on_error: str = "null") -> Column:
    """The price as ``decimal(18,4)``; text that is not a usable number gives null.

    With ``on_error="raise"``, recorded text that is neither a number nor a
    missing-price token (NA, N/A, NaN, NULL, empty) fails the job instead.
    """
    t = F.trim(_col(c))
    price = F.when(t.rlike(PRICE_PATTERN), t.try_cast(PRICE_TYPE))
    if on_error == "raise":
        return F.when(price_is_invalid(c), _fail("Unparseable price: ", _col(c)).cast(PRICE_TYPE)).otherwise(price)
    return price


def price_is_missing(c: Column | str) -> Column:
    """True when no price was recorded: null, empty or a not-available token."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*MISSING_PRICE_TOKENS)


def price_is_invalid(c: Column | str) -> Column:
    """True when some price text was recorded but it is not a usable number."""
    return ~price_is_missing(c) & ~price_is_valid(c)
