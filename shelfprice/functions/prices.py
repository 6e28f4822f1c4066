"""Price, currency and date expressions.

Money stays in decimals until the final cast to double, so rounding is exact and
does not depend on binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.settings import DOLLAR_MARKER, DOLLAR_REPAIR_CURRENCY, DOLLARS_PER_KWD

# Parsed prices keep six decimal places; quotients below are exact enough that the
# following two-place rounding is never disturbed by an earlier rounding step.
PRICE_TYPE = "decimal(24,6)"
USD_TYPE = "decimal(24,2)"

# A price parses when it is an optional minus, digits, and at most one decimal
# point between or after the digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]*)?\z"


def strip_chars(text: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(text, chars, "")


def parses_as_number(text: Column) -> Column:
    """True when the cleaned text is a plain decimal number, NULL for NULL."""
    return text.rlike(NUMBER_PATTERN)


def parse_price(text: Column, fail: bool = True) -> Column:
    """Parse cleaned price text to ``PRICE_TYPE``.

    NULL stays NULL.  Text that is not a plain number raises an error when ``fail`` is
    set (a price that reaches a fact must be readable), otherwise it becomes NULL.
    """
    parsed = F.when(parses_as_number(text), text.try_cast(PRICE_TYPE))
    if not fail:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable price: "), text)),
    ).otherwise(parsed).cast(PRICE_TYPE)


def is_dollar_quote(currency: Column) -> Column:
    """True when the currency field starts with the dollar marker."""
    return currency.startswith(DOLLAR_MARKER)


def repair_dollar_price(price: Column, currency: Column) -> Column:
    """Dollar-quoted prices become dinars: divided by the rate, two places half up."""
    rate = F.lit(DOLLARS_PER_KWD).cast("decimal(6,2)")
    return F.when(is_dollar_quote(currency), F.round(price / rate, 2).cast(PRICE_TYPE)).otherwise(price)


def repair_dollar_currency(currency: Column) -> Column:
    """Dollar-quoted currencies are relabelled; NULL stays NULL."""
    return F.when(is_dollar_quote(currency), F.lit(DOLLAR_REPAIR_CURRENCY)).otherwise(currency)


def whole_units(price: Column) -> Column:
    """Round a decimal price to an integer, halves to even."""
    return F.bround(price, 0).cast("int")


def epoch_millis_day(millis: Column) -> Column:
    """UTC calendar day of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))


def day_start_timestamp(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def to_usd(price: Column, units_per_usd: Column) -> Column:
    """Local price over units per dollar, rounded to cents half away from zero."""
    exact = price.cast("decimal(20,6)") / units_per_usd.cast("decimal(12,6)")
    return F.round(exact, 2).cast(USD_TYPE)


def exact_mean(total: Column, count: Column) -> Column:
    """Exact sum of amounts in cents over a count, as a double; NULL for an empty group.

    Dividing whole cents rounds once, so the mean of equal amounts is that amount.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)").cast("double")
    return F.try_divide(cents, F.nullif(count, F.lit(0)).cast("double") * 100)


def rounded_mean(total: Column, count: Column) -> Column:
    """Exact decimal mean rounded to two places half away from zero, as a double."""
    quotient = F.try_divide(total.cast("decimal(30,2)"), F.nullif(count, F.lit(0)).cast("decimal(20,0)"))
    return F.round(quotient, 2).cast("double")


def decimal_lit(value: Decimal | str) -> Column:
    return F.lit(Decimal(value))
