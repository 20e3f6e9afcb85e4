"""Parse raw years and citation counts as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

PLAIN_DIGITS_PATTERN = r"\A\d{1,18}\z"

# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"

# Any number with this many digits overflows a signed 64-bit integer.
_OVERFLOW_DIGITS = 20


def try_whole_number(raw: Column | str) -> Column:
    """Parse a decimal string as a long, truncating toward zero. Return null on invalid input or 64-bit overflow.

    Surrounding whitespace, a sign, a fraction and an exponent are allowed: `' 12.9'` is 12 and
    `'1e3'` is 1000, while `'1,000'`, `'NaN'` and `'5d'` are null. The decimal point is shifted in the
    string itself, because casting through double or decimal loses precision or rounds `0.999...` up to 1.
    """
    raw = col(raw) if isinstance(raw, str) else raw
    sign, fraction, exponent = (
        regexp_extract(raw, _DECIMAL_PATTERN, group) for group in (1, 3, 4)
    )
    digits = regexp_replace(regexp_replace(raw, _DECIMAL_PATTERN, "$2$3"), r"\A0+", "")
    integer_length = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    width = greatest(least(integer_length, lit(_OVERFLOW_DIGITS)), lit(0)).cast("int")
    shifted = concat(sign, lit("0"), rpad(digits, width, "0"))
    return (
        when(raw.rlike(PLAIN_DIGITS_PATTERN), raw)
        .when(raw.rlike(_DECIMAL_PATTERN), shifted)
        .try_cast("long")
    )


def whole_number(raw: Column | str) -> Column:
    """Like `try_whole_number`, but return 0 for missing or unparseable values."""
    return coalesce(try_whole_number(raw), lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. for an empty sum or a count with no join match."""
    return coalesce(value, lit(0))


def zero_if_negative(value: Column | str) -> Column:
    """Clamp negative values to 0."""
    return greatest(value, lit(0))
