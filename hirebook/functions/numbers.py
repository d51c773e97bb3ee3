"""Text to integer coercion that keeps whole numbers and nulls the rest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer literal: optional sign and digits only.
_INTEGER = r"^[+-]?\d+\z"

# A JSON integer literal: optional minus and digits only.
INTEGER_LITERAL = r"^-?\d+\z"

# A decimal number without an exponent whose digits behind the point are zeros.
_ZERO_FRACTION = r"^[+-]?(?:\d+\.?0*|\.0+)\z"

# A decimal number with an exponent.
_WITH_EXPONENT = r"^[+-]?(?:\d+\.?\d*|\.\d+)[eE][+-]?\d+\z"

# A number whose digits are all zeros.
_ZERO = r"^[+-]?[0.]+(?:[eE]|\z)"


def _exponent_makes_whole(text: Column) -> Column:
    """True when a number's exponent leaves no digit but zeros behind the point."""
    exponent = F.regexp_extract(text, r"[eE](.+)\z", 1)
    beyond = F.when(exponent.startswith("-"), F.lit(-(2**31))).otherwise(F.lit(2**31))
    moved = F.coalesce(exponent.try_cast("int").cast("bigint"), beyond.cast("bigint"))
    behind = F.length(F.regexp_extract(text, r"\.(\d*[1-9])?0*[eE]", 1))
    spare = F.length(F.regexp_extract(text, r"(0*)(?:\.0*)?[eE]", 1))
    return F.when(behind > 0, moved >= behind).otherwise(moved >= -spare) | text.rlike(_ZERO)


def _is_whole(text: Column) -> Column:
    """True for a decimal number without a fractional part.

    Exponents are rare, so a number without one costs a single match.
    """
    return F.when(text.rlike(_ZERO_FRACTION), F.lit(True)).otherwise(
        text.rlike(_WITH_EXPONENT) & _exponent_makes_whole(text))


def whole_long(text: Column) -> Column:
    """The 64-bit integer a text holds, or null.

    Surrounding spaces are ignored.  ``'12'``, ``'12.0'`` and ``'1e2'`` give
    12, 12 and 100; ``'3.5'``, ``'1e-30'``, ``'abc'``, an empty text, null and
    values beyond the signed 64-bit range give null.  Whether a value is whole
    is decided from its digits and exponent, however many there are.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("bigint")).when(
        _is_whole(trimmed),
        F.when(trimmed.rlike(_ZERO), F.lit(0).cast("bigint")).otherwise(
            trimmed.try_cast("decimal(38,0)").try_cast("bigint")),
    )


def is_whole_number_text(text: Column) -> Column:
    """True when a JSON number's text has no fractional part (``3.0``, ``1e2``, ``1e30``).

    Numbers beyond the range of a double are not whole numbers.
    """
    return text.rlike(INTEGER_LITERAL) | (_is_whole(text) & (F.abs(text.try_cast("double")) < F.lit(float("inf"))))
