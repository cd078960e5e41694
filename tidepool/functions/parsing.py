"""Typing text fields: strict declared-schema typing and the lenient integer rule.

Strict typing converts a field only when the whole text is well formed, so surrounding
spaces, thousands separators, currency signs and ``NaN`` all give NULL. The lenient rule
reproduces what a non-ANSI cast of a JSON value to int does: it trims, accepts a
fractional part and keeps the integer part, truncated toward zero. Both are plain column
expressions (regular expression guard plus ``try_cast``), so they never fail a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field patterns (ASCII digits only).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
LENIENT_INT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strict_date(text: Column) -> Column:
    """A date only if the field is exactly ``yyyy-MM-dd`` and a real calendar day."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strict_int(text: Column) -> Column:
    """A 32-bit int only if the field is an optional '-' and digits, in range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """A double only for '-'? digits, optional fraction, optional exponent."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def decimal_limbs(text: Column) -> Column:
    """A number text as exact pieces ``struct(exponent, digits)``: it is the sum of all
    ``digits * 10^exponent``. NULL where :func:`strict_double` is.

    A piece holds 15 digits, so nearly every number has one. A number too small for a double is 0,
    one too large is 10^400.
    """
    number = strict_double(text)
    mantissa, power = (F.split_part(F.lower(text), F.lit("e"), F.lit(i)) for i in (1, 2))
    digits = F.ltrim(F.translate(mantissa, "-.", ""), F.lit("0"))
    exponent = F.coalesce(power.try_cast("int"), F.lit(0)) - F.length(F.split_part(mantissa, F.lit("."), F.lit(2)))
    sign = F.when(text.startswith("-"), -1).otherwise(1).cast("decimal(1,0)")

    def piece(start):
        part = F.substring(digits, start, F.lit(15))
        return F.struct((exponent + F.length(digits) - (start - 1) - F.length(part)).alias("exponent"),
                        (sign * part.cast("decimal(15,0)")).cast("decimal(16,0)").alias("digits"))

    def whole(exponent, digits):
        return F.array(F.struct(F.lit(exponent).alias("exponent"), digits.cast("decimal(16,0)").alias("digits")))

    return (F.when(number == 0, whole(0, F.lit(0)))
            .when(F.abs(number) == float("inf"), whole(400, sign))
            .when(number.isNotNull(), F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(15)), piece)))


def lenient_int(text: Column) -> Column:
    """Integer part of a trimmed ``[+-]digits[.digits]`` text if it fits 32 bits, else NULL.

    ``' 7 '`` gives 7, ``'12.7'`` gives 12, ``'-2.9'`` gives -2; ``'1e3'``, ``'abc'`` and
    ``'3000000000'`` give NULL.
    """
    t = strip_whitespace(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(LENIENT_INT_PATTERN), whole.try_cast("int"))
