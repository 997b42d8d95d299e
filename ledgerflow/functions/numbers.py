"""Exact decimal arithmetic and strict number parsing, with or without ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.schemas import RATE_TYPE

_RATE_QUANTUM = Decimal("1e-12")
# At or below this value, the reciprocal needs at least nine integer digits; RATE_TYPE allows eight.
_INVERTIBLE_THRESHOLD = Decimal("1e-8")

_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_PLAIN_NUMBER_PATTERN = r"\A-?\d++\.?\d*+\z"
_ZERO_OR_UNDERFLOW_PATTERN = r"\A[^1-9eE]*+[eE]|[eE]-0*+\d{5}"
_OVERFLOW_PATTERN = r"[eE]\+?0*+\d{5}"


def is_invertible(rate: Column) -> Column:
    """Check whether the rate's reciprocal fits in ``RATE_TYPE``; return null for a null rate."""
    return F.abs(rate) > F.lit(_INVERTIBLE_THRESHOLD)


def reciprocal(rate: Column) -> Column:
    """Return ``1 / rate`` rounded half up to 12 decimal places, or null if `is_invertible` is false.

    Spark rounds the quotient to 21 decimal places, and double rounding can be off by one in the
    last digit. Subtracting the remainder first makes the division exact.
    """
    step = F.abs(rate) * F.lit(_RATE_QUANTUM)
    dividend = F.lit(Decimal(1)) + step * F.lit(Decimal("0.5"))
    quotient = (dividend - dividend % step).cast("decimal(26,24)") / rate
    return F.when(is_invertible(rate), quotient.cast(RATE_TYPE))


def total_times_rate(total: Column, rate: Column) -> Column:
    """Multiply a sum of amounts by a rate, preserving all 14 decimal places.

    A direct product would need a precision of 48, so Spark would reduce its scale to 6. The part of
    the total above 15 integer digits is multiplied separately; that product has no fraction to lose.
    """
    low_part = (total % F.lit(Decimal(10**15))).cast("decimal(17,2)")
    high_part = (total - low_part).cast("decimal(25,0)")
    return (low_part * rate).cast("decimal(37,14)") + (high_part * rate).cast(
        "decimal(37,14)"
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; return null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse plain or scientific notation, rounding half up; return null if invalid or out of range."""
    # Spark rejects "0e99" as too large, and even try_cast fails on very long exponents.
    sanitised = F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0").when(
        ~text.rlike(_OVERFLOW_PATTERN), text
    )
    castable = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), sanitised
    )
    return castable.try_cast(data_type)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer in any numeric notation, such as ``12``, ``12.0`` or ``1.2e1``."""
    rounded = parse_decimal(text, DecimalType(19, 0))
    # Rounding to an integer is lossless if and only if the significant digits are unchanged.
    is_exact = _significant_digits(text) == _significant_digits(rounded.cast("string"))
    return F.coalesce(parse_integer(text), F.when(is_exact, rounded.try_cast("bigint")))


def _significant_digits(number_text: Column) -> Column:
    return F.btrim(F.regexp_replace(number_text, r"[eE].*|\D", ""), F.lit("0"))
