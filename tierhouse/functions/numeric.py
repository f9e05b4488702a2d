"""Arithmetic expressions that preserve monetary precision and handle division by zero safely."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.conventions import STANDARD_DECIMAL

_DOUBLE_EXACT_INTEGER_LIMIT = 2.0**53


def or_zero(value: Column | str) -> Column:
    """Replace null with 0, using a ``tinyint`` literal to avoid widening the column's type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_mean(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count, rounding half away from zero to four places; null if the count is 0.

    The total is first adjusted to divide exactly at five decimal places, which avoids double rounding errors.
    """
    divisible_total = total - F.try_mod(total, count * F.lit(Decimal("0.00001")))
    return F.round(F.try_divide(divisible_total, count), 4)


def exact_decimal_product(left: Column, right: Column) -> Column:
    """The exact product of two ``decimal(30,10)`` values, for results below 10^16.

    Spark keeps only six places of such a product, and rounding that again to cents can be a cent
    off. Ordinary values fit narrower types whose product is exact; the rest are multiplied in
    whole and fractional parts.
    """
    narrow_product = left.try_cast("decimal(18,10)") * right.try_cast("decimal(19,10)")
    terms = [
        (a * b).cast("decimal(36,20)")
        for a in _split_decimal(left)
        for b in _split_decimal(right)
    ]
    return F.coalesce(narrow_product, (terms[0] + terms[1]) + (terms[2] + terms[3]))


def _split_decimal(value: Column) -> tuple[Column, Column]:
    fraction = (value % 1).cast("decimal(10,10)")
    return (value - fraction).cast("decimal(20,0)"), fraction


def decimal_from_float(value: Column) -> Column:
    """Convert a double to the shortest decimal that round-trips, returning null on overflow.

    For typical magnitudes this is the JVM's string representation. Larger doubles are integers that the JVM
    prints with extra digits, so their exact value is rounded to the fewest digits that still round-trip.
    """
    quotient = (value / 16).try_cast("bigint").cast("decimal(19,0)")
    exact = quotient * 16 + (value % 16).try_cast("int")
    candidates = [F.bround(exact, -zeros) for zeros in range(5, -1, -1)]
    shortest = F.coalesce(
        *(
            F.when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        )
    )
    text = F.when(
        F.abs(value) < _DOUBLE_EXACT_INTEGER_LIMIT, value.cast("string")
    ).otherwise(shortest.cast("string"))
    return text.try_cast(STANDARD_DECIMAL)


def rate_from_text(text: Column) -> Column:
    """Parse a rate such as ``0.13`` or ``13%`` (ASCII digits only), returning null for any other format."""
    trimmed = F.trim(text)
    digits = F.regexp_extract(trimmed, r"\A([0-9]{1,20}(?:\.[0-9]{1,8})?)%?\z", 1)
    factor = F.when(trimmed.endswith("%"), "0.01").otherwise("1").cast("decimal(3,2)")
    return (F.nullif(digits, F.lit("")).cast("decimal(28,8)") * factor).cast(
        STANDARD_DECIMAL
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values, regardless of the session time zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")
