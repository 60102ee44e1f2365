"""Strict number parsing, safe ratios and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, try_divide, when


def is_plain_decimal(text: Column) -> Column:
    """Return true for digits with an optional sign and fraction. A cast would also accept 'NaN' and '1.5d'."""
    return text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z")


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double, or return null for any other input."""
    return when(is_plain_decimal(text), text.try_cast("double"))


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a double, or return null for any other input."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("double"))


def round_decimal_string(text: Column, places: int) -> Column:
    """Round a decimal string half up before casting to double, so floating-point error cannot affect rounding."""
    return coalesce(
        text.try_cast(f"decimal(38, {places})").cast("double"), text.try_cast("double")
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide an integer by a count, rounding half up with integer arithmetic. Return null if the count is 0."""
    scale = 10**places
    adjusted_numerator = (
        F.abs(numerator).cast("decimal(28, 0)") * (2 * scale) + denominator
    )
    scaled_ratio = call_function(
        "div", adjusted_numerator, nullif(2 * denominator, lit(0))
    )
    return when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number).otherwise(0.0)
