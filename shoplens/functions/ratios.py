"""Helpers for ratios of counts: percentages, exact sort keys and exactly rounded strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_DIVISION_SCALE = 10**16


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero or null."""
    return F.try_divide(part * 100.0, total)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid bigint overflow."""
    return left.cast("decimal(16, 0)") * right.cast("decimal(16, 0)")


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a key that sorts fractions by exact value. Equal fractions get equal keys.

    The key holds the integer part and 32 decimal places computed by long division, which is enough
    to distinguish any two fractions with denominators below 10^16.
    """
    numerator = numerator.cast("decimal(38, 0)")
    denominator = denominator.cast("decimal(16, 0)")
    remainder = numerator % denominator
    first_dividend = remainder * _LONG_DIVISION_SCALE
    second_dividend = first_dividend % denominator * _LONG_DIVISION_SCALE
    return F.struct(
        ((numerator - remainder) / denominator).alias("whole"),
        _integer_divide(first_dividend, denominator).alias("first_decimals"),
        _integer_divide(second_dividend, denominator).alias("next_decimals"),
    )


def format_fraction(numerator: Column, denominator: Column) -> Column:
    """Format a non-negative fraction to four decimal places, e.g. '0.1234', rounding half up."""
    numerator = numerator.cast("decimal(33, 0)")
    denominator = denominator.cast("decimal(33, 0)")
    scaled = _integer_divide(numerator * 20_000 + denominator, denominator * 2)
    return F.format_string(
        "%d.%04d", _integer_divide(scaled, F.lit(10_000)), scaled % 10_000
    )
