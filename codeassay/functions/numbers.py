"""Rounding, clipping and missing-value handling for numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeassay.functions.arrays import let

# Veltkamp splitting factor: splits a double into high and low parts whose products are exact.
_SPLITTER = 2.0**27 + 1


def round_exact(value: Column, decimals: int) -> Column:
    """Round a double half to even by its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they round 2.675
    to 2.68 although the stored value is below the midpoint. This matters because labels come from
    thresholds on rounded metrics. When scaling produces a tie, the product's rounding error
    (Dekker, 1971) determines which side of the midpoint the true value is on.
    """
    scale = 10.0**decimals

    def round_half_even(x: Column) -> Column:
        scaled, split = x * scale, x * _SPLITTER
        high = split - (split - x)
        error = (high * scale - scaled) + (x - high) * scale
        is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
        return (
            F.rint(F.when(is_tie, scaled + F.signum(error) / 4).otherwise(scaled))
            / scale
        )

    return let(value.cast("double"), round_half_even)


def round_quotient(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Round the exact quotient of two counts half to even; return null if the denominator is 0."""
    divisor = F.when(denominator != 0, denominator)
    scaled = numerator.cast("decimal(28, 0)") * 10**decimals
    quotient = F.call_function("div", scaled, divisor)
    excess_over_half = 2 * (scaled % divisor) - divisor
    rounds_up = (excess_over_half > 0) | ((excess_over_half == 0) & (quotient % 2 == 1))
    return (quotient + rounds_up.cast("int")) / 10.0**decimals


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as a percentage, or null if the denominator is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def at_most(value: Column, upper_bound: float) -> Column:
    """Cap a non-null value at an upper bound."""
    return F.least(value, F.lit(upper_bound))


def clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value between two bounds."""
    return at_most(F.greatest(value, F.lit(lower_bound)), upper_bound)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, so that aggregates and comparisons ignore it."""
    return F.when(~F.isnan(value), value)


def or_zero(value: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_to_null(value), F.lit(0))
