"""Ratios and totals of counts. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_decimal(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` to two decimals, rounding half away from zero.

    Uses decimal division because, as a double, an exact tie such as 201/200 could round either way.
    """
    return F.round(
        F.try_divide(_to_decimal(numerator), _to_decimal(denominator)), 2
    ).cast("double")


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` to two decimals, rounding half away from zero."""
    return rounded_ratio(_to_decimal(numerator) * 100, denominator)


def rounded_seconds(millis: Column | str) -> Column:
    """Convert integer milliseconds to seconds with two decimals, rounding half away from zero."""
    return rounded_ratio(millis, F.lit(1000))


def total(count: Column | str) -> Column:
    """Sum counts across rows, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def pooled_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Aggregate a period's rate as a ratio of sums rather than the mean of daily rates."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))
