"""Ratio helpers that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a percentage, rounded half up to one decimal place."""
    return F.round(
        F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator), 1
    )
