"""Numeric helpers that handle edge cases without raising errors or returning NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return number.isNotNull() & (F.abs(number) < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide with the denominator clamped to at least 1; dividing by zero returns the numerator."""
    return F.try_divide(numerator, F.greatest(denominator, F.lit(1.0)))
