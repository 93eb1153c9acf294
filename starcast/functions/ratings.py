"""Parse, clip and format star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.arithmetic import finite_or_null

# Bounds of the rating scale, and the default mean when none can be computed from the data.
MIN_RATING = 1.0
MAX_RATING = 5.0
FALLBACK_MEAN_RATING = 3.75

_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_rating(stars: Column) -> Column:
    """Parse ``stars`` as a finite decimal number, ignoring surrounding spaces; null if invalid.

    A plain cast would also accept ``NaN``, ``4f`` and hexadecimal. The range isn't validated.
    """
    return F.when(
        stars.rlike(_DECIMAL_NUMBER), finite_or_null(stars.try_cast("double"))
    )


def clip_rating(score: Column) -> Column:
    """Clip a score to the rating scale. Null and NaN return null rather than a bound."""
    clipped = F.least(F.greatest(score, F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return F.when(score <= float("inf"), clipped)


def format_rating(rating: Column) -> Column:
    """Format to two decimals, rounding the exact binary value half to even: 2.675 is ``2.67``."""
    return F.format_number(rating, 2)


def round_to_output_precision(rating: Column) -> Column:
    """Round ``rating`` to the value that is written to the prediction file."""
    return format_rating(rating).cast("double")
