"""Parse membership dates and compute tenure."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measure tenure up to a fixed date so that features don't drift between training and scoring.
TENURE_REFERENCE_DATE = date(2024, 1, 1)

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date, zero-padded or not. Invalid dates or extra text return null."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def tenure_days(member_since: Column, as_of: date = TENURE_REFERENCE_DATE) -> Column:
    """Return the days from ``member_since`` to ``as_of``, or 0 for an invalid or later date."""
    days = F.datediff(F.lit(as_of.isoformat()).cast("date"), parse_date(member_since))
    return F.greatest(days, F.lit(0)).cast("bigint")
