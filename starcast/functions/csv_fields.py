"""Parse CSV lines whose number of fields isn't known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def split_csv_line(line: Column) -> Column:
    """Split a line into untrimmed fields, with null for empty ones.

    Fields fully enclosed in double quotes are unquoted, and may contain commas and escaped
    (doubled) quotes.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    unquoted = F.transform(fields, _unquote)
    return F.transform(unquoted, lambda field: F.when(field != "", field))


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
