"""Let-binding for reusing an expensive subexpression within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark's subexpression elimination doesn't apply across conditional branches or inside lambdas.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
