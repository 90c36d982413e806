"""Let bindings for reusing an intermediate result within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas,
    so without this a document would be parsed again for every use.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def apply(sql_lambda: str, value: Column) -> Column:
    """Like `let`, but take the body as a SQL lambda such as ``x -> x + 1``."""
    return F.call_function("transform", F.array(value), F.expr(sql_lambda))[0]
