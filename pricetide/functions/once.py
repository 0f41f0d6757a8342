"""Prevent Spark from evaluating an expensive expression more than once per row.

Predicate pushdown inlines a projected expression at every reference in a filter, which would parse the same text
once per predicate. Filters on a generator's output are not pushed down, so these helpers wrap values in a
single-row generator. This also splits the generated code into methods small enough for the JVM to compile.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, regardless of downstream references."""
    return F.explode(F.array(expr))


def evaluate_each_once(exprs: Mapping[str, Column]) -> Column:
    """Expand named expressions into columns of a `select`, evaluating each once per row."""
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
    )
