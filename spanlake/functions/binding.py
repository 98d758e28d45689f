"""Helpers for evaluating an expensive expression only once.

Catalyst inlines an expression everywhere it is referenced, including in pushed-down
filters. For JSON parsing, this multiplies the cost of the whole job.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    `body` is the finish function of an `aggregate` over an empty array. `transform` would deep-copy its result.
    """
    return F.aggregate(
        F.array(), value, lambda acc, _element: acc, lambda acc: body(acc)
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in order, so that downstream filters and projections reuse them instead of recomputing them."""
    for name, value in columns.items():
        df = df.withColumn(name, F.explode(F.array(value)))
    return df
