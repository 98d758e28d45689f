"""Column expressions for individual feedback rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlake.functions import json_values as js


def is_human() -> Column:
    """Check whether the kind is exactly `HUMAN`, meaning an annotation. Any other kind, or null, is an evaluation."""
    return F.col("annotator_kind").eqNullSafe("HUMAN")


def target_column_prefix() -> Column:
    """Return the prefix of the target columns that a row populates."""
    return F.when(is_human(), "annotation").otherwise("eval")


def finite_or_null(score: Column) -> Column:
    """Replace NaN and infinite scores with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(score) < float("inf"), score)


def last_non_null(value: Column, order_by: Column | str = "ord") -> Column:
    """Aggregate to the last non-null value, ordered by `order_by`."""
    order_col = F.col(order_by) if isinstance(order_by, str) else order_by
    return F.max_by(value, F.when(value.isNotNull(), order_col))


def parse_score(node: Column) -> Column:
    """Parse a JSON number or a plain decimal string as a double. Return null for anything else."""
    text = js.as_string(node)
    decimal_text = F.when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), text)
    return F.coalesce(js.as_number_text(node), decimal_text).try_cast("double")
