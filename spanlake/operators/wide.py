"""Operators for wide feedback tables, which have column names such as `eval.tone.score`.

DataFrames hold wide rows in a sparse format: a `cells` array of the non-null values, each with a column_name and either
a text_value or, for scores, a number_value. `spanlake.sources.wide_table` stores that array as physical columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.operators.feedback import ANNOTATION_FIELDS, EVALUATION_FIELDS

EVAL = "eval"
ANNOTATION = "annotation"
# Matches the names of wide feedback columns.
WIDE_COLUMN_PATTERN = rf"(?s)(?:{EVAL}\..+\.(?:label|score|explanation)|{ANNOTATION}\.(?:.+\.(?:label|score)|notes))"

_FIELDS_BY_PREFIX = {EVAL: EVALUATION_FIELDS, ANNOTATION: ANNOTATION_FIELDS}


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that it may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_cells(span_feedback: DataFrame, prefix: str) -> DataFrame:
    """Convert per-span feedback to sparse wide rows, replacing `values` and `notes` with `cells`."""

    def build_cell_sql(name_sql: str, field: str, value_sql: str) -> str:
        text_sql, number_sql = (
            ("string(NULL)", value_sql)
            if field == "score"
            else (value_sql, "double(NULL)")
        )
        return f"named_struct('column_name', {name_sql}, 'text_value', {text_sql}, 'number_value', {number_sql})"

    cell_exprs = (
        build_cell_sql(
            f"'{prefix}.' || entry.key || '.{field}'", field, f"entry.value.{field}"
        )
        for field in _FIELDS_BY_PREFIX[prefix]
    )
    cells_sql = f"flatten(transform(map_entries(values), entry -> array({', '.join(cell_exprs)})))"
    if "notes" in span_feedback.columns:
        cells_sql += (
            " || array(" + build_cell_sql(f"'{prefix}.notes'", "notes", "notes") + ")"
        )
    non_null_cells_sql = f"filter({cells_sql}, cell -> cell.text_value IS NOT NULL OR cell.number_value IS NOT NULL) AS cells"
    return span_feedback.selectExpr("*", non_null_cells_sql).drop("values", "notes")


def explode_span_cells(span_feedback: DataFrame, prefix: str) -> DataFrame:
    """Explode per-span feedback into one row per non-null cell, preserving any other columns."""
    return (
        with_cells(span_feedback, prefix).select("*", F.inline("cells")).drop("cells")
    )


def filled_name_count() -> Column:
    """Count the distinct feedback names that have at least one cell in a sparse wide row."""
    column_names_sql = f"array_remove(cells.column_name, '{ANNOTATION}.notes')"
    feedback_names_sql = rf"transform({column_names_sql}, name -> regexp_replace(name, r'\.[a-z]++\z', ''))"
    return F.expr(f"bigint(array_size(array_distinct({feedback_names_sql})))")


def drop_empty_columns(
    df: DataFrame, keep: Sequence[str] = ("project", "span_id")
) -> DataFrame:
    """Drop all-null columns, except those in `keep`. A stored `WideTable` does this without scanning its rows."""
    (counts,) = df.agg(
        *(F.count(literal_column(name)) for name in df.columns)
    ).collect()
    return df.select(
        *(
            literal_column(name)
            for name, count in zip(df.columns, counts)
            if count or name in keep
        )
    )
