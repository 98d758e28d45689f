"""Build a table for each archived project from its span fields and feedback, in long format with one row per cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import filter_matching_keys, join_lookup_table
from spanlake.functions import json_values as js
from spanlake.functions.repair import repair_cell
from spanlake.functions.times import parse_time
from spanlake.operators import feedback
from spanlake.operators.outcomes import get_project_outcomes
from spanlake.operators.wide import ANNOTATION, EVAL, with_cells
from spanlake.schemas import SPAN_KEY, SPAN_TIME_KEYS
from spanlake.sources.archive import ANNOTATIONS, EVALUATIONS, TRACES
from spanlake.sources.archive_records import (
    STATUS_KEY,
    filter_feedback_by_kind,
    read_feedback,
)
from spanlake.sources.json_arrays import ArrayScan
from spanlake.sources.ledger import IMPORTED


def build_project_cells(scan: ArrayScan) -> DataFrame:
    """Return the cells of every importable project: project, pos, field, value_type, value and optional `fixed_type`.

    Each record produces one cell per key. Values are repaired and `status` is filled in as during an import. The two
    span time fields are timestamps in epoch microseconds. Every record of a span also gets the span's evaluations and
    cleaned annotations, which override keys with the same name and determine the types of their columns.
    """
    importable_projects = get_project_outcomes(scan).where(F.col("status") == IMPORTED)
    spans = filter_matching_keys(
        scan.records().where(F.col("kind") == TRACES), importable_projects, ["project"]
    )
    spans_with_feedback = join_lookup_table(
        spans.withColumn("span_id", js.as_text(F.col("record_id"))),
        _build_feedback_cells(scan),
        SPAN_KEY,
    )

    status_fallback_sql = f"map_entries(if(array_contains(keys, '{STATUS_KEY}'), map(), map('{STATUS_KEY}', record['status_code'])))"
    span_entries_sql = f"filter(map_entries(record) || {status_fallback_sql}, entry -> array_contains(cells.column_name, entry.key) IS NOT TRUE)"
    span_cells = F.transform(
        F.expr(span_entries_sql), lambda entry: _span_cell(entry["key"], entry["value"])
    )
    cells = F.flatten(
        F.array_compact(F.array(span_cells, F.transform("cells", _feedback_cell)))
    )
    return spans_with_feedback.select("project", "pos", F.inline(cells)).select(
        "project", "pos", "field", "cell.*", "fixed_type"
    )


def _build_feedback_cells(scan: ArrayScan) -> DataFrame:
    feedback_df = read_feedback(scan)
    evaluations = with_cells(
        feedback.group_evaluations_by_span(
            filter_feedback_by_kind(feedback_df, EVALUATIONS)
        ),
        EVAL,
    )
    annotations = feedback.clean_annotations(
        feedback.group_annotations_by_span(
            filter_feedback_by_kind(feedback_df, ANNOTATIONS)
        )
    )
    combined = evaluations.unionByName(with_cells(annotations, ANNOTATION))
    return combined.groupBy(*SPAN_KEY).agg(
        F.flatten(F.collect_list("cells")).alias("cells")
    )


def _cell_struct(field: Column, cell: Column, fixed_type: Column) -> Column:
    return F.struct(
        field.alias("field"), cell.alias("cell"), fixed_type.alias("fixed_type")
    )


def _span_cell(key: Column, node: Column) -> Column:
    is_timestamp = key.isin(*SPAN_TIME_KEYS)
    timestamp_cell = js.make_cell(
        F.lit("timestamp"), F.unix_micros(parse_time(node)).cast("string")
    )
    return _cell_struct(
        key,
        F.when(is_timestamp, timestamp_cell).otherwise(repair_cell(key, node)),
        F.when(is_timestamp, "timestamp"),
    )


def _feedback_cell(cell: Column) -> Column:
    text = cell["text_value"]
    number = cell["number_value"]
    value = js.make_cell(
        F.nvl2(text, F.lit("string"), F.lit("number")),
        F.coalesce(text, number.cast("string")),
    )
    return _cell_struct(
        cell["column_name"], value, F.nvl2(text, F.lit("string"), F.lit("double"))
    )
