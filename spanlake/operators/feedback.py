"""Aggregate long-format feedback, one row per record, into the latest values for each span.

Later rows overwrite earlier ones field by field, so a label, a score and an explanation may come
from three different rows. Every aggregation supports partial aggregation, which reduces the data
for a skewed span before the shuffle.

The *per-span format* has one row per span, with a map `values` from name to a struct of fields and,
for annotations, the concatenated `notes`. `spanlake.operators.wide` pivots it into columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import flag_matches, filter_matching_keys, join_lookup_table
from spanlake.core.ordering import BLOCK_BITS
from spanlake.functions.feedback import is_human, last_non_null
from spanlake.functions.text import blank_to_null, empty_to_null, normalize_name
from spanlake.schemas import SPAN_KEY

NAME_KEY = [*SPAN_KEY, "name"]
EVALUATION_FIELDS = ("label", "score", "explanation")
ANNOTATION_FIELDS = ("label", "score")
NOTES_SEPARATOR = " | "
# Spark rows and Parquet values must be smaller than 2 GiB.
MAX_CELL_BYTES = 2**31 - 2**24

# Each field stores the `ord` of its source row, so states can be merged in any order.
EVALUATION_STATE_SCHEMA = """
    span_id string, project string, name string, label string, score double, explanation string,
    label_ord bigint, score_ord bigint, explanation_ord bigint"""

_HAS_VALUE = "label IS NOT NULL OR score IS NOT NULL"


def filter_feedback_by_spans(feedback: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the feedback for the given spans. Duplicate spans do not duplicate feedback rows."""
    return filter_matching_keys(feedback.where("span_id IS NOT NULL"), spans, SPAN_KEY)


def route_feedback(feedback: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a `destination` column: `orphan` if no span matches, otherwise `annotations` or `evaluations`."""
    destination = (
        F.when(~F.col("known"), "orphan")
        .when(is_human(), "annotations")
        .otherwise("evaluations")
    )
    return flag_matches(feedback, spans, SPAN_KEY, "known").select(
        *feedback.columns, destination.alias("destination")
    )


def with_name(feedback: DataFrame) -> DataFrame:
    """Add the normalized `name` and replace NaN scores with null."""
    name = normalize_name(F.col("annotation_name"))
    return feedback.withColumns({"name": name, "score": F.expr("nanvl(score, NULL)")})


def filter_named_feedback(feedback: DataFrame) -> DataFrame:
    """Return the rows that can map to a target column: those with a span id and a name."""
    return with_name(feedback.where("span_id IS NOT NULL AND annotation_name != ''"))


def filter_usable_evaluations(feedback: DataFrame) -> DataFrame:
    """Return named machine evaluations with a label or a score. Empty explanations become null."""
    evaluations = filter_named_feedback(feedback.where(~is_human())).where(_HAS_VALUE)
    return evaluations.withColumn("explanation", empty_to_null(F.col("explanation")))


def to_evaluation_states(feedback: DataFrame) -> DataFrame:
    """Convert each usable evaluation to one `EVALUATION_STATE_SCHEMA` row."""
    ord_exprs = (
        f"if({field} IS NULL, NULL, ord) AS {field}_ord" for field in EVALUATION_FIELDS
    )
    return filter_usable_evaluations(feedback).selectExpr(
        *NAME_KEY, *EVALUATION_FIELDS, *ord_exprs
    )


def merge_evaluation_states(states: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge evaluation states into one row per span and name, also computing any `extra_aggs`."""
    return states.groupBy(*NAME_KEY).agg(
        *(
            F.expr(f"max_by({field}, {field}_ord) AS {field}")
            for field in EVALUATION_FIELDS
        ),
        *(F.expr(f"max({field}_ord) AS {field}_ord") for field in EVALUATION_FIELDS),
        *extra_aggs,
    )


def get_latest_evaluations(feedback: DataFrame) -> DataFrame:
    """Return the latest label, score and explanation per span and evaluation name."""
    return merge_evaluation_states(to_evaluation_states(feedback))


def get_evaluation_changes(stored: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the new state of each key affected by the feedback, with the upsert `action` to apply to `stored`."""
    field_list = ", ".join(EVALUATION_FIELDS)
    old_states = stored.selectExpr(
        *NAME_KEY, f"struct({field_list}, label_ord, score_ord, explanation_ord) AS old"
    )
    merged = (
        get_latest_evaluations(feedback)
        .join(old_states, NAME_KEY, "left")
        .selectExpr(
            *NAME_KEY,
            *(
                f"if({field}_ord IS NULL OR old.{field}_ord > {field}_ord, old.{field}, {field}) AS {field}"
                for field in EVALUATION_FIELDS
            ),
            *(
                f"greatest({field}_ord, old.{field}_ord) AS {field}_ord"
                for field in EVALUATION_FIELDS
            ),
            "old",
        )
    )
    is_unchanged = " AND ".join(
        f"{field} <=> old.{field}" for field in EVALUATION_FIELDS
    )
    action = F.expr(
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    )
    return merged.withColumn("action", action).drop("old")


def _group_by_span(per_name: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Collect one map entry per name, so a span's row size depends on its names, not its feedback volume."""
    entries = F.collect_list(F.struct("name", F.struct(*fields)))
    return per_name.groupBy(*SPAN_KEY).agg(F.map_from_entries(entries).alias("values"))


def group_evaluations_by_span(feedback: DataFrame) -> DataFrame:
    """Return machine evaluations in per-span format."""
    return _group_by_span(get_latest_evaluations(feedback), EVALUATION_FIELDS)


def _joined(text: str, order: str) -> Column:
    sorted_entries = F.sort_array(F.collect_list(F.struct(order, text)))
    return F.array_join(sorted_entries[text], NOTES_SEPARATOR).alias("notes")


def _filter_explained_annotations(feedback: DataFrame) -> DataFrame:
    return filter_named_feedback(feedback.where(is_human())).where(
        "explanation IS NOT NULL"
    )


def _build_note_parts(feedback: DataFrame) -> DataFrame:
    """Concatenate each span's explanations within each `part`, a bounded block of consecutive rows."""
    part = F.shiftright("ord", BLOCK_BITS[0]).alias("part")
    return (
        _filter_explained_annotations(feedback)
        .groupBy(*SPAN_KEY, part)
        .agg(_joined("explanation", "ord"))
    )


def build_annotation_notes(feedback: DataFrame) -> DataFrame:
    """Concatenate each span's human explanations in source order, including empty ones.

    A span's notes are a single value, which must fit in one task's memory.
    """
    return _build_note_parts(feedback).groupBy(*SPAN_KEY).agg(_joined("notes", "part"))


def find_oversized_notes(feedback: DataFrame) -> DataFrame:
    """Return the spans whose concatenated notes would exceed `MAX_CELL_BYTES`."""
    size_bytes = F.sum(F.octet_length("explanation") + len(NOTES_SEPARATOR)).alias(
        "size"
    )
    return (
        _filter_explained_annotations(feedback)
        .groupBy(*SPAN_KEY)
        .agg(size_bytes)
        .where(F.col("size") > MAX_CELL_BYTES)
        .drop("size")
    )


def group_annotations_by_span(feedback: DataFrame) -> DataFrame:
    """Return human annotations in per-span format, excluding spans that have only notes."""
    per_name = (
        filter_named_feedback(feedback.where(is_human()))
        .where(_HAS_VALUE)
        .groupBy(*NAME_KEY)
        .agg(*(last_non_null(F.col(field)).alias(field) for field in ANNOTATION_FIELDS))
    )
    return _group_by_span(per_name, ANNOTATION_FIELDS).join(
        build_annotation_notes(feedback), SPAN_KEY, "left"
    )


def _cleaned_values() -> Column:
    def clean_value(_name: Column, value: Column) -> Column:
        return F.struct(
            blank_to_null(value["label"]).alias("label"), value["score"].alias("score")
        )

    def has_label_or_score(_name: Column, value: Column) -> Column:
        return value["label"].isNotNull() | value["score"].isNotNull()

    return F.map_filter(F.transform_values("values", clean_value), has_label_or_score)


def clean_annotations(annotations: DataFrame) -> DataFrame:
    """Remove blank labels and notes from per-span annotations, then drop spans with no values left.

    Cleaning runs after the latest values are selected, so a later blank label erases an earlier valid one.
    """
    cleaned = annotations.withColumns(
        {"values": _cleaned_values(), "notes": blank_to_null(F.col("notes"))}
    )
    return cleaned.where(F.size("values") > 0)


def get_rejected_annotations(annotations: DataFrame) -> DataFrame:
    """Return the per-span annotations that `clean_annotations` drops, unmodified."""
    return annotations.where(F.size(_cleaned_values()) == 0)


def attach_evaluations(
    spans: DataFrame, feedback: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add `<name>_label`, `_score` and `_explanation` columns to every span row for the given normalized names.

    `evaluation_names` counts all of a span's evaluation names, including those not in `names`.
    """
    pivot_exprs = {
        f"{name}_{field}": F.max(F.when(F.col("name") == name, F.col(field)))
        for name in names
        for field in EVALUATION_FIELDS
    }
    pivot_struct = F.struct(
        *(expr.alias(column_name) for column_name, expr in pivot_exprs.items())
    ).alias("asked_for")
    per_span = (
        get_latest_evaluations(feedback)
        .groupBy(*SPAN_KEY)
        .agg(pivot_struct, F.count("*").alias("names"))
    )
    enriched = join_lookup_table(spans, per_span, SPAN_KEY)
    return enriched.select(
        *spans.columns, "asked_for.*", F.expr("coalesce(names, 0) AS evaluation_names")
    )
