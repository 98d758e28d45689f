"""Audit the feedback pivot: the columns it creates and the values it merges or drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import filter_matching_keys, join_lookup_table
from spanlake.core.scratch import checkpoint
from spanlake.functions.feedback import is_human, last_non_null, target_column_prefix
from spanlake.functions.text import blank_to_null, has_text
from spanlake.operators.feedback import NAME_KEY, filter_named_feedback, with_name
from spanlake.schemas import SPAN_KEY


def compute_column_fill_rates(feedback: DataFrame) -> DataFrame:
    """Return each project's pivoted columns, with the count and fraction of judged spans that populate each."""
    per_name = (
        filter_named_feedback(feedback)
        .groupBy(*NAME_KEY, target_column_prefix().alias("side"))
        .agg(
            F.expr("count(label) > 0 AS label"),
            F.expr("count(score) > 0 AS score"),
            F.expr(
                "count_if(explanation != '' AND (label IS NOT NULL OR score IS NOT NULL)) > 0 AS explained"
            ),
            F.expr("count(explanation) > 0 AS noted"),
        )
        .transform(checkpoint)
    )
    field_counts = (
        per_name.groupBy("project", "side", "name")
        .agg(
            F.expr("count_if(label) AS label"),
            F.expr("count_if(score) AS score"),
            F.expr("count_if(explained AND side = 'eval') AS explanation"),
        )
        .unpivot(["project", "side", "name"], None, "field", "filled_spans")
        .selectExpr(
            "project",
            "side",
            "concat_ws('.', side, name, field) AS column_name",
            "filled_spans",
        )
    )
    span_totals = (
        per_name.groupBy(*SPAN_KEY, "side")
        .agg(
            F.expr("bool_or(label OR score) AS judged"),
            F.expr("bool_or(noted) AS noted"),
        )
        .where("judged")
        .groupBy("project", "side")
        .agg(
            F.expr("count(*) AS judged_spans"),
            F.expr("count_if(noted AND side = 'annotation') AS noted_spans"),
        )
    )
    note_counts = span_totals.selectExpr(
        "*", "'annotation.notes' AS column_name", "noted_spans AS filled_spans"
    )
    column_counts = (
        join_lookup_table(field_counts, span_totals, ["project", "side"])
        .unionByName(note_counts)
        .where("filled_spans > 0")
    )
    return column_counts.selectExpr(
        "project",
        "column_name",
        "side",
        "filled_spans",
        "filled_spans / judged_spans AS fill_rate",
    )


def classify_feedback_rows(feedback: DataFrame, spans: DataFrame) -> DataFrame:
    """Classify each feedback row by whether its label and score are loaded into the target, and if not, why."""
    keys = [*NAME_KEY, "side"]
    rows = with_name(feedback).select(
        "ord",
        *SPAN_KEY,
        F.expr("coalesce(name, '') AS name"),
        target_column_prefix().alias("side"),
        F.expr("label IS NOT NULL AS has_label"),
        F.expr("score IS NOT NULL AS has_score"),
        (is_human() & ~has_text(F.col("label"))).alias("cleaned_away"),
    )
    latest_ords = rows.groupBy(*keys).agg(
        F.expr("max(if(has_label, ord, NULL)) AS label_ord"),
        F.expr("max(if(has_score, ord, NULL)) AS score_ord"),
        F.lit(True).alias("known"),
    )
    rows_with_counts = join_lookup_table(
        rows, filter_matching_keys(latest_ords, spans, SPAN_KEY), keys
    ).selectExpr(
        "*",
        "int(has_label) + int(has_score) AS given",
        "int(ord <=> label_ord AND NOT cleaned_away) + int(ord <=> score_ord) AS surviving",
    )
    outcome_expr = """CASE WHEN span_id IS NULL THEN 'no_span_id' WHEN known IS NULL THEN 'orphan'
                   WHEN name = '' THEN 'no_name' WHEN given = 0 THEN 'no_value'
                   WHEN surviving = 0 THEN 'lost' WHEN surviving < given THEN 'partly_lost'
                   ELSE 'kept' END AS fate"""
    return rows_with_counts.selectExpr("ord", "project", "side", outcome_expr)


def find_name_collisions(feedback: DataFrame) -> DataFrame:
    """Find normalized names with multiple source spellings, and count the spans that use more than one."""
    keys = ["project", "side", "name"]
    rows = with_name(feedback.where("annotation_name != ''")).withColumn(
        "side", target_column_prefix()
    )
    colliding_names = (
        rows.groupBy(*keys, "annotation_name")
        .count()
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("annotation_name")).alias("spellings"),
            F.sum("count").alias("row_count"),
        )
        .where(F.size("spellings") > 1)
    )
    collision_counts = (
        rows.where("span_id IS NOT NULL")
        .groupBy("span_id", *keys)
        .agg(F.expr("min(annotation_name) != max(annotation_name) AS collides"))
        .groupBy(*keys)
        .agg(F.count_if("collides").alias("colliding_spans"))
    )
    return colliding_names.join(collision_counts, keys, "left").fillna(
        0, ["colliding_spans"]
    )


def find_annotation_conflicts(feedback: DataFrame) -> DataFrame:
    """Find the spans and names where annotators disagree, and flag whether the latest label overrides the majority.

    Each annotator's vote is their latest non-blank label.
    """
    labeled = filter_named_feedback(feedback.where(is_human())).where(
        "label IS NOT NULL"
    )
    vote = F.when(F.col("annotator").isNotNull(), blank_to_null(F.col("label")))
    per_annotator = labeled.groupBy(*NAME_KEY, "annotator").agg(
        last_non_null(vote).alias("vote"),
        F.max_by("label", "ord").alias("last_label"),
        F.max("ord").alias("last_ord"),
    )
    # The latest label may not be any annotator's vote, so include it with a weight of zero.
    weighted_votes = per_annotator.selectExpr(
        *NAME_KEY,
        "stack(2, vote, 1L, NULL, last_label, 0L, last_ord) AS (label, votes, ord)",
    )
    vote_counts = (
        weighted_votes.where("label IS NOT NULL")
        .groupBy(*NAME_KEY, "label")
        .agg(F.sum("votes").alias("votes"), F.max("ord").alias("ord"))
    )
    vote_summary = vote_counts.groupBy(*NAME_KEY).agg(
        F.expr("count_if(votes > 0) AS labels"),
        F.expr("sum(votes) AS all_votes"),
        F.expr("min(struct(-votes AS rank, label, votes)) AS majority"),
        F.expr("max_by(struct(label, votes), ord) AS final"),
    )
    return vote_summary.where("labels > 1").selectExpr(
        "project",
        "span_id",
        "name",
        "all_votes AS votes",
        "majority.label AS majority_label",
        "majority.votes AS majority_votes",
        "final.label AS last_label",
        "final.votes < majority.votes AS overruled",
    )
