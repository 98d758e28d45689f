"""Track machine evaluation scores and compare machine evaluations with human annotations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table, top_n_per_group
from spanlake.functions.feedback import finite_or_null, is_human, last_non_null
from spanlake.functions.text import normalize_for_comparison, has_text
from spanlake.functions.times import utc_day_number
from spanlake.operators.feedback import NAME_KEY, filter_named_feedback
from spanlake.operators.spans import get_latest_spans
from spanlake.schemas import SPAN_KEY

CORRECTNESS = "correctness"


def _is_correctness() -> Column:
    return F.lower("annotation_name") == CORRECTNESS


def judge_score() -> Column:
    """Return an aggregate expression for a span's latest finite machine correctness score."""
    return last_non_null(
        F.when(_is_correctness() & ~is_human(), finite_or_null(F.col("score")))
    ).alias("score")


def human_verdict() -> Column:
    """Return an aggregate expression for a span's latest human verdict: 1 for `correct`, 0 for `incorrect`."""
    verdict = F.expr("CASE label WHEN 'correct' THEN 1 WHEN 'incorrect' THEN 0 END")
    return last_non_null(F.when(_is_correctness() & is_human(), verdict)).alias(
        "verdict"
    )


def compute_daily_trend(
    feedback: DataFrame, spans: DataFrame, prior_days: int = 7
) -> DataFrame:
    """Compute each evaluation's mean score per project and UTC day, and its mean over the previous `prior_days`."""
    scores = (
        filter_named_feedback(
            feedback.where(~is_human() & finite_or_null(F.col("score")).isNotNull())
        )
        .groupBy(*NAME_KEY)
        .agg(F.max_by("score", "ord").alias("score"))
    )
    start_times = get_latest_spans(spans, "start_time").where("start_time IS NOT NULL")
    daily_scores = (
        join_lookup_table(scores, start_times, SPAN_KEY, "inner")
        .groupBy(
            "project", "name", utc_day_number(F.col("start_time")).alias("day_number")
        )
        .agg(F.count("*").alias("scored_spans"), F.sum("score").alias("score_sum"))
    )
    trailing_window = (
        Window.partitionBy("project", "name")
        .orderBy("day_number")
        .rangeBetween(-prior_days, -1)
    )
    prior_spans = F.sum("scored_spans").over(trailing_window)
    return daily_scores.select(
        "project",
        "name",
        F.date_from_unix_date("day_number").alias("day"),
        "scored_spans",
        F.expr("score_sum / scored_spans AS mean_score"),
        F.coalesce(prior_spans, F.lit(0)).alias("prior_spans"),
        (F.sum("score_sum").over(trailing_window) / prior_spans).alias("prior_mean"),
    )


def compute_agreement(feedback: DataFrame) -> DataFrame:
    """Compute Cohen's kappa between the latest human and machine labels, per project and name."""
    labeled = filter_named_feedback(
        feedback.where(has_text(F.col("label")))
    ).withColumn("label", normalize_for_comparison(F.col("label")))
    label_pairs = (
        labeled.groupBy(*NAME_KEY)
        .agg(
            last_non_null(F.when(is_human(), F.col("label"))).alias("human"),
            last_non_null(F.when(~is_human(), F.col("label"))).alias("machine"),
        )
        .dropna()
    )
    marginal_counts = (
        label_pairs.selectExpr(
            "project",
            "name",
            "human = machine AS same",
            "stack(2, human, true, machine, false) AS (label, by_human)",
        )
        .groupBy("project", "name", "label")
        .agg(
            F.expr("count_if(by_human) AS human"),
            F.expr("count_if(NOT by_human) AS machine"),
            F.expr("count_if(by_human AND same) AS agreed"),
        )
    )
    # Cast to decimal because products of counts overflow bigint at about three billion pairs.
    totals = marginal_counts.groupBy("project", "name").agg(
        F.sum("human").alias("pairs"),
        F.sum("agreed").alias("agreed"),
        F.sum(F.col("human").cast("decimal(19,0)") * F.col("machine")).alias("chance"),
    )
    pair_count = F.col("pairs").cast("decimal(19,0)")
    chance = F.col("chance")
    kappa = F.try_divide(
        (pair_count * F.col("agreed") - chance).cast("double"),
        (pair_count * pair_count - chance).cast("double"),
    )
    return totals.select("project", "name", "pairs", "agreed", kappa.alias("kappa"))


def build_review_queue(feedback: DataFrame, spans: DataFrame, size: int) -> DataFrame:
    """Return each project's `size` lowest-scoring spans that have no human annotation yet."""
    unreviewed = (
        feedback.groupBy(*SPAN_KEY)
        .agg(judge_score(), F.bool_or(is_human()).alias("seen"))
        .where("score IS NOT NULL AND NOT seen")
    )
    candidates = unreviewed.join(get_latest_spans(spans, "trace_id", "model"), SPAN_KEY)
    queue = top_n_per_group(
        candidates, ["project"], ["score", "span_id"], size, "queue_pos"
    )
    return queue.select("project", "queue_pos", "span_id", "trace_id", "model", "score")
