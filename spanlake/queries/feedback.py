"""Queries that pivot, load, audit and analyse evaluations and annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.scratch import checkpoint, resolve_output_dir
from spanlake.functions.times import timestamp_literal
from spanlake.operators import annotation_release, feedback, feedback_audit, judging
from spanlake.operators.wide import ANNOTATION, EVAL, with_cells
from spanlake.plans import annotation_load
from spanlake.plans.upserts import EvaluationStore
from spanlake.queries.dates import AS_OF, CUTOVER, RETRY_TIMES
from spanlake.sources.tables import SourceTables
from spanlake.sources.wide_table import WideTable

SELECTED_EVALUATIONS = ("correctness", "qa_check", "tone")
REVIEW_QUEUE_SIZE = 20


def attach_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every span row with its latest machine evaluations joined as columns."""
    source = SourceTables(spark, data_dir)
    spans = source["spans"].select("ord", "project", "span_id", "trace_id", "name")
    return feedback.attach_evaluations(spans, source["feedback"], SELECTED_EVALUATIONS)


def split_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write feedback partitioned into evaluations, annotations and orphaned rows, and return each row's destination."""
    source = SourceTables(spark, data_dir)
    routed_feedback = feedback.route_feedback(source["feedback"], source["spans"])
    staged_feedback = resolve_output_dir(spark, output, "split-feedback").stage(
        routed_feedback, "feedback", partition_by="destination"
    )
    return staged_feedback.select("ord", "project", "span_id", "destination")


def pivot_evaluations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write machine evaluations as one wide row per span, and return the populated cells."""
    evaluations = with_cells(
        feedback.group_evaluations_by_span(SourceTables(spark, data_dir)["feedback"]),
        EVAL,
    )
    return WideTable.write(
        evaluations,
        resolve_output_dir(spark, output, "pivot-evaluations").path("evaluations"),
    ).cells()


def pivot_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write human annotations as one wide row per span, with concatenated notes, and return the populated cells."""
    annotations = with_cells(
        feedback.group_annotations_by_span(SourceTables(spark, data_dir)["feedback"]),
        ANNOTATION,
    )
    return WideTable.write(
        annotations,
        resolve_output_dir(spark, output, "pivot-annotations").path("annotations"),
    ).cells()


def clean_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write accepted and rejected (no loadable values) annotated spans separately, and return the accepted cells."""
    annotations_by_span = checkpoint(
        feedback.group_annotations_by_span(SourceTables(spark, data_dir)["feedback"])
    )
    output_dir = resolve_output_dir(spark, output, "clean-annotations")
    accepted_table, _ = run_concurrently(
        spark,
        lambda: WideTable.write(
            with_cells(feedback.clean_annotations(annotations_by_span), ANNOTATION),
            output_dir.path("accepted"),
        ),
        lambda: feedback.get_rejected_annotations(annotations_by_span).write.parquet(
            output_dir.path("rejected")
        ),
    )
    return accepted_table.cells()


def load_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load annotations whose spans are indexed and not expired, hold the rest, and return the outcome per span."""
    source = SourceTables(spark, data_dir)
    readiness = annotation_release.get_span_readiness(
        source["spans"], source["target_spans"]
    )
    output_dir = resolve_output_dir(spark, output, "load-annotations")
    return annotation_load.load_feedback(
        source["feedback"], readiness, AS_OF, output_dir.location
    )


def retry_pending_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retry pending annotations on a fixed schedule until released or expired, and return each row's final state."""
    source = SourceTables(spark, data_dir)
    readiness = checkpoint(
        annotation_release.get_span_readiness(source["spans"], source["target_spans"])
    )
    queue = annotation_load.AnnotationQueue(
        spark, resolve_output_dir(spark, output, "retry-annotations").path("queue")
    )
    for as_of in RETRY_TIMES:
        queue.run(source["feedback"], readiness, as_of)
    return queue.rows().select(
        "ord", "project", "span_id", "outcome", "attempts", "settled_at"
    )


def merge_new_evaluations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load historical evaluations, upsert the newer ones field by field, and return the merged table."""
    feedback_df = SourceTables(spark, data_dir)["feedback"]
    is_historical = (F.col("created_at") < timestamp_literal(CUTOVER)).eqNullSafe(True)
    store = EvaluationStore(
        spark,
        resolve_output_dir(spark, output, "merge-evaluations").path("evaluations"),
    )
    store.merge(feedback_df.where(is_historical))
    store.merge(feedback_df.where(~is_historical))
    return store.read()


def annotation_expiry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many annotated spans expire per project for each day the migration is delayed."""
    source = SourceTables(spark, data_dir)
    return annotation_release.forecast_expiry(
        source["feedback"], source["spans"], AS_OF
    )


def wide_feedback_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each project's feedback columns in the target, with their fill rates."""
    return feedback_audit.compute_column_fill_rates(
        SourceTables(spark, data_dir)["feedback"]
    )


def feedback_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feedback row by whether its values are retained after pivoting."""
    source = SourceTables(spark, data_dir)
    return feedback_audit.classify_feedback_rows(source["feedback"], source["spans"])


def feedback_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct feedback names that normalize to the same target column."""
    return feedback_audit.find_name_collisions(
        SourceTables(spark, data_dir)["feedback"]
    )


def annotation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans on which annotators disagree."""
    return feedback_audit.find_annotation_conflicts(
        SourceTables(spark, data_dir)["feedback"]
    )


def evaluation_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each evaluation's daily mean score with the preceding week."""
    source = SourceTables(spark, data_dir)
    return judging.compute_daily_trend(source["feedback"], source["spans"])


def human_machine_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each machine evaluation and human annotations."""
    return judging.compute_agreement(SourceTables(spark, data_dir)["feedback"])


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's lowest-scoring spans that have no human annotation."""
    source = SourceTables(spark, data_dir)
    return judging.build_review_queue(
        source["feedback"], source["spans"], REVIEW_QUEUE_SIZE
    )
