"""Count the data dropped by a trace import, per project and reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import total
from spanlake.functions.feedback import is_human
from spanlake.schemas import FEEDBACK_OUTCOMES, LOSS_COUNT_COLUMNS, SPAN_KEY
from spanlake.sources.archive import ANNOTATIONS, EVALUATIONS
from spanlake.sources.json_arrays import ArrayScan


def count_feedback_losses(feedback: DataFrame, spans: DataFrame) -> DataFrame:
    """Count each project's archived `feedback_records`, the records with each outcome, and its `bad_scores`.

    A record gets the first outcome that applies: `wrong_file` for its kind, `no_span` matching in the project,
    `no_name`, `no_value`, or `usable`. Non-numeric scores are counted regardless of the outcome.
    Records are aggregated per span rather than joined to spans, so a skewed span reduces to one row.
    """
    outcome = (
        F.when((F.col("source_file") == ANNOTATIONS) != is_human(), "wrong_file")
        .when(F.expr("coalesce(annotation_name, '') = ''"), "no_name")
        .when(F.expr("label IS NULL AND score IS NULL"), "no_value")
        .otherwise("usable")
    )
    span_keys = spans.where("span_id IS NOT NULL").select(
        *SPAN_KEY, F.lit(True).alias("is_span")
    )
    combined = feedback.select(
        *SPAN_KEY, outcome.alias("fate"), "bad_score"
    ).unionByName(span_keys, allowMissingColumns=True)
    per_span = combined.groupBy(*SPAN_KEY).agg(
        F.expr("count(is_span) > 0 AS known"),
        F.count("fate").alias("records"),
        F.count_if("bad_score").alias("bad_scores"),
        *(
            F.count_if(F.col("fate") == name).alias(name)
            for name in FEEDBACK_OUTCOMES
            if name != "no_span"
        ),
    )
    count_exprs = {
        "feedback_records": "records",
        "wrong_file": "wrong_file",
        "no_span": "if(known, 0, records - wrong_file)",
        **{name: f"if(known, {name}, 0)" for name in ("no_name", "no_value", "usable")},
        "bad_scores": "bad_scores",
    }
    return per_span.groupBy("project").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items())
    )


def count_project_losses(scan: ArrayScan, *count_dfs: DataFrame) -> DataFrame:
    """Return all `LOSS_COUNT_COLUMNS` per scanned project: `unreadable_files` and the totals from `count_dfs`."""
    is_unreadable = F.col("kind").isin(EVALUATIONS, ANNOTATIONS) & F.isnull("records")
    counts = scan.files.select(
        "project", is_unreadable.cast("long").alias("unreadable_files")
    )
    for count_df in count_dfs:
        counts = counts.unionByName(count_df, allowMissingColumns=True)
    return counts.groupBy("project").agg(
        *(total(name).alias(name) for name in LOSS_COUNT_COLUMNS)
    )
