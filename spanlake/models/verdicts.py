"""Predict whether a human reviewer would label a machine-scored span as correct."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.functions.times import timestamp_literal
from spanlake.operators.judging import human_verdict, judge_score
from spanlake.operators.spans import get_latest_spans
from spanlake.schemas import SPAN_KEY

CATEGORICAL_COLUMNS = ("model", "span_kind", "status_code")
_NUM_HASHED_FEATURES = 128
# L2 regularization strength in equivalent rows, so it stabilizes small samples and has little effect on large ones.
_PRIOR_ROWS = 4
# Scale up the score so it is regularized less: it is the main predictor, and the categorical features only adjust it.
_SCORE_RANGE = 8


def get_scored_spans(
    spans_df: DataFrame, feedback_df: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the spans that have a machine correctness score, with their human `verdict` (if any) and split `role`.

    Labelled spans that started before `train_before` form the training set, and the remaining ones the test set.
    """
    scores_df = (
        feedback_df.groupBy(*SPAN_KEY)
        .agg(judge_score(), human_verdict())
        .where("score IS NOT NULL")
    )
    role = (
        F.when(F.isnull("verdict"), "unlabelled")
        .when(F.col("start_time") < timestamp_literal(train_before), "train")
        .otherwise("test")
    )
    return scores_df.join(
        get_latest_spans(spans_df, "start_time", *CATEGORICAL_COLUMNS), SPAN_KEY
    ).withColumn("role", role)


def fit(scored_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training rows. The model adds a `probability` column.

    If only one class is present, the model predicts that label as a constant. With no training rows, it predicts 0.5.
    """
    train_df = scored_df.where("role = 'train'")
    score_percentiles = F.percentile_approx("score", [0.02, 0.98])
    num_rows, positive_rate, clip_bounds = train_df.agg(
        F.count("*"), F.avg("verdict"), score_percentiles
    ).first()
    if positive_rate in (None, 0, 1):
        constant = 0.5 if positive_rate is None else positive_rate
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {constant}D AS probability FROM __THIS__"
                )
            ]
        )

    # Clip scores so that outliers on a different scale do not distort the fit.
    low, high = clip_bounds
    scaled_score_sql = f"coalesce(try_divide(least(greatest(score, {low}D), {high}D) - {low}D, {high}D - {low}D), 0.5D)"
    feature_stages = [
        SQLTransformer(
            statement=f"SELECT *, {_SCORE_RANGE} * ({scaled_score_sql} - 0.5D) AS level FROM __THIS__"
        ),
        FeatureHasher(
            inputCols=["level", *CATEGORICAL_COLUMNS],
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
    ]
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="verdict",
        predictionCol="probability",
        regParam=_PRIOR_ROWS / num_rows,
        tol=1e-4,
    )
    return PipelineModel(
        [
            *feature_stages,
            regression.fit(PipelineModel(feature_stages).transform(train_df)),
        ]
    )


def predict(model: PipelineModel, scored_df: DataFrame) -> DataFrame:
    return model.transform(scored_df).select(
        "project", "span_id", "role", "verdict", "probability"
    )
