"""Test the ML models against held-out data, known results and brute-force reference implementations."""

import random
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from spanlake.models import calibration, error_causes, latency, verdicts
from spanlake.queries import models as queries
from spanlake.queries.dates import CUTOVER
from spanlake.sources.tables import SourceTables
from tests.support import brute_force
from tests.support.plain_json import as_text, load_object
from tests.support.tables import assert_same_rows, make_dataframe, collect_rows


def test_verdict_predictions_cover_all_scored_spans_and_beat_mean_baseline(
    spark, tables
):
    predictions = collect_rows(queries.predict_human_verdict(spark, tables.folder))
    scores, labels = brute_force.get_scores_and_verdicts(tables)
    start_times = {
        (span.project, span.span_id): span.start_time for span in tables.spans
    }

    def get_split(key):
        return (
            "unlabelled"
            if key not in labels
            else "train" if start_times[key] and start_times[key] < CUTOVER else "test"
        )

    assert_same_rows(
        [row[:4] for row in predictions],
        [
            (*key, get_split(key), labels.get(key))
            for key in scores.keys() & start_times.keys()
        ],
    )
    assert all(0 <= row[4] <= 1 for row in predictions)
    train, test = (
        [row[3:] for row in predictions if row[2] == split]
        for split in ("train", "test")
    )
    if len(train) >= 100 and len(test) >= 50:
        train_mean = fmean(verdict for verdict, _ in train)
        baseline_error = fmean((verdict - train_mean) ** 2 for verdict, _ in test)
        assert (
            fmean((verdict - probability) ** 2 for verdict, probability in test)
            <= 0.85 * baseline_error
        )


def test_held_out_verdicts_do_not_leak_into_training(spark, sample):
    source = SourceTables(spark, sample.folder)
    scored_df = verdicts.get_scored_spans(
        source["spans"], source["feedback"], CUTOVER
    ).checkpoint()
    flipped_df = scored_df.withColumn(
        "verdict", F.expr("if(role = 'test', 1 - verdict, verdict)")
    )
    assert_same_rows(
        verdicts.predict(verdicts.fit(flipped_df), scored_df),
        verdicts.predict(verdicts.fit(scored_df), scored_df),
    )


@pytest.mark.parametrize(
    ("training", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(0.2, 1), (0.9, 1)], 1, 1),
        ([(0.9, 0)], 0, 0),
        ([(0.9, 0), (0.9, 1)], 0.49, 0.51),
        ([(0.1, 0), (0.9, 1)] * 20, 0.9, 1),
    ],
)
def test_degenerate_training_sets_still_produce_a_probability(
    spark, training, low, high
):
    rows = [("train", *pair) for pair in training] + [("unlabelled", 0.9, None)]
    scored_df = spark.createDataFrame(rows, "role string, score double, verdict int")
    scored_df = scored_df.withColumns(
        {
            name: F.lit("same")
            for name in ("project", "span_id", *verdicts.CATEGORICAL_COLUMNS)
        }
    )
    predictions_df = verdicts.predict(verdicts.fit(scored_df), scored_df)
    assert (
        low <= predictions_df.where("role = 'unlabelled'").first().probability <= high
    )


def test_calibration_with_pooled_score_ranges_matches_exact_isotonic_fit(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng, expected = random.Random(2), []
    for project, size in (("hot", 150), ("small", 3)):
        pair_counts = [rng.randint(1, 4) for _ in range(size)]
        positive_counts = [
            sum(rng.random() < i / size for _ in range(count))
            for i, count in enumerate(pair_counts)
        ]
        expected += [
            (project, i / size, *point)
            for i, point in enumerate(
                zip(
                    pair_counts,
                    positive_counts,
                    brute_force.fit_isotonic_regression(pair_counts, positive_counts),
                )
            )
        ]
    points_df = spark.createDataFrame(
        [row[:4] for row in expected],
        "project string, score double, pairs bigint, positives bigint",
    )
    assert_same_rows(calibration.calibrate(points_df, max_points=10), expected)


def test_latency_fit_recovers_coefficients_and_is_null_for_small_or_collinear_samples(
    spark,
):
    tokens_by_model = {
        "exact": [(10**9 + i, i * i) for i in range(10)],
        "few": [(i, i * i) for i in range(9)],
        "collinear": [(i, 3 * i + 1) for i in range(20)],
    }

    def make_llm_span(model, prompt_tokens, completion_tokens):
        end_time = CUTOVER + timedelta(
            microseconds=200_000 + 5 * prompt_tokens + 12_000 * completion_tokens
        )
        base_fields = {
            "span_id": f"{model}{prompt_tokens}",
            "span_kind": "LLM",
            "model": model,
            "start_time": CUTOVER,
            "end_time": end_time,
        }
        return base_fields | {
            "prompt_tokens": prompt_tokens,
            "completion_tokens": completion_tokens,
        }

    spans_df = make_dataframe(
        spark,
        "spans",
        [
            make_llm_span(model, *counts)
            for model, samples in tokens_by_model.items()
            for counts in samples
        ],
    )
    null_fit = (None,) * 4
    assert sorted(collect_rows(latency.fit_latency(spans_df))) == [
        ("collinear", 20, *null_fit),
        ("exact", 10, 200, 0.005, 12, 0),
        ("few", 9, *null_fit),
    ]


def test_error_messages_are_clustered_by_cause(spark):
    # All messages, addresses and IDs below are synthetic test data.
    messages_by_template = {
        "Timeout: no reply from <*> after <*> ms": [
            f"Timeout: no reply from gate-{i}.invalid after {i * 731} ms"
            for i in range(5)
        ],
        "Field <*> can't be read, see <*>": [
            f"Field '{name}' can't be read, see https://docs.invalid/{name[0]}"
            for name in ("a b", "c")
        ],
        "Request <*> failed.": [
            f"Request {request_id} failed."
            for request_id in ("0b1c-77aa", "deadbeef", "-5", "someone@example.invalid")
        ],
        "Blocked by policy, matched term: <*>": [
            f"Blocked by policy,\n  matched term: {word}"
            for word in ("red", "green", "blue")
        ],
        **{
            f"Connection {word}": [f"Connection {word}"]
            for word in ("refused", "closed", "reset")
        },
    }
    rows = [
        ("span", "p", message)
        for messages in messages_by_template.values()
        for message in messages * 2
    ]
    clusters_df = error_causes.cluster_errors(
        spark.createDataFrame(rows, "origin string, owner string, message string")
    )
    expected = [
        (template, 2 * len(messages), len(messages), min(messages))
        for template, messages in messages_by_template.items()
    ]
    assert_same_rows(
        clusters_df.select(
            "template", "occurrences", "distinct_messages", "example_message"
        ),
        expected,
    )


def test_each_failure_with_a_message_is_assigned_to_exactly_one_cause(spark, tables):
    causes = queries.cluster_error_messages(spark, tables.folder).collect()
    latest_spans = {
        (span.project, span.span_id): span
        for span in tables.spans
        if span.span_id is not None
    }.values()
    failed_spans = [
        span
        for span in latest_spans
        if (span.status_code or "").upper() == "ERROR"
        and (span.status_message or "").strip()
    ]
    errors = [load_object(row.run).get("error") for row in tables.task_runs]
    failed_runs = [
        error
        for error in errors
        if not isinstance(error, bool) and (as_text(error) or "").strip()
    ]
    assert sum(cause.failed_spans for cause in causes) == len(failed_spans)
    assert sum(cause.failed_runs for cause in causes) == len(failed_runs)
    assert len({cause.cause_id for cause in causes}) == len(causes)
