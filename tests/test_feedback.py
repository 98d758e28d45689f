"""Tests for pivoting, cleaning, merging and releasing feedback."""

from datetime import UTC, datetime, timedelta

import pytest

from spanlake.operators import feedback
from spanlake.operators.annotation_release import get_span_readiness
from spanlake.operators.wide import ANNOTATION, EVAL, with_cells
from spanlake.plans.annotation_load import (
    AnnotationQueue,
    load_annotations,
    load_feedback,
)
from spanlake.plans.upserts import EvaluationStore
from spanlake.queries import sql_for
from spanlake.queries.feedback import pivot_evaluations
from spanlake.sources import versioned_table
from spanlake.sources.tables import SourceTables
from spanlake.sources.wide_table import WideTable
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    write_tables,
)

NOW = datetime(2024, 4, 1, tzinfo=UTC)
DAY = timedelta(days=1)


@pytest.fixture
def judgements(spark):
    rows = [
        ("s1", "QA Check", "LLM", "good", 0.9, "first"),
        ("s1", "qa-check", "CODE", None, 0.0, ""),
        ("s1", "qa_check", "LLM", None, None, "lost"),
        ("s2", "Tone", None, "", None, None),
        ("s3", "", "LLM", "x", 1.0, None),
        (None, "Tone", "LLM", "x", None, None),
        ("s1", "Rating", "HUMAN", "up", 1.0, "a"),
        ("s1", "note", "HUMAN", None, None, ""),
        ("s1", "rating", "HUMAN", "down", None, "b"),
        ("s2", "note", "HUMAN", None, None, "alone"),
        ("s3", "Rating", "HUMAN", "up", None, None),
        ("s3", "Rating", "HUMAN", " ", None, "c"),
    ]
    columns = (
        "span_id",
        "annotation_name",
        "annotator_kind",
        "label",
        "score",
        "explanation",
    )
    return make_dataframe(spark, "feedback", [dict(zip(columns, row)) for row in rows])


def test_evaluation_fields_are_overwritten_independently(judgements, tmp_path):
    cells_df = with_cells(feedback.group_evaluations_by_span(judgements), EVAL)
    wide_df = WideTable.write(cells_df, tmp_path / "wide").read().drop("project")
    assert wide_df.columns == [
        "span_id",
        "eval.qa_check.label",
        "eval.qa_check.score",
        "eval.qa_check.explanation",
        "eval.tone.label",
    ]
    assert_same_rows(
        wide_df, [("s1", "good", 0.0, "first", None), ("s2", None, None, None, "")]
    )


def test_concatenates_notes_across_names_and_drops_note_only_spans(
    judgements, tmp_path
):
    cells_df = with_cells(feedback.group_annotations_by_span(judgements), ANNOTATION)
    wide_df = WideTable.write(cells_df, tmp_path / "wide").read().drop("project")
    assert wide_df.columns == [
        "span_id",
        "annotation.rating.label",
        "annotation.rating.score",
        "annotation.notes",
    ]
    assert_same_rows(wide_df, [("s1", "down", 1.0, "a |  | b"), ("s3", " ", None, "c")])


def test_rejects_span_when_latest_label_is_blank(judgements):
    annotations_df = feedback.group_annotations_by_span(judgements)
    assert_same_rows(
        feedback.clean_annotations(annotations_df).select("span_id"), [("s1",)]
    )
    assert_same_rows(
        feedback.get_rejected_annotations(annotations_df).select("span_id", "notes"),
        [("s3", "c")],
    )


def test_pivots_1000_evaluation_names_into_columns(spark, tmp_path):
    rows = [
        {
            "project": f"p{i % 3}",
            "span_id": f"s{i % 7}",
            "annotation_name": f"n{i}",
            "score": i,
        }
        for i in range(1000)
    ]
    rows.append({"project": "q", "span_id": "s", "annotation_name": "z", "label": "x"})
    tables = write_tables(tmp_path, feedback=rows)
    cells_df = pivot_evaluations(spark, tables.folder, tmp_path / "out")
    assert_same_rows(cells_df, tables.sql(sql_for("pivot_evaluations")))
    expected = {
        "project",
        "span_id",
        "eval.z.label",
        *(f"eval.n{i}.score" for i in range(1000)),
    }
    assert (
        set(spark.read.parquet(f"{tmp_path}/out/evaluations", mergeSchema=True).columns)
        == expected
    )


def test_evaluation_merge_is_idempotent(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned_table, "COMPACT_EVERY", 2)
    feedback_df = SourceTables(spark, awkward.folder)["feedback"]
    store = EvaluationStore(spark, tmp_path)
    store.merge(feedback_df.where("ord > 600"))
    store.merge(feedback_df.where("ord <= 600"))
    merged_rows = collect_rows(store.read().drop("action"))
    assert_same_rows(
        merged_rows,
        awkward.sql(sql_for("merge_new_evaluations")).drop_columns("action"),
    )
    store.merge(feedback_df.where("ord <= 600"))
    assert_same_rows(store.read(), [(*row, "unchanged") for row in merged_rows])


@pytest.fixture
def waiting(spark):
    """Return annotations and span readiness for four spans: at the age limit, just past it, indexed tomorrow and missing."""
    rows = [
        {
            "span_id": span_id,
            "annotation_name": "n",
            "annotator_kind": "HUMAN",
            "label": "x",
        }
        for span_id in ("edge", "old", "late", "lost")
    ]
    start_times = {
        "edge": NOW - 31 * DAY,
        "old": NOW - 31 * DAY - timedelta(microseconds=1),
        "late": NOW,
    }
    spans_df = make_dataframe(
        spark,
        "spans",
        [{"span_id": span_id, "start_time": ts} for span_id, ts in start_times.items()],
    )
    index_times = {"edge": NOW, "old": NOW, "late": NOW + DAY}
    target_df = make_dataframe(
        spark,
        "target_spans",
        [{"span_id": span_id, "indexed_at": ts} for span_id, ts in index_times.items()],
    )
    return make_dataframe(spark, "feedback", rows), get_span_readiness(
        spans_df, target_df
    )


def test_pending_annotations_are_stored_and_loaded_on_retry(spark, waiting, tmp_path):
    feedback_df, readiness_df = waiting

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    load_annotations(
        feedback.clean_annotations(feedback.group_annotations_by_span(feedback_df)),
        readiness_df,
        NOW,
        tmp_path / "first",
    )
    assert_same_rows(
        read_output("first/report").select("project", "loaded", "pending", "expired"),
        [("p", 1, 2, 1)],
    )
    assert_same_rows(
        read_output("first/annotations").select("span_id", "`annotation.n.label`"),
        [("edge", "x")],
    )
    retried_df = load_annotations(
        read_output("first/pending"), readiness_df, NOW + DAY, tmp_path / "second"
    )
    assert_same_rows(
        retried_df.select("span_id", "outcome"),
        [("late", "loaded"), ("lost", "pending")],
    )


def test_long_notes_are_preserved_and_oversized_notes_fail_only_their_span(
    spark, waiting, tmp_path, monkeypatch
):
    monkeypatch.setattr(feedback, "MAX_CELL_BYTES", 80 * 2**20)
    feedback_df, readiness_df = waiting
    note_count_expr = "CASE span_id WHEN 'edge' THEN 70 WHEN 'late' THEN 90 ELSE 1 END"
    long_notes_df = feedback_df.selectExpr(
        "* EXCEPT (ord, explanation)",
        f"explode(sequence(1L, {note_count_expr})) AS ord",
        f"repeat('x', {2**20}) AS explanation",
    )
    outcomes_df = load_feedback(long_notes_df, readiness_df, NOW, tmp_path).select(
        "span_id", "outcome"
    )
    assert_same_rows(
        outcomes_df,
        [
            ("edge", "loaded"),
            ("old", "expired"),
            ("late", "failed"),
            ("lost", "pending"),
        ],
    )
    note_lengths_df = spark.read.parquet(f"{tmp_path}/annotations").selectExpr(
        "span_id", "length(`annotation.notes`)"
    )
    assert_same_rows(note_lengths_df, [("edge", 70 * 2**20 + 69 * len(" | "))])


def test_interrupted_or_repeated_run_does_not_release_duplicates(
    spark, waiting, tmp_path, monkeypatch
):
    queue = AnnotationQueue(spark, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(queue.pending, "replace", lambda *_args: None)
        queue.run(*waiting, NOW)
    with pytest.raises(RuntimeError, match="interrupted"):
        queue.run(*waiting, NOW + DAY)
    for as_of in (NOW, NOW, NOW + DAY, NOW + DAY, NOW):
        queue.run(*waiting, as_of)
    expected = [
        ("edge", "released", 1, NOW),
        ("old", "expired", 1, NOW),
        ("late", "released", 2, NOW + DAY),
        ("lost", "pending", 2, None),
    ]
    assert_same_rows(
        queue.rows().select("span_id", "outcome", "attempts", "settled_at"), expected
    )
