"""Test importance resampling against zlib and a row-by-row reference implementation."""

import zlib
from dataclasses import astuple

import numpy as np
import pytest

from spanlake.llm import queries
from spanlake.llm.prefix_crc import PrefixCrcs, CrcShifter
from spanlake.llm.resampling import ImportanceModel, Resampler
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.support.tables import assert_same_rows


def test_query_matches_reference_sql(spark, sample, sql_rows):
    assert_same_rows(
        queries.importance_weights(spark, sample.folder), sql_rows("importance_weights")
    )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 4096, 300_001])
def test_range_crc_from_prefix_crcs_matches_zlib(size):
    rng = np.random.default_rng(size)
    content = rng.integers(0, 256, size, np.uint8)
    starts, ends = np.hstack(
        [
            np.sort(rng.integers(0, size + 1, (2, 200)), axis=0),
            [[0, size], [size, size]],
        ]
    )
    prefix_crcs = PrefixCrcs(content, CrcShifter())
    crcs = prefix_crcs.between(
        prefix_crcs.prefixes(starts), prefix_crcs.prefixes(ends), ends - starts
    )
    assert crcs.tolist() == [
        zlib.crc32(content[start:end]) for start, end in zip(starts, ends)
    ]


@pytest.mark.parametrize(
    "resampler", [Resampler(3, 70_000, 60, 1, 5), Resampler(1, 7, 100, 0)]
)
def test_edge_case_rows_and_column_name_collisions(spark, resampler):
    targets = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, "K 12½ x"),
        (2, None),
        (3, ""),
    ]
    weights_df = resampler.weigh(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True),
        make_documents_df(spark, targets, clashing=True),
    )
    assert_same_rows(
        weights_df,
        brute_force.compute_importance_scores(
            EDGE_CASE_TEXTS, [text for _, text in targets], *astuple(resampler)
        ),
    )


def test_score_ties_are_broken_by_id_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = dict.fromkeys(range(900), "one text")
    resampler = Resampler(percent=90, min_words=2)
    expected = brute_force.compute_importance_scores(texts, [], *astuple(resampler))
    assert len({score for *_, score, _ in expected}) < len(texts)
    assert_same_rows(
        resampler.weigh(make_documents_df(spark, texts), make_documents_df(spark, {})),
        expected,
    )


def test_sampled_documents_resemble_target_and_preserve_columns(spark):
    texts = {
        doc_id: generate_text(doc_id, 30) + " lemma proof" * 8 * (doc_id % 10 == 3)
        for doc_id in range(100)
    }
    docs = make_documents_df(spark, texts, clashing=True)
    sampled_df = Resampler().draw(
        docs, make_documents_df(spark, {1: "Lemma. Proof. " * 2000})
    )
    assert sampled_df.columns == docs.columns
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(3, 100, 10))


def test_streaming_scores_from_saved_incremental_model_match_brute_force(
    spark, tmp_path
):
    resampler = Resampler(buckets=500, seed=7)
    target_text = generate_text(1, 50)
    first_batch, second_batch = (
        [row for row in EDGE_CASE_ROWS if (row[0] == 5) == is_second_batch]
        for is_second_batch in (False, True)
    )
    model = resampler.fit(
        make_documents_df(spark, first_batch, clashing=True),
        make_documents_df(spark, {1: target_text}),
    )
    model.extended(make_documents_df(spark, second_batch)).extended(
        make_documents_df(spark, {})
    ).save(spark, tmp_path / "model")

    source_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS.items(), (None, None)], clashing=True
    )
    source_df.write.parquet(f"{tmp_path}/docs")
    stream = spark.readStream.schema(source_df.schema).parquet(f"{tmp_path}/docs")
    writer = (
        ImportanceModel.load(spark, tmp_path / "model")
        .score(stream)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        f"{tmp_path}/scores", "parquet", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    expected = [
        row[:4]
        for row in brute_force.compute_importance_scores(
            EDGE_CASE_TEXTS, [target_text], *astuple(resampler)
        )
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores").drop("n_words"),
        [*expected, (None, 0, 0, None)],
    )


def test_empty_input(spark):
    assert (
        Resampler()
        .draw(make_documents_df(spark, {}), make_documents_df(spark, {1: "target"}))
        .isEmpty()
    )
