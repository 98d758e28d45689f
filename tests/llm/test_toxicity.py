"""Test toxicity scores against brute-force nearest-neighbour search and held-out labels. The insults are synthetic."""

import math
import random
import subprocess
import sys

import numpy as np
import pyarrow.parquet as pq
import pytest

from spanlake.llm import queries, toxicity
from spanlake.llm.arrays import lengths_to_offsets
from spanlake.llm.block_max import DECIMALS, BlockMaxIndex, SparseVectors
from spanlake.llm.toxicity import TrainingConfig, ToxicityModel
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

INSULTS = [f"zug{letter}" for letter in "abcdefgh"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def corpus():
    """Return texts and labels by doc ID. All texts with an insult are toxic, as are about half of those with `blorp`."""
    rng, texts, labels = random.Random(2), {}, {}
    for doc_id in range(2400):
        draw = rng.random()
        injected_terms = (
            rng.choices(INSULTS, k=rng.randint(1, 5))
            if draw < 0.12
            else ["blorp"] * (draw < 0.22)
        )
        texts[doc_id] = generate_text(doc_id, 30) + " ".join(injected_terms).title()
        labels[doc_id] = int(draw < 0.17)
    return texts, labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    texts, labels = corpus
    return ToxicityModel.fit(
        make_documents_df(spark, texts),
        make_labels_df(spark, list(labels.items())[:1600]),
    )


def test_query_meets_recall_and_false_positive_thresholds_on_held_out_documents(
    spark, sample, sample_texts
):
    rows = queries.toxicity_scores(spark, sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    label_columns = pq.read_table(f"{sample.folder}/labels.parquet").to_pydict()
    labels = dict(zip(label_columns["doc_id"], label_columns["toxic"]))
    held_out_rows = [row for row in rows if row.held_out]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out_rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.03 and np.mean(toxic_preds) > 0.6


@pytest.mark.parametrize("count", [1, 7])
def test_block_max_pruning_preserves_exact_neighbours_and_ties(count):
    rng = np.random.default_rng(count)
    dense = rng.integers(1, 3, (4300, 40)) * (rng.random((4300, 40)) < 0.06)
    vectors = SparseVectors(
        lengths_to_offsets((dense > 0).sum(1)), dense.nonzero()[1], dense[dense > 0]
    ).scaled(np.ones(40))
    index = BlockMaxIndex(vectors.take(np.arange(4000)), 40)
    actual = index.nearest(vectors.take(np.arange(4000, 4300)), count)

    unit_vectors = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    expected = [
        (query_idx, vector_idx, cosines[vector_idx])
        for query_idx, cosines in enumerate(
            (unit_vectors[4000:] @ unit_vectors[:4000].T).round(DECIMALS)
        )
        for vector_idx in np.argsort(-cosines, kind="stable")[:count]
        if cosines[vector_idx]
    ]
    assert list(zip(*actual)) == expected
    assert (
        index.postings_read
        < 0.7 * ((dense[4000:] > 0) * (dense[:4000] > 0).sum(0)).sum()
    )


def test_evidence_lists_nearest_examples_by_tf_idf_cosine_similarity(
    spark, corpus, model
):
    texts, labels = corpus
    term_sets = [set(brute_force.terms(text)) for text in texts.values()]
    idf = {
        term: 1 + math.log(2401 / (1 + sum(term in terms for terms in term_sets)))
        for term in model.markers
    }
    assert (
        model.markers == pytest.approx(idf)
        and {*INSULTS, "blorp"} <= idf.keys()
        and len(idf) < 12
    )

    vectors = {doc_id: brute_force.tf_idf(text, idf) for doc_id, text in texts.items()}
    examples = {doc_id: vectors[doc_id] for doc_id in range(1600) if vectors[doc_id]}
    for row in model.score(make_documents_df(spark, texts)).collect():
        query = vectors[row.doc_id]
        cosines = {
            doc_id: sum(query[term] * example.get(term, 0) for term in query)
            for doc_id, example in examples.items()
        }
        nearest_ids = sorted(
            filter(cosines.get, cosines),
            key=lambda doc_id: (-round(cosines[doc_id], DECIMALS), doc_id),
        )[:15]
        assert list(map(tuple, row.evidence)) == [
            (doc_id, labels[doc_id], pytest.approx(cosines[doc_id]))
            for doc_id in nearest_ids
        ]
        assert set(row.markers) == query.keys()


def test_held_out_scores_are_calibrated(spark, corpus, model):
    texts, labels = corpus
    scores = dict(
        model.score(make_documents_df(spark, texts))
        .where("doc_id >= 1600")
        .select("doc_id", "score")
        .collect()
    )
    for substring, toxic_rate in (
        ("Zug", 1),
        ("Blorp", 0.5),
        (" ", np.mean([labels[doc_id] for doc_id in scores])),
    ):
        mean_score = np.mean(
            [score for doc_id, score in scores.items() if substring in texts[doc_id]]
        )
        assert mean_score == pytest.approx(toxic_rate, rel=0.2)


def test_broadcast_model_unpickles_without_package_installed(spark, model, tmp_path):
    script = "import pickle, sys; print(*pickle.load(sys.stdin.buffer).markers)"
    pickled_model = toxicity._broadcast_with_code(spark, model).value
    stdout = subprocess.check_output(
        [sys.executable, "-I", "-c", script], input=pickled_model, cwd=tmp_path
    )
    assert stdout.decode().split() == list(model.markers)


def test_loaded_model_streaming_scores_match_fitted_model_batch_scores(
    spark, corpus, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model [1]")
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model [1]")
    docs_df = make_documents_df(spark, corpus[0])
    docs_df.write.parquet(f"{tmp_path}/docs")
    scores_df = loaded_model.score(
        spark.readStream.schema(docs_df.schema).parquet(f"{tmp_path}/docs")
    )
    writer = scores_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/scores").awaitTermination()
    assert sorted(spark.read.parquet(f"{tmp_path}/scores").collect()) == sorted(
        model.score(docs_df).collect()
    )


def test_handles_edge_case_rows_labels_and_column_name_collisions(spark, corpus):
    texts, labels = (
        {doc_id + 100: value for doc_id, value in list(mapping.items())[:800]}
        for mapping in corpus
    )
    toxic_rows = [
        (20, generate_text(5, 50_000) + "zuga"),
        (None, "ZUGA!"),
        (21, "zuga"),
        (21, "zuga"),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *toxic_rows, *texts.items()], clashing=True
    )
    edge_case_labels = [
        (None, 1),
        (-4, 0),
        (0, None),
        (2, 7),
        (21, 0),
        (21, 1),
        (21, 1),
        (99, 1),
    ]
    fitted_model = ToxicityModel.fit(
        docs_df,
        with_clashing_columns(
            make_labels_df(spark, [*edge_case_labels, *labels.items()])
        ),
    )

    clean_results, toxic_results = (
        fitted_model.score(make_documents_df(spark, rows, clashing=True)).collect()
        for rows in (EDGE_CASE_ROWS[:4], toxic_rows)
    )
    assert [(row.score < 0.1, row.markers, row.evidence) for row in clean_results] == [
        (True, [], [])
    ] * 4
    assert len(toxic_results) == 4 and len({row.score for row in toxic_results}) == 1
    assert all(
        row.score > 0.9 and tuple(row.evidence[0]) == (21, True, 1)
        for row in toxic_results
    )
    assert (
        fitted_model.score(docs_df).count() == docs_df.count()
        and fitted_model.score(make_documents_df(spark, {})).isEmpty()
    )


def test_fit_respects_configured_size_limits(spark, corpus):
    texts, labels = corpus
    config = TrainingConfig(max_examples=900, max_postings=60, max_markers=5)
    fitted_model = ToxicityModel.fit(
        make_documents_df(spark, texts), make_labels_df(spark, labels.items()), config
    )
    num_postings = sum(
        len(set(brute_force.terms(texts[doc_id])) & set(fitted_model.terms))
        for doc_id in fitted_model.panel.ids
    )
    assert (
        len(fitted_model.terms) == 5
        and 55 < num_postings <= 60
        and len(fitted_model.panel.ids) < 900
    )


@pytest.mark.parametrize("texts", [{}, {1: "zuga", 2: None}])
def test_scores_are_zero_without_training_labels(spark, texts, tmp_path):
    docs_df = make_documents_df(spark, texts)
    fitted_model = ToxicityModel.fit(docs_df, make_labels_df(spark, []))
    fitted_model.save(spark, str(tmp_path))
    for empty_model in (fitted_model, ToxicityModel.load(spark, str(tmp_path))):
        assert [row.score for row in empty_model.score(docs_df).collect()] == [0] * len(
            texts
        )
