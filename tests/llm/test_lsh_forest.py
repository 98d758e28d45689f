import random

import numpy as np
import pyarrow as pa
import pytest

from spanlake.llm import lsh_forest, queries
from spanlake.llm.components import find_connected_components
from spanlake.llm.corpus import workspace
from spanlake.llm.lsh_forest import LshForest
from spanlake.llm.shingles import jaccard, minhash_signatures
from tests.llm.brute_force import summarize_components, shingle_set, find_similar_pairs
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def collect_links(df):
    return sorted(map(tuple, df.collect()))


def test_query_matches_brute_force(spark, sample, sample_texts):
    actual = collect_links(queries.near_duplicate_classes(spark, sample.folder))
    assert actual == summarize_components(
        sample_texts, find_similar_pairs(sample_texts)
    )


def test_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    words = [f"word{number}" for number in range(104)]
    boundary_texts = {
        20: " ".join(words),
        21: " ".join(words[:84]),
        22: " ".join(words[21:]),
    }
    boundary_texts |= {23: "Two  words", 24: "two\nWORDS", 25: ""}
    actual = collect_links(
        LshForest().link(
            make_documents_df(
                spark, [*EDGE_CASE_ROWS, *boundary_texts.items()], clashing=True
            )
        )
    )
    assert actual == summarize_components(
        EDGE_CASE_TEXTS | boundary_texts,
        find_similar_pairs(EDGE_CASE_TEXTS | boundary_texts),
    )
    assert [row[2] for row in actual if row[0] in boundary_texts] == [
        20,
        20,
        22,
        23,
        23,
        25,
    ]


def test_large_buckets_are_split_without_losing_links(spark):
    original = generate_text(0, 120)
    passage = generate_text(1, 60)
    texts = {key: apply_random_edits(original, key, key % 4) for key in range(240)}
    texts |= {
        key: passage + generate_text(key // 2, 25) + "x" * (key % 2)
        for key in range(240, 400)
    }
    forest = LshForest(crowd=8, chunk_rows=16)
    expected = summarize_components(texts, find_similar_pairs(texts))
    assert collect_links(forest.link(make_documents_df(spark, texts))) == expected
    assert collect_links(forest.classes(make_documents_df(spark, texts))) == [
        (key, *rest) for key, _, *rest in expected
    ]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts exact Jaccard comparisons."""
    pair_count = spark.sparkContext.accumulator(0)

    def counting_jaccard(texts, left, right, size):
        pair_count.add(len(left))
        return jaccard(texts, left, right, size)

    monkeypatch.setattr(lsh_forest, "jaccard", counting_jaccard)
    return pair_count


def test_sparse_cluster_is_deduplicated_without_all_pairs_comparison(spark, compared):
    original = generate_text(0, 200)
    texts = {key: apply_random_edits(original, key, 4) for key in range(1000)} | {
        1000: original,
        1001: generate_text(1, 200),
    }
    deduped_df = LshForest(chunk_rows=128).drop_near_duplicates(
        make_documents_df(spark, texts)
    )
    assert dict(deduped_df.collect()) == {key: texts[key] for key in (0, 1001)}
    assert compared.value < 2 * len(texts)


def test_sparse_cluster_without_original_needs_few_comparisons_per_document(
    spark, compared
):
    texts = {
        key: apply_random_edits(generate_text(0, 200), key, 3) for key in range(2000)
    }
    deduped_df = LshForest().drop_near_duplicates(make_documents_df(spark, texts))
    assert compared.value < 20 * len(texts)

    left, right = np.triu_indices(len(texts), 1)
    is_similar = jaccard(pa.array(texts.values()), left, right, 5) >= 0.8
    components = summarize_components(
        texts, list(zip(left[is_similar].tolist(), right[is_similar].tolist()))
    )
    assert is_similar.mean() < 0.1 and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [row[0] for row in components if row[3]]


def test_node_depth_matches_common_prefix_length_of_sorted_labels(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    texts = [
        apply_random_edits(generate_text(key // 3, 150), key, 2) for key in range(120)
    ]
    forest = LshForest()
    labels = minhash_signatures(pa.array(texts), 5, 256)[1].reshape(-1, 32, 8)
    prefix_lengths = (
        np.cumprod(labels[:, None] == labels[None], axis=3).sum(axis=3)
        * ~np.eye(120, dtype=bool)[..., None]
    )
    expected = np.where(
        (prefix_lengths >= 4).any(axis=1),
        np.where(prefix_lengths >= 4, prefix_lengths, 8).min(axis=1),
        0,
    )
    with workspace(spark, "test") as scratch:
        sketches = (
            make_documents_df(spark, enumerate(texts))
            .toDF("id", "payload")
            .mapInArrow(forest._sketch, lsh_forest._SKETCH_SCHEMA)
        )
        depths = np.array(
            [
                row.depths
                for row in forest._place(scratch.stage(sketches), scratch)
                .sort("id")
                .collect()
            ]
        )
    assert (
        set(depths.flat) == {0, 4, 5, 6, 7, 8}
        and ((depths > 0) == (expected > 0)).all()
    )
    assert (depths == expected).mean() > 0.98 and set(depths[depths != expected]) <= {4}


def test_dense_cluster_links_are_counted_without_all_pairs_comparison(spark, compared):
    links_df = LshForest(chunk_rows=32).link(
        make_documents_df(
            spark, {key: f"{generate_text(0, 150)} copy{key}" for key in range(1000)}
        )
    )
    assert collect_links(links_df) == [(key, 999, 0, key == 0) for key in range(1000)]
    assert compared.value == 1000


def test_prefixes_are_shortened_only_enough_to_meet_target_recall():
    forest = LshForest()
    depths = [
        forest.crowded_depth(num_crowded) for num_crowded in range(forest.trees + 1)
    ]
    assert (
        depths == sorted(depths, reverse=True)
        and forest.depth == depths[0] > depths[-1] > forest.min_depth
    )
    for num_crowded, depth in enumerate(depths):
        assert forest.recall_at(num_crowded, depth) >= forest.recall
        assert (
            depth == forest.depth
            or forest.recall_at(num_crowded, depth + 1) < forest.recall
        )
    with pytest.raises(ValueError, match="more trees"):
        LshForest(threshold=0.3)


def test_minhash_match_rate_estimates_exact_jaccard():
    originals = [generate_text(seed, 150) for seed in range(300)]
    texts = [*originals, *(apply_random_edits(text, 0, 3) for text in originals)]
    left, right = np.arange(300), np.arange(300, 600)
    exact = jaccard(pa.array(texts), left, right, 5)
    shingles = list(map(shingle_set, texts))
    assert exact.tolist() == [
        len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in zip(left, right)
    ]
    _, signatures = minhash_signatures(pa.array(texts), 5, 256)
    z_scores = ((signatures[left] == signatures[right]).mean(axis=1) - exact) / np.sqrt(
        exact * (1 - exact) / 256
    )
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    pairs = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(100, 200))]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "id long, anchor long"
    )
    with workspace(spark, "test") as scratch:
        actual = dict(find_connected_components(edges, scratch).collect())
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 1000], 100
    )


def test_empty_input(spark):
    assert LshForest().link(make_documents_df(spark, [])).collect() == []
    assert minhash_signatures(pa.array(["", " "]), 5, 8)[1].shape == (0, 8)
