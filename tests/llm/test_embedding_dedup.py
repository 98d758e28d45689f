import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spanlake.llm import embedding_dedup, queries
from spanlake.llm.banding import (
    Banding,
    orthogonal_component,
    band_keys,
    choose_bands,
    mean_direction,
)
from spanlake.llm.embedding_dedup import Quantiser, link_embeddings
from tests.llm.brute_force import summarize_components
from tests.llm.documents import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(ids, vectors):
    left, right = np.nonzero(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95, 1)
    )
    return summarize_components(ids, [(ids[a], ids[b]) for a, b in zip(left, right)])


def test_query_matches_brute_force(spark, sample):
    table = pq.read_table(f"{sample.folder}/embeddings.parquet").to_pydict()
    vectors = np.array([vector or [math.nan] * 64 for vector in table["embedding"]])
    actual = queries.embedding_links(spark, sample.folder).collect()
    assert sorted(map(tuple, actual)) == brute_force_components(
        table["vec_id"], vectors
    )


def make_correlated_vectors(count, rng):
    """Generate unit vectors with a pairwise cosine similarity of about 0.7."""
    return make_vectors_at_cosine(
        normalize_vectors(np.ones((count, 64))), math.sqrt(0.7), rng
    )


def test_query_finds_near_duplicates_among_correlated_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = make_correlated_vectors(4000, rng)
    vectors = np.vstack(
        [
            vectors,
            make_vectors_at_cosine(
                vectors[:600], rng.uniform(0.945, 0.97, (600, 1)), rng
            ),
        ]
    )
    pq.write_table(
        pa.table({"vec_id": range(4600), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    actual = sorted(map(tuple, queries.embedding_links(spark, tmp_path).collect()))
    assert (
        actual == brute_force_components(range(4600), vectors)
        and sum(row[1] for row in actual) > 800
    )


def test_bucket_size_stays_bounded_for_correlated_vectors():
    for count in (10_000, 80_000):
        vectors = make_correlated_vectors(count, np.random.default_rng(4))
        signs = Quantiser().signs
        banding = Banding.fit(vectors[:1024], signs, count, 0.95, 0.9999, 512)
        centred, _ = orthogonal_component(vectors, mean_direction(vectors[:1024]))
        keys = band_keys(
            banding.bands[: banding.centred],
            np.hstack([signs(vectors), signs(centred)]),
        )
        assert (
            np.mean(
                [
                    (np.unique(band, return_counts=True)[1] ** 2).sum() / count
                    for band in keys.T
                ]
            )
            < 800
        )


def test_centred_bands_preserve_recall_at_any_angle_to_mean_direction(spark):
    rng = np.random.default_rng(6)
    near_axis = make_vectors_at_cosine(
        normalize_vectors(np.ones((120, 64))),
        rng.uniform(0.85, 1, (120, 1)) * rng.choice([1, -1], (120, 1)),
        rng,
    )
    vectors = np.vstack([near_axis, make_correlated_vectors(4000, rng)])
    vectors = np.vstack([vectors, make_vectors_at_cosine(vectors[:600], 0.9501, rng)])
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": range(4720), "embedding": list(vectors)})
    )
    actual = link_embeddings(embeddings, chunk_rows=128).collect()
    assert Banding.fit(vectors[::5], Quantiser().signs, 4720, 0.95, 0.9999, 64).centred
    assert sorted(map(tuple, actual)) == brute_force_components(range(4720), vectors)


@pytest.mark.parametrize("table_size", [10**6, 10**9])
def test_long_bands_preserve_recall_on_synthetic_pairs(table_size):
    rng = np.random.default_rng(5)
    bands = choose_bands(table_size, 0.95, 0.9999, 512)
    false_negatives = 0
    for _ in range(10):
        vectors = normalize_vectors(rng.standard_normal((2000, 64)))
        left_keys, right_keys = (
            band_keys(bands, Quantiser().signs(side))
            for side in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
        )
        false_negatives += (left_keys != right_keys).all(axis=1).sum()
    assert false_negatives <= 8


def test_finds_near_duplicates_around_threshold_and_in_large_cluster(spark):
    rng = np.random.default_rng(0)
    unrelated = normalize_vectors(rng.standard_normal((600, 64)))
    cluster = make_vectors_at_cosine(
        unrelated[:1].repeat(500, axis=0), rng.uniform(0.95, 0.999, (500, 1)), rng
    )
    borderline = 3 * make_vectors_at_cosine(
        unrelated, rng.uniform(0.945, 0.955, (600, 1)), rng
    )
    vectors = np.vstack(
        [unrelated, borderline, cluster, cluster[:2].repeat(50, axis=0)]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    actual = link_embeddings(embeddings, chunk_rows=128)
    assert sorted(map(tuple, actual.collect())) == brute_force_components(ids, vectors)


def test_dense_cluster_is_counted_without_all_pairs_comparison(spark, monkeypatch):
    num_comparisons = spark.sparkContext.accumulator(0)
    original_cosines = embedding_dedup._cosines

    def spy_cosines(vectors, left, right):
        num_comparisons.add(len(left))
        return original_cosines(vectors, left, right)

    monkeypatch.setattr(embedding_dedup, "_cosines", spy_cosines)
    rng = np.random.default_rng(2)
    unrelated = normalize_vectors(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            unrelated[1:],
            make_vectors_at_cosine(unrelated[:1].repeat(1001, axis=0), 0.998, rng),
        ]
    )
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    actual = link_embeddings(embeddings, chunk_rows=256).where("n_links > 0").collect()
    assert sorted(map(tuple, actual)) == [
        (vec_id, 1000, 1999, vec_id == 1999) for vec_id in range(1999, 3000)
    ]
    assert num_comparisons.value <= 3000


@pytest.mark.parametrize("dimensions", [64, 300])
@pytest.mark.parametrize("cosine", [0.0, 0.95])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimensions, cosine):
    rng, z_scores = np.random.default_rng(1), []
    for quantiser in map(Quantiser, range(8)):
        left = normalize_vectors(rng.standard_normal((400, dimensions)))
        encoded = (
            quantiser.encode(vectors)
            for vectors in (left, make_vectors_at_cosine(left, cosine, rng))
        )
        restored = (
            quantiser.restore(*codes, dimensions, side)
            for side, codes in enumerate(encoded)
        )
        (first, first_errors), (second, second_errors) = restored
        deviation = quantiser.deviation(
            first_errors, second_errors, dimensions, cosine
        ).diagonal()
        z_scores += list(((first * second).sum(axis=1) - cosine) / deviation)
    assert (
        abs(np.mean(z_scores)) < 0.07
        and 0.5 < np.std(z_scores) < 1.05
        and np.abs(z_scores).max() < 4.5
    )


def test_band_length_and_count_grow_with_table_size():
    small, large = (choose_bands(size, 0.95, 0.9999, 512) for size in (10**4, 10**9))
    assert (
        small.shape[1] == 5 and large.shape[1] == 21 and len(small) < len(large) < 250
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-320, 1e-320]),
    ]
    rows += [
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (25, [-5.0, 0.0]),
        (25, [2.0, 2.1]),
        (None, [1.0, 1.0]),
    ]
    actual = link_embeddings(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2))
    ).collect()
    expected_pairs = [(20, 21), (20, 22), (20, 25), (21, 22), (21, 25), (22, 25)]
    assert sorted(map(tuple, actual)) == summarize_components(
        [*range(12), *range(20, 26)], expected_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        link_embeddings(spark.createDataFrame([], SCHEMA).coalesce(1)).collect() == []
    )
