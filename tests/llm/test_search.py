"""Test ranked search against exhaustive scoring."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from spanlake.llm import queries
from spanlake.llm.max_score import Intersection, Postings, Shard, search_top_k
from spanlake.llm.search import SearchIndex
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows


def make_items_df(spark, rows):
    return make_documents_df(spark, rows).toDF("item_id", "text")


def test_query_matches_reference_sql(spark, sample, sql_rows):
    assert_same_rows(
        queries.benchmark_matches(spark, sample.folder), sql_rows("benchmark_matches")
    )


@pytest.mark.parametrize("seed", range(3))
def test_max_score_pruning_preserves_hits_and_ties(seed):
    rng = np.random.default_rng(seed)
    for _ in range(150):
        impacts = rng.integers(1, 4, (8, 60), np.uint32) * (
            rng.random((8, 60)) < rng.random((8, 1)) ** 2
        )
        term_impacts = {str(term): row for term, row in enumerate(impacts) if row.any()}
        postings = {
            term: Postings(np.flatnonzero(row), row[row > 0], int(row.max()))
            for term, row in term_impacts.items()
        }
        pairs = {term: {} for term in term_impacts}
        for term, other_term in (
            (a, b)
            for a in term_impacts
            for b in term_impacts
            if a < b and rng.random() < 0.5
        ):
            common_docs = np.flatnonzero(term_impacts[term] * term_impacts[other_term])
            intersection = Intersection(
                common_docs,
                int(
                    (term_impacts[term] + term_impacts[other_term])[common_docs].max(
                        initial=0
                    )
                ),
            )
            pairs[term][other_term] = pairs[other_term][term] = intersection
        weights = {term: int(rng.integers(1, 5)) for term in term_impacts}
        k = int(rng.integers(1, 8))
        min_score = int(rng.integers(1, 20))

        scores = sum(
            weight * term_impacts[term].astype(int) for term, weight in weights.items()
        )
        expected = np.flatnonzero(scores >= max(min_score, np.sort(scores)[-k]))
        hits = search_top_k(Shard(60, postings, pairs), weights, k, min_score)
        assert (hits.docs.tolist(), hits.scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


def test_pair_bounds_prune_more_postings_without_changing_results(spark, tmp_path):
    rng = random.Random(1)
    words = [f"w{rank}" for rank in range(3000)]
    zipf_weights = [1 / (rank + 1) for rank in range(3000)]
    texts = {
        doc_id: " ".join(rng.choices(words, zipf_weights, k=rng.randint(5, 80)))
        for doc_id in range(1500)
    }
    logged, unseen = (
        {item_id: " ".join(rng.choices(words, zipf_weights, k=12)) for item_id in ids}
        for ids in (range(20), [50, 51])
    )
    expected = list(brute_force.rank_search_hits(texts, logged | unseen, 5))
    postings_read = {}
    for name, query_log in (("plain", None), ("paired", make_items_df(spark, logged))):
        SearchIndex.build(
            make_documents_df(spark, texts),
            tmp_path / name,
            query_log,
            shard_bytes=20_000,
        )
        postings_read[name] = spark.sparkContext.accumulator(0)
        hits = SearchIndex(spark, tmp_path / name).search(
            make_items_df(spark, logged | unseen), 5, 100, postings_read[name]
        )
        assert_same_rows(hits, expected)
    query_terms = [set(item.split()) for item in (logged | unseen).values()]
    total_postings = sum(
        len(terms & set(text.split()))
        for terms in query_terms
        for text in texts.values()
    )
    assert (
        postings_read["paired"].value
        < 0.9 * postings_read["plain"].value
        < 0.5 * total_postings
    )


def test_small_search_reads_only_parquet_pages_for_query_terms(spark, tmp_path):
    rng = random.Random(3)
    words = [f"w{number:05d}" for number in range(10_000)]
    texts = {doc_id: " ".join(rng.choices(words, k=100)) for doc_id in range(1000)}
    index = SearchIndex.build(make_documents_df(spark, texts).coalesce(1), tmp_path)
    for num_terms in (200, 201):
        items = {1: " ".join(rng.sample(words, num_terms))}
        assert_same_rows(
            index.search(make_items_df(spark, items)),
            list(brute_force.rank_search_hits(texts, items)),
        )

    # Deliberately corrupt the middle of the stored posting lists so that a full scan would fail.
    (path,) = tmp_path.glob("postings/*.parquet")
    content = bytearray(path.read_bytes())
    column_chunk = pq.read_metadata(path).row_group(0).column(4)
    tenth = column_chunk.total_compressed_size // 10
    content[
        column_chunk.data_page_offset
        + tenth : column_chunk.data_page_offset
        + 9 * tenth
    ] = (b"\xff" * 8 * tenth)
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises((OSError, ValueError)):
        pq.read_table(path, columns=["docs"])
    items = {1: "w00003 w00400 w09999", 2: "w09700 unknown"}
    assert_same_rows(
        index.search(make_items_df(spark, items)),
        list(brute_force.rank_search_hits(texts, items)),
    )


def test_edge_case_rows_ties_and_column_name_collisions(spark, tmp_path):
    duplicates = {doc_id: "the same 7 words in a row" for doc_id in range(100, 130)}
    items = {
        1: generate_text(1, 9),
        2: "",
        3: None,
        4: "SAME same 7",
        5: "ΟΔΟΣ οδοσ x-größe",
        6: "unknown",
        7: generate_text(4, 9000),
    }
    items_df = with_clashing_columns(
        make_items_df(spark, [*items.items(), (4, "SAME same 7"), (None, "x")])
    )
    index = SearchIndex.build(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates.items()], clashing=True),
        tmp_path,
        items_df,
    )
    assert_same_rows(
        index.search(items_df),
        list(brute_force.rank_search_hits(EDGE_CASE_TEXTS | duplicates, items)),
    )
    assert index.search(make_items_df(spark, {})).isEmpty()


def test_extended_index_ranking_matches_full_rebuild(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{rank}" for rank in range(40)]
    short_texts = {
        doc_id: " ".join(rng.choices(words, k=rng.choice([3, 6, 90])))
        for doc_id in range(400)
    } | {400: ""}
    # These raise the average document length, pushing the first batch's impacts above its stored pair bounds.
    long_texts = {
        doc_id: " ".join(rng.choices(words, k=3)) + " filler" * 5000
        for doc_id in range(400, 440)
    }
    items = {
        item_id: " ".join(rng.choices(words, k=rng.randint(2, 6)))
        for item_id in range(150)
    }
    items_df = make_items_df(spark, items)
    base_index = SearchIndex.build(
        make_documents_df(spark, short_texts),
        tmp_path / "first",
        items_df,
        shard_bytes=2000,
    )
    extended_index = base_index.extended(
        make_documents_df(
            spark, long_texts | {7: "w1 has an indexed id"}, clashing=True
        ),
        tmp_path / "second",
        items_df,
    )
    extended_index.extended(make_documents_df(spark, {}), tmp_path / "third")
    hits = SearchIndex(spark, tmp_path / "third").search(items_df, 3)
    assert_same_rows(
        hits, list(brute_force.rank_search_hits(short_texts | long_texts, items, 3))
    )
    assert_same_rows(
        base_index.search(items_df, 3),
        list(brute_force.rank_search_hits(short_texts, items, 3)),
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "?!"}])
def test_index_without_terms_returns_no_hits(spark, tmp_path, texts):
    items_df = make_items_df(spark, {1: "anything"})
    assert (
        SearchIndex.build(make_documents_df(spark, texts), tmp_path, items_df)
        .search(items_df)
        .isEmpty()
    )
