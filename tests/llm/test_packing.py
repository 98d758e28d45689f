import random
from collections import defaultdict
from itertools import accumulate
from types import SimpleNamespace

import numpy as np

from spanlake.llm import packing, queries
from spanlake.llm.token_store import read_token_store, write_token_store
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)

LINEAR_COSTS = {8: 8, 16: 16, 32: 32}


def validate_plan_and_get_fill_ratio(plan, lengths, costs=packing.COSTS):
    """Assert that every token is packed exactly once and return the fraction of non-padding positions."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in plan:
        by_document[chunk.doc_id].append((chunk.doc_start, chunk.n_tokens))
        by_sequence[chunk.sequence_id].append(
            (chunk.position, chunk.n_tokens, chunk.sequence_length)
        )
    max_length = max(costs)
    expected_chunks = {
        key: [
            (offset, min(max_length, size - offset))
            for offset in range(0, size, max_length)
        ]
        for key, size in lengths.items()
    }
    assert {
        key: sorted(chunks) for key, chunks in by_document.items()
    } == expected_chunks
    for chunks in by_sequence.values():
        positions, sizes, capacities = zip(*sorted(chunks))
        assert list(positions) == list(accumulate(sizes, initial=0))[:-1]
        assert set(capacities) == {
            min(length for length in costs if length >= sum(sizes))
        }
    return sum(lengths.values()) / sum(chunks[0][2] for chunks in by_sequence.values())


def count_tokens(tokenizer, texts):
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {key: len(encoding) + 1 for key, encoding in zip(texts, encoded)}


def validate_sequences_and_get_fill_ratio(
    sequences, tokenizer, texts, pad_id, costs=packing.COSTS
):
    """Assert that sequences are a valid packing of the reference token IDs plus padding; return the fill ratio."""
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    tokens_by_doc = {
        key: [*encoding.ids, queries.END_ID] for key, encoding in zip(texts, encoded)
    }
    plan = []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert set(ids[row.n_tokens :]) <= {pad_id}
        for key, doc_start, start, end in zip(
            row.doc_ids, row.doc_starts, row.starts, [*row.starts[1:], row.n_tokens]
        ):
            assert (
                ids[start:end]
                == tokens_by_doc[key][doc_start : doc_start + end - start]
            )
            placement = {
                "sequence_id": row.sequence_id,
                "sequence_length": len(ids),
                "position": start,
            }
            plan.append(
                SimpleNamespace(
                    doc_id=key, doc_start=doc_start, n_tokens=end - start, **placement
                )
            )
    return validate_plan_and_get_fill_ratio(
        plan, {key: len(tokens) for key, tokens in tokens_by_doc.items()}, costs
    )


def test_best_fit_matches_brute_force_on_random_sizes_and_costs():
    rng = random.Random(1)
    for _ in range(500):
        costs = {
            length: rng.randint(1, 2 * length)
            for length in rng.sample(range(4, 60), rng.randint(1, 4))
        }
        sizes = sorted(
            (rng.randint(1, rng.choice(list(costs))) for _ in range(rng.randrange(40))),
            reverse=True,
        )
        assert packing.pack_best_fit(sizes, costs) == brute_force.best_fit(sizes, costs)


def test_builds_sequences_from_edge_case_rows_across_many_groups(
    spark, tokenizer, tokenizer_file
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    sequences = packing.build_training_sequences(
        docs, tokenizer_file, queries.END_ID, 70_000, LINEAR_COSTS, group_bytes=50_000
    )
    assert (
        validate_sequences_and_get_fill_ratio(
            sequences.collect(), tokenizer, EDGE_CASE_TEXTS, 70_000, LINEAR_COSTS
        )
        > 0.99
    )


def test_best_fit_minimizes_remaining_capacity():
    assert packing.pack_best_fit([12, 10, 6, 4], {16: 16}) == (
        [0, 1, 1, 0],
        [0, 0, 10, 12],
        [16, 16],
    )


def test_new_sequence_length_is_chosen_by_cost():
    assert packing.pack_best_fit([8] * 4, {8: 10, 32: 33}).lengths == [32]
    assert packing.pack_best_fit([8] * 4, {8: 10, 32: 50}).lengths == [8] * 4
    assert packing.pack_best_fit([11, 11, 10], LINEAR_COSTS).lengths == [32]


def test_underfilled_sequence_is_downsized():
    assert packing.pack_best_fit([9, 6, 6, 6], {15: 15, 20: 17}) == (
        [0, 0, 1, 1],
        [0, 9, 0, 6],
        [15, 15],
    )


def test_query_packs_every_token_with_little_padding(
    spark, sample, sample_texts, tokenizer
):
    plan = queries.packed_sequences(spark, sample.folder).collect()
    assert (
        validate_plan_and_get_fill_ratio(plan, count_tokens(tokenizer, sample_texts))
        > 0.99
    )
    assert len({chunk.sequence_length for chunk in plan}) > 2


def test_multi_group_plan_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = {key: rng.choice([5, rng.randint(1, 100)]) for key in range(600)}
    lengths_df = spark.createDataFrame(
        [*lengths.items(), (-1, 0), (-2, None)], "doc_id long, n_tokens int"
    )
    first, second = (
        sorted(
            packing.pack_lengths(lengths_df.repartition(n), LINEAR_COSTS, 100).collect()
        )
        for n in (1, 5)
    )
    assert first == second
    assert validate_plan_and_get_fill_ratio(first, lengths, LINEAR_COSTS) > 0.95


def test_fills_sequences_from_token_store(spark, tokenizer, tokenizer_file, tmp_path):
    texts = {key: generate_text(key, key) for key in range(30)}
    write_token_store(
        make_documents_df(spark, texts), str(tmp_path), tokenizer_file, end_id=2
    )
    plan = packing.pack_documents(
        make_documents_df(spark, texts), tokenizer_file, LINEAR_COSTS
    )
    expected = {}
    for chunk in sorted(plan.collect(), key=lambda chunk: chunk.position):
        starts, ids = expected.setdefault(
            chunk.sequence_id, ([], [70_000] * chunk.sequence_length)
        )
        tokens = [*tokenizer.encode(texts[chunk.doc_id]).ids, 2]
        ids[chunk.position : chunk.position + chunk.n_tokens] = tokens[
            chunk.doc_start :
        ][: chunk.n_tokens]
        starts.append(chunk.position)
    sequences = packing.fill_sequences(
        plan, read_token_store(spark, str(tmp_path)), pad_id=70_000
    ).collect()
    assert {
        row.sequence_id: (row.starts, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    } == expected


def test_edge_case_rows_and_empty_input(spark, tokenizer, tokenizer_file):
    plan = packing.pack_documents(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True), tokenizer_file
    ).collect()
    validate_plan_and_get_fill_ratio(plan, count_tokens(tokenizer, EDGE_CASE_TEXTS))
    assert (
        packing.pack_documents(make_documents_df(spark, []), tokenizer_file).collect()
        == []
    )
