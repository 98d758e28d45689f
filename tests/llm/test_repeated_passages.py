import random

import numpy as np
import pytest

from spanlake.llm import queries
from spanlake.llm.anchors import AnchorSelector
from spanlake.llm.corpus import workspace
from spanlake.llm.repeated_passages import remove_repeats, find_repeated_windows
from spanlake.llm.suffix_index import SuffixIndex
from tests.llm.brute_force import sha256, remove_repeated_passages
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)


def collect_by_id(df):
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    }


def test_query_matches_brute_force(spark, sample, sample_texts):
    expected = [
        (key, size, size - len(deduped), len(spans), sha256(deduped))
        for key, (size, spans, deduped) in remove_repeated_passages(
            sample_texts, 100
        ).items()
    ]
    assert (
        sorted(map(tuple, queries.removed_repeats(spark, sample.folder).collect()))
        == expected
    )


def test_edge_case_rows_and_repeats_at_minimum_length(spark):
    passage = "".join(random.Random(0).choices("bcdfghjklm", k=200))
    boundary_texts = {
        20: f"1{passage}1",
        21: f"2{passage[:99]}2",
        22: f"3{passage[50:150]}3",
    }
    boundary_texts |= {23: passage[:60], 24: passage[60:120]}
    actual = collect_by_id(
        remove_repeats(
            make_documents_df(
                spark, [*EDGE_CASE_ROWS, *boundary_texts.items()], clashing=True
            ),
            batches=3,
        )
    )
    assert actual == remove_repeated_passages(EDGE_CASE_TEXTS | boundary_texts, 100)
    assert [actual[key][1] for key in (8, *boundary_texts)] == [
        [(1, 3000)],
        [],
        [],
        [(1, 101)],
        [],
        [],
    ]


@pytest.mark.parametrize("min_bytes, group_pieces", [(12, 10**6), (16, 40), (1, 3)])
def test_removes_dense_repeats_with_and_without_hot_keys(
    spark, min_bytes, group_pieces
):
    rng = random.Random(min_bytes)
    texts = {
        key: "".join(rng.choices(["a", "ab", "é", "aaaaaaa"], k=rng.randint(0, 70)))
        for key in range(60)
    }
    result_df = remove_repeats(
        make_documents_df(spark, texts), min_bytes, batches=2, group_pieces=group_pieces
    )
    assert collect_by_id(result_df) == remove_repeated_passages(texts, min_bytes)


def test_each_window_has_one_anchor_and_anchors_are_sparse():
    content = np.frombuffer(generate_text(0, 80_000).encode(), np.uint8)
    groups = np.concatenate(
        list(
            AnchorSelector().groups(
                content, np.array([0]), np.array([len(content) - 99])
            )
        )
    )
    assert [*groups["start"], len(content) - 99] == [0, *groups["end"]]
    assert (groups["anchor"] >= groups["end"] - 1).all() and (
        groups["anchor"] + 32 <= groups["start"] + 100
    ).all()
    assert len(groups) < len(content) / 30


def test_levels_merge_like_binary_counter_and_persist_across_reopens(spark, tmp_path):
    texts = {
        9 - batch: generate_text(batch, 50) + generate_text(batch % 2 + 100, 50)
        for batch in range(5)
    }
    level_history = []
    for key, text in texts.items():
        index = SuffixIndex(spark, str(tmp_path), shards=2)
        index.add(make_documents_df(spark, {key: text}))
        level_history.append(sorted(index.levels()))
        # Simulate the orphaned directory left by an interrupted write of the next batch.
        (next(tmp_path.iterdir()) / f"batch-{len(level_history) + 1:09d}-0").mkdir()
    assert level_history == [[0], [1], [0, 1], [2], [0, 2]]
    with workspace(spark, "test") as scratch:
        windows = find_repeated_windows(
            make_documents_df(spark, texts),
            index.matched_regions(),
            index.anchoring,
            scratch,
        ).collect()
    expected = remove_repeated_passages(texts, 100)
    removed_offsets = {
        (key, offset)
        for key, (_, spans, _) in expected.items()
        for span in spans
        for offset in range(*span)
    }
    assert {
        (row.doc_id, offset)
        for row in windows
        for offset in range(row.start, row.end + 99)
    } == removed_offsets
    assert {key for key, _ in removed_offsets} == {7, 8, 9}


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
