import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spanlake.llm import queries
from spanlake.llm.patched_blocks import (
    BLOCK_SIZE,
    block_sizes,
    decode_blocks,
    encode_blocks,
)
from spanlake.llm.token_store import Shard, read_token_store, write_token_store
from spanlake.llm.tokenizing import tokenizer_path
from tests.llm.documents import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_documents_df


def expected_rows(tokenizer, texts, end_id=2):
    encodings = tokenizer.encode_batch(
        [texts[doc_id] for doc_id in sorted(texts)], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for doc_id, offset, ids in zip(sorted(texts), offsets, token_arrays)
    ]


@pytest.mark.parametrize("percentile", [0, 0.5, 0.9, 1])
@pytest.mark.parametrize(
    "count", [0, 1, BLOCK_SIZE - 1, BLOCK_SIZE, 20 * BLOCK_SIZE + 3]
)
def test_blocks_round_trip_at_every_bit_width(count, percentile):
    rng = np.random.default_rng(count)
    max_bit_widths = rng.integers(0, 33, count // BLOCK_SIZE + 1).repeat(BLOCK_SIZE)[
        :count
    ]
    values = rng.integers(0, 2**32, count) >> rng.integers(32 - max_bit_widths, 33)
    values[::300] = 2**32 - 1
    assert (
        decode_blocks(*encode_blocks(values, percentile))[:count].tolist()
        == values.tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 40_000 + np.arange(2 * BLOCK_SIZE) % 8
    values[[5, 77]] = 4_000_000
    index, payload = encode_blocks(values, 0.9, start=100)
    assert index.tolist() == [
        (100, 40_000, 3, 2, 3),
        (100 + 96 + 2 * 4, 40_000, 3, 0, 0),
    ]
    assert (
        decode_blocks(index[1:], payload[block_sizes(index)[0] :]).tolist()
        == values[BLOCK_SIZE:].tolist()
    )


def test_stored_token_ids_match_reference_tokenizer(
    spark, sample, sample_texts, tokenizer, tmp_path
):
    actual = queries.stored_token_ids(spark, sample.folder, str(tmp_path)).collect()
    expected = expected_rows(tokenizer, sample_texts)
    assert sorted(map(tuple, actual)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
    token_bytes = b""
    for path in sorted(tmp_path.glob("shards/*.pfor")):
        with pa.OSFile(str(path)) as file:
            shard = Shard(file)
            token_bytes += shard.read(0, shard.documents["n_tokens"].sum()).tobytes()
    assert token_bytes == b"".join(row[3] for row in expected)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, settings, tmp_path, name
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store_dir = str(tmp_path / "a [store]")
    write_token_store(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True),
        store_dir,
        tokenizer_path(name),
        end_id=70_000,
    )
    expected = expected_rows(
        Tokenizer.from_file(tokenizer_path(name)), EDGE_CASE_TEXTS, 70_000
    )
    # Simulate a partially written shard left by a lost executor.
    (tmp_path / "a [store]/shards/0000001-unfinished.pfor").write_bytes(b"half a shard")
    assert sorted(map(tuple, read_token_store(spark, store_dir).collect())) == expected
    assert (
        sorted(map(tuple, read_token_store(spark, store_dir, range(2, 9)).collect()))
        == expected[4:9]
    )


def test_empty_store_is_readable_and_not_overwritten(spark, tokenizer_file, tmp_path):
    write_token_store(make_documents_df(spark, []), str(tmp_path), tokenizer_file, 2)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, {1: "x"}), str(tmp_path), tokenizer_file, 2
        )
