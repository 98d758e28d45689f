import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spanlake.llm import queries
from spanlake.llm.arrays import lengths_to_offsets
from spanlake.llm.bpe import BpeCodec
from spanlake.llm.bpe_automaton import SYMBOLS, compile_merges, find_paths
from spanlake.llm.tokenizing import tokenizer_path
from tests.llm.brute_force import sha256
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df


def apply_merges(word, merges):
    for token, pair in enumerate(merges, SYMBOLS):
        merged = []
        for symbol in word:
            merged.append(symbol)
            if tuple(merged[-2:]) == pair:
                merged[-2:] = [token]
        word = merged
    return word


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = [0, 1, 2]
    merges = []
    while len(merges) < 25:
        pair = tuple(
            rng.choice(tokens[: rng.randint(1, len(tokens))]) for _ in range(2)
        )
        if pair not in merges:
            tokens.append(SYMBOLS + len(merges))
            merges.append(pair)
    words = [rng.choices([0, 0, 1, 2], k=rng.randint(0, 30)) for _ in range(200)]
    actual, offsets = find_paths(
        compile_merges(merges),
        np.array(sum(words, [])),
        lengths_to_offsets(list(map(len, words))),
    )
    assert [part.tolist() for part in np.split(actual, offsets[1:-1])] == [
        apply_merges(word, merges) for word in words
    ]


def test_query_matches_reference_tokenizer(spark, sample, sample_texts, tokenizer):
    encoded = [
        enc.ids
        for enc in tokenizer.encode_batch(
            list(sample_texts.values()), add_special_tokens=False
        )
    ]
    decoded = tokenizer.decode_batch(encoded, skip_special_tokens=False)
    digests = [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for ids, text in zip(encoded, decoded)
    ]
    actual = queries.bpe_round_trip(spark, sample.folder).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, *values) for doc_id, values in zip(sample_texts, digests)
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_round_trip_handles_edge_cases_and_random_unicode(spark, name):
    rng = random.Random(0)
    reference = Tokenizer.from_file(tokenizer_path(name))
    code_points = [*range(0x400), *range(0x1E00, 0x2200), *range(0x1F600, 0x1F610)]
    alphabet = [*map(chr, code_points), *" \n.'sSé" * 200, "<|endoftext|>"]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(alphabet, k=80))) for i in range(400)
    ]
    rows.append((98, "".join(rng.choices("acgt", k=200_000))))
    rows.append(
        (99, " ".join(token.removesuffix("</w>") for token in reference.get_vocab()))
    )
    actual = (
        BpeCodec(spark, tokenizer_path(name))
        .round_trip(make_documents_df(spark, rows, clashing=True))
        .collect()
    )
    encoded = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (key, tuple(ids), reference.decode(ids, skip_special_tokens=False))
        for (key, _), ids in zip(rows, encoded)
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == Counter(expected)


def test_decode_skips_unknown_ids_and_encode_handles_empty_input(spark, tokenizer_file):
    codec = BpeCodec(spark, tokenizer_file)
    rows = [(1, [512, None, 10**6, -1, 49_407]), (2, None), (3, [])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert [
        row.decoded for row in codec.decode(encoded).orderBy("doc_id").collect()
    ] == ["in <|endoftext|>", "", ""]
    assert codec.encode(make_documents_df(spark, [])).collect() == []
