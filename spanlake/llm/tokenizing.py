"""Convert texts to token ids, tokenizing each distinct word only once.

A tokenizer normalizes a text, pre-tokenizes it into *pieces* and encodes each piece independently. If it
drops whitespace, a text's ids are the concatenation of its words' ids. About 90% of words are repeats,
so each worker caches their ids and runs the tokenizer only on cache misses.
"""

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from spanlake.llm.arrays import (
    list_lengths,
    lists,
    lengths_to_offsets,
    split_batches_by_bytes,
)

ID_LIST_TYPE = pa.list_(pa.int32())
Encode = Callable[[pa.Array], pa.ListArray]

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_UNICODE = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - _PRINTABLE_BYTES))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# A *plain* word consists of Latin-1 letters followed by optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
# This byte never occurs in valid UTF-8, so added tokens prefixed with it cannot collide with ordinary pieces.
_ADDED_TOKEN_MARKER = b"\xff"

_BATCH_BYTES = 8 * 2**20
_MAX_CACHE_SIZE = 400_000


def tokenizer_path(name: str) -> str:
    """Return the path of the named file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class _TokenCache:
    """Cache the token ids of the first `_MAX_CACHE_SIZE` distinct keys. Other keys are encoded once per call."""

    def __init__(self, encode_fn: Encode, initial_entries: dict[bytes, list[int]]):
        self._compute = encode_fn
        self._keys = pa.array(initial_entries.keys(), pa.binary())
        self._ids = pa.array(initial_entries.values(), ID_LIST_TYPE)

    def expand(self, key_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of keys."""
        num_cached = len(self._keys)
        dict_encoded = pa.concat_arrays(
            [self._keys, key_lists.flatten().view(pa.binary())]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._compute(dict_encoded.dictionary[num_cached:])]
        )
        self._keys, self._ids = (
            dict_encoded.dictionary[:_MAX_CACHE_SIZE],
            ids[:_MAX_CACHE_SIZE],
        )
        ids_per_key = ids.take(dict_encoded.indices[num_cached:])
        return lists(
            ids_per_key.offsets.to_numpy()[lengths_to_offsets(list_lengths(key_lists))],
            ids_per_key.values,
        )


class PreTokenizer:
    """Apply a byte-level tokenizer's preprocessing: added-token matching, normalization and pre-tokenization."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self.by_word = self._pre_tokenizer is not None and self._splits_plain_words()

    def encoder(self, encode_pieces: Encode) -> Encode:
        """Build a cached text encoder from a function that encodes distinct, non-empty pieces."""
        added_tokens = {
            _ADDED_TOKEN_MARKER + content.encode(): [token_id]
            for content, token_id in self._added.items()
        }
        piece_cache = _TokenCache(encode_pieces, {b"": [], **added_tokens})
        if not self.by_word:
            return lambda texts: piece_cache.expand(self._split_any(texts))
        word_cache = _TokenCache(
            lambda words: piece_cache.expand(
                self._split_words(words.view(pa.string()))
            ),
            {b"": []},
        )
        return lambda texts: word_cache.expand(pc.ascii_split_whitespace(texts))

    def _splits_plain_words(self) -> bool:
        """Check that the tokenizer drops whitespace and splits plain words into lowercase letters and punctuation."""
        probe = self._normalise(_LETTERS + _PUNCTUATION + string.whitespace + "Word")
        pieces = [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(probe)]
        return pieces == [
            _LETTERS.lower().encode().decode("latin-1").translate(_BYTE_TO_UNICODE),
            _PUNCTUATION,
            "word",
        ]

    def _split_any(self, texts: pa.Array) -> pa.ListArray:
        def iter_pieces(text: str) -> Iterator[bytes]:
            for index, part in enumerate(self._added_pattern.split(text)):
                if index % 2:
                    yield _ADDED_TOKEN_MARKER + part.encode()
                else:
                    for piece, _ in self._pre_tokenizer.pre_tokenize_str(
                        self._normalise(part)
                    ):
                        yield token_bytes(piece)

        return pa.array(
            [list(iter_pieces(text)) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    def _split_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        parts = pa.concat_arrays(
            [
                pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION)),
                pc.utf8_ltrim(plain_words, _LETTERS),
            ]
        )
        interleaved = parts.view(pa.binary()).take(
            np.arange(len(parts)).reshape(2, -1).T.ravel()
        )
        fallback_pieces = self._split_any(words.filter(~is_plain))
        pieces = pa.concat_arrays(
            [lists(2 * np.arange(len(plain_words) + 1), interleaved), fallback_pieces]
        )
        return pieces.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )


class BroadcastEncoder:
    """An encoder built once per Python worker. Its arguments are vocabulary-sized, so they are broadcast."""

    def __init__(
        self,
        spark: SparkSession,
        encoder_factory: Callable[..., Encode],
        *arguments: Any,
    ):
        self._build = encoder_factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield the `doc_id` values and the token ids of `text`, batch by batch. Runs on executors."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self._build(*worker_state["arguments"])
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield batch["doc_id"], worker_state["encoder"](batch["text"])


def load_library_encoder(spark: SparkSession, tokenizer_file: str) -> BroadcastEncoder:
    """Load an encoder from a `tokenizers` library file, with special tokens, padding and truncation disabled."""
    return BroadcastEncoder(
        spark, _build_library_encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def _build_library_encoder(definition: str) -> Encode:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    pre_tokenizer = PreTokenizer(tokenizer)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            ID_LIST_TYPE,
        )

    def encode_pieces(pieces: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            piece_str = (
                piece.decode()
                if piece.isalpha()
                else piece.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            ids += [token.id for token in tokenize(piece_str)]
            offsets.append(len(ids))
        return lists(np.array(offsets), np.array(ids, np.int32))

    return (
        pre_tokenizer.encoder(encode_pieces) if pre_tokenizer.by_word else encode_texts
    )


def count_tokens(texts_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens in each row's `text`, returning `doc_id` and `n_tokens`."""
    encoder = load_library_encoder(texts_df.sparkSession, tokenizer_file)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in encoder.encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": list_lengths(token_ids).astype(np.int64),
                }
            )

    return texts_df.mapInArrow(count_partition_tokens, "doc_id long, n_tokens long")
