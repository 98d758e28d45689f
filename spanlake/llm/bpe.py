"""Encode and decode documents with the automaton compiled from a byte-level BPE tokenizer's merges."""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanlake.llm.arrays import to_byte_buffer, list_lengths, lists, lengths_to_offsets
from spanlake.llm.bpe_automaton import SYMBOLS, Tables, compile_merges, find_paths
from spanlake.llm.corpus import select_texts
from spanlake.llm.tokenizing import Encode, PreTokenizer, BroadcastEncoder, token_bytes

_OUTPUT_ROWS = 256


class BpeCodec:
    """A BPE codec whose output matches the `tokenizers` library for the same tokenizer file, without special tokens.

    The library is used only for normalization and pre-tokenization. Tokens come from `bpe_automaton`, and
    decoding emits the label of each arc.

    Each row is processed independently and in full, so null and duplicate ids pass through unchanged, and empty input
    produces empty output. A null text is treated as empty and has no tokens. Other columns are ignored.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        definition = json.loads(tokenizer_json)
        model = definition["model"]
        decoder = (definition["decoder"] or {}).get("type")
        unsupported = any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if model["type"] != "BPE" or unsupported or decoder not in (None, "ByteLevel"):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        merges, token_ids = _assign_token_ids(model)
        marks_ends = bool(model.get("end_of_word_suffix"))
        self._encoder = BroadcastEncoder(
            spark,
            _build_encoder,
            tokenizer_json,
            compile_merges(merges),
            token_ids,
            marks_ends,
        )

        # Without a decoder, tokens are emitted as their vocabulary strings, separated by spaces.
        labels = {
            token_id: token_bytes(token) if decoder else token.encode()
            for token, token_id in model["vocab"].items()
        }
        labels |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        labels_by_id = pa.array(
            [labels.get(token_id) for token_id in range(max(labels) + 1)], pa.binary()
        )
        self._emit = partial(_emit_labels, labels_by_id, b"" if decoder else b" ")

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the token `ids` of its text."""
        return select_texts(docs).mapInArrow(
            partial(_encode, self._encoder), "doc_id long, ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `ids` and `decoded` text. Skip null and unknown ids; treat a null list as empty."""
        ids_df = encoded_df.select(
            F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
        )
        return self._with_decoded(ids_df, iter)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` in a single pass."""
        return self._with_decoded(select_texts(docs), partial(_encode, self._encoder))

    def _with_decoded(
        self, df: DataFrame, to_ids: Callable[..., Iterator[pa.RecordBatch]]
    ) -> DataFrame:
        emit = self._emit

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in to_ids(batches):
                yield batch.append_column("decoded", emit(batch["ids"]))

        decoded_df = df.mapInArrow(
            decode_batches, "doc_id long, ids array<int>, decoded binary"
        )
        return decoded_df.withColumn(
            "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
        )


def _assign_token_ids(model: dict) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return the merges as pairs of automaton token ids, and the mapping from automaton ids to vocabulary ids."""
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    automaton_ids = {}
    for char in (token for token in vocabulary if len(token) == 1):
        (byte,) = token_bytes(char)
        automaton_ids[char + suffix] = 256 + byte
        automaton_ids[char] = byte
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in automaton_ids
            or right not in automaton_ids
            or left + right in automaton_ids
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
            )
        automaton_ids[left + right] = SYMBOLS + len(merges)
        merges.append((automaton_ids[left], automaton_ids[right]))
    token_ids = np.zeros(SYMBOLS + len(merges), np.int32)
    token_ids[list(automaton_ids.values())] = [
        vocabulary[token] for token in automaton_ids
    ]
    return merges, token_ids


def _build_encoder(
    definition: str, tables: Tables, token_ids: np.ndarray, marks_ends: bool
) -> Encode:
    def encode_pieces(pieces: pa.Array) -> pa.ListArray:
        content, offsets = to_byte_buffer(pieces)
        symbols = content.astype(np.int16)
        symbols[offsets[1:] - 1] += 256 * marks_ends
        tokens, token_offsets = find_paths(tables, symbols, offsets)
        return lists(token_offsets, token_ids[tokens])

    return PreTokenizer(Tokenizer.from_str(definition)).encoder(encode_pieces)


def _encode(
    encoder: BroadcastEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids in encoder.encode(batches):
        yield from pa.table({"doc_id": doc_ids, "ids": ids}).to_batches(_OUTPUT_ROWS)


def _emit_labels(labels: pa.Array, separator: bytes, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(list_lengths(ids))
    token_labels = labels.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(labels)))
    )
    if token_labels.null_count:
        offsets = lengths_to_offsets(
            token_labels.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        token_labels = token_labels.drop_null()
    return pc.binary_join(lists(offsets, token_labels), separator)
