"""Tokenize batches of texts into terms and count term frequencies.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased. These rules apply
to individual bytes, so texts never need to be decoded.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanlake.llm.arrays import from_byte_buffer, to_byte_buffer

_SPACE = ord(" ")
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or byte in _ALPHANUMERIC else _SPACE for byte in range(256)
).lower()


class NormalisedTexts(NamedTuple):
    """Normalised texts concatenated into one buffer, with a single space after each term.

    Term `i` and its trailing space are `content[starts[i]:starts[i + 1]]`. Text `j` contains the terms
    `firsts[j]:firsts[j + 1]`.
    """

    content: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray


def normalise(texts: pa.Array) -> NormalisedTexts:
    """Lowercase the texts and collapse each run of separators into a single space. Texts must be non-null."""
    content, is_term_byte, offsets = _classify_bytes(texts)
    keep_mask = is_term_byte.copy()
    keep_mask[1:] |= is_term_byte[:-1]
    collapsed = content[keep_mask]
    return NormalisedTexts(
        collapsed,
        np.append(0, np.flatnonzero(collapsed == _SPACE) + 1),
        _get_term_offsets(is_term_byte, offsets),
    )


def dictionary_encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the term index and text index of each occurrence."""
    terms, text_idx = _extract_terms(texts)
    encoded = terms.dictionary_encode()
    return (
        pc.binary_slice(encoded.dictionary, 0, -1).view(pa.string()),
        encoded.indices.to_numpy(),
        text_idx,
    )


def lookup_terms(
    texts: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and text index of each occurrence of a vocabulary term."""
    terms, text_idx = _extract_terms(texts)
    vocab_idx = (
        pc.index_in(terms, pa.array([f"{term} " for term in vocabulary], pa.binary()))
        .fill_null(-1)
        .to_numpy()
    )
    return vocab_idx[vocab_idx >= 0], text_idx[vocab_idx >= 0]


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (`major`, `minor`) pairs in sorted order, with their counts. Values must be below 2**31."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), counts


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in order, each with its trailing space, and the index of each term's source text."""
    normalised = normalise(texts)
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(normalised.firsts)
    )
    return from_byte_buffer(normalised.content, normalised.starts), text_idx


def _classify_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised bytes, a mask of the bytes that belong to terms, and the offset of each text.

    Every separator is replaced with a space, and a space is appended to each text.
    """
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    raw_bytes, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    )
    content = np.frombuffer(
        raw_bytes.tobytes().translate(_NORMALISATION_TABLE), np.uint8
    )
    return content, content != _SPACE, offsets


def _get_term_offsets(is_term_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_term_byte[:-1] > is_term_byte[1:]).searchsorted(offsets)
