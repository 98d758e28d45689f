"""MinHash signatures and exact Jaccard similarity over word shingles.

Texts are lowercased and split into words on ASCII whitespace. A shingle is `size` consecutive words.
A text with fewer words produces a single shingle, and a text with no words produces none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanlake.llm.arrays import (
    matrix_to_binary,
    to_byte_buffer,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)

# Odd constants from the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_MAX_MATRIX_CELLS = 2**22


def minhash_signatures(
    texts: pa.Array, size: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the texts that have shingles, and the MinHash signatures of those texts.

    A signature holds the low 16 bits of the minimum hash under each of `num_hashes` permutations.
    """
    words, word_counts = _split_words(texts)
    word_columns, offsets = _build_shingles(_hash_words(words), word_counts, size)
    combined_hashes = np.zeros(offsets[-1], np.uint64)
    for column in word_columns:
        combined_hashes = combined_hashes * _GOLDEN + column
    shingle_hashes = (_mix_hash(combined_hashes) >> 32).astype(np.uint32)
    starts = offsets[:-1][word_counts > 0]
    multipliers = (
        _mix_hash(np.arange(1, num_hashes + 1, dtype=np.uint64) * _GOLDEN).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.empty((num_hashes, len(starts)), np.uint16)
    permuted = np.empty_like(shingle_hashes)
    for row, multiplier in enumerate(multipliers):
        signatures[row] = np.minimum.reduceat(
            np.multiply(shingle_hashes, multiplier, out=permuted), starts
        )
    return word_counts > 0, signatures.T


def jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Return the exact Jaccard similarity of the shingle sets for each (`left`, `right`) pair of text indices.

    The paired texts must contain words. Words are compared by value rather than by hash.
    """
    words, word_counts = _split_words(texts)
    word_columns, offsets = _build_shingles(
        words.dictionary_encode().indices.to_numpy() + 1, word_counts, size
    )
    shingle_codes = (
        matrix_to_binary(np.column_stack(word_columns))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    pair_keys = np.sort(
        shingle_codes * len(texts) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    shingle_idx, text_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    # Shingles shared by multiple texts become the columns of a 0/1 matrix, built in blocks to bound memory.
    is_shared = np.bincount(shingle_idx) > 1
    text_idx = text_idx[is_shared[shingle_idx]]
    column_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    intersection = np.zeros(len(left))
    block_width = max(1, _MAX_MATRIX_CELLS // len(texts))
    num_shared = int(is_shared.sum())
    for block_start in range(0, num_shared, block_width):
        block = slice(
            *column_idx.searchsorted([block_start, block_start + block_width])
        )
        matrix = np.zeros(
            (len(texts), min(block_width, num_shared - block_start)), np.float32
        )
        matrix[text_idx[block], column_idx[block] - block_start] = 1
        intersection += (matrix @ matrix.T)[left, right]
    return intersection / (set_sizes[left] + set_sizes[right] - intersection)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), np.diff(
        lengths_to_offsets(is_nonempty)[lengths_to_offsets(list_lengths(word_lists))]
    )


def _build_shingles(
    words: np.ndarray, word_counts: np.ndarray, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return all shingles as one zero-padded array per word position, and each text's offset into those arrays."""
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, size), 0)
    padded_words = np.insert(
        words, np.repeat(np.cumsum(word_counts), padded_counts - word_counts), 0
    )
    shingle_counts = np.maximum(padded_counts - size + 1, 0)
    starts = concat_ranges(lengths_to_offsets(padded_counts)[:-1], shingle_counts)
    return [
        padded_words[position:][starts] for position in range(size)
    ], lengths_to_offsets(shingle_counts)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word in 8-byte chunks. Words must be non-empty."""
    content, offsets = to_byte_buffer(words)
    uint64_view = np.ndarray(
        len(content), "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (np.diff(offsets) + 7) // 8
    chunk_idx = concat_ranges(0, chunk_counts)
    chunk_starts = np.repeat(offsets[:-1], chunk_counts) + 8 * chunk_idx
    excess_bytes = np.maximum(
        chunk_starts + 8 - np.repeat(offsets[1:], chunk_counts), 0
    ).astype(np.uint64)
    return np.add.reduceat(
        _mix_hash(
            (uint64_view[chunk_starts] << 8 * excess_bytes)
            + chunk_idx.astype(np.uint64) * _GOLDEN
        ),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)
