"""Link embeddings by cosine similarity, using binary codes to select candidate pairs for exact verification.

As in RaBitQ (Gao and Long, 2024), each unit vector is randomly rotated and quantised to its sign bits,
and stored with a correction factor: the cosine between the vector and its code. Dividing the code by
that factor gives the vector plus an error of known norm in a uniformly random direction.
Each vector gets two such codes from independent rotations, so the dot product of one vector's first code
and another's second is an unbiased estimate of their cosine, with a known standard deviation. A pair is
recomputed exactly if the upper confidence bound of its estimate reaches the threshold.

Estimates are computed within LSH buckets of vectors that share a band of sign bits; see `banding`.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.scratch import checkpoint
from spanlake.llm.arrays import (
    matrix_to_binary,
    to_byte_buffer,
    list_lengths,
    lists,
    binary_to_matrix,
    lengths_to_offsets,
)
from spanlake.llm.banding import (
    SIGN_BITS,
    Banding,
    orthogonal_component,
    band_keys,
    mean_direction,
)
from spanlake.llm.corpus import deduplicate_by_id, workspace
from spanlake.llm.similarity import (
    Comparison,
    group_exact_duplicates,
    find_links,
    summarise_links,
)

# Shorter vectors are zero-padded to this many dimensions, which tightens the error bounds.
MIN_CODE_BITS = SIGN_BITS
_SKETCH_SCHEMA = "id long, digest binary, dimensions int, codes binary, factors binary, centred binary, radius double"
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class Quantiser:
    """Encodes each unit vector as two binary codes, from which cosine similarity can be estimated."""

    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    def rotations(self, dimensions: int) -> np.ndarray:
        """Return two independent, uniformly random isometries into the code space, each shaped (dimensions, bits)."""
        if dimensions not in self._rotations:
            n_bits = max(MIN_CODE_BITS, -(-dimensions // 8) * 8)
            q, r = np.linalg.qr(
                np.random.default_rng(self.seed).standard_normal(
                    (2, n_bits, dimensions)
                )
            )
            signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
            self._rotations[dimensions] = (
                (q * signs[:, None]).transpose(0, 2, 1).astype(np.float32, order="C")
            )
        return self._rotations[dimensions]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed bits of both codes and their two correction factors for each vector."""
        rotated = (
            unit_vectors.astype(np.float32) @ self.rotations(unit_vectors.shape[1])
        ).transpose(1, 0, 2)
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(rotated.shape[2])
        return np.packbits(rotated > 0, axis=2).reshape(len(unit_vectors), -1), factors

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading bits of each vector's first code, unpacked."""
        return (
            vectors.astype(np.float32)
            @ self.rotations(vectors.shape[1])[0, :, :SIGN_BITS]
            > 0
        )

    def restore(
        self, codes: np.ndarray, factors: np.ndarray, dimensions: int, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the first (0) or second (1) codes into unbiased vector estimates and their squared errors."""
        rotation = self.rotations(dimensions)[code_index]
        factor = factors[:, code_index]
        n_bits = rotation.shape[1]
        signs = (
            2
            * np.unpackbits(np.hsplit(codes, 2)[code_index], axis=1).astype(np.float32)
            - 1
        )
        return signs @ rotation.T / (factor[:, None] * math.sqrt(n_bits)), np.maximum(
            1 / factor**2 - 1, 0
        )

    def deviation(
        self,
        left_errors: np.ndarray,
        right_errors: np.ndarray,
        dimensions: int,
        min_cosine: float,
    ) -> np.ndarray:
        """Bound the standard deviation of each pair's estimate, assuming a true cosine of at least `min_cosine`."""
        left = left_errors[:, None]
        right = right_errors[None, :]
        scaled_variance = (1 - max(min_cosine, 0) ** 2) * (left + right) + left * right
        return np.sqrt(scaled_variance / (self.rotations(dimensions).shape[2] - 1))


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    deviations: float = 4.5,
    chunk_rows: int = 1024,
    sample_size: int = 1024,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links`, `component_id` (the smallest id in its component) and `kept`
    (whether the row has that id).

    Two `embedding` values are linked only if their cosine similarity, in double precision, is at least `threshold`.
    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. The upper confidence bound is `deviations` standard deviations above the estimate. A task compares
    at most two chunks of about `chunk_rows` vectors at a time. The bands are fitted on `sample_size` vectors, which
    affects cost but not recall.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Otherwise,
    identical vectors are always linked, and vectors of different dimensions never are. Rows with a null id are
    dropped, and for duplicate ids the vector that sorts last is used. Other columns are ignored, and empty input
    gives empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("payload")
    )
    vectors = deduplicate_by_id(rows.where("id IS NOT NULL"), "id", "payload")
    quantiser = Quantiser()
    sample = _sample_unit_vectors(vectors, sample_size)
    with workspace(embeddings.sparkSession, "embedding-links") as scratch:
        sketches = scratch.stage(
            vectors.mapInArrow(
                partial(_sketch, quantiser, mean_direction(sample)), _SKETCH_SCHEMA
            )
        )
        members = scratch.stage(group_exact_duplicates(sketches))
        distinct = members.where("id = representative").drop("representative")
        banding = Banding.fit(
            sample,
            quantiser.signs,
            distinct.count(),
            threshold,
            recall,
            max(1, chunk_rows // 2),
        )
        distinct = distinct if banding.centred else distinct.drop("centred")
        bucketed = distinct.mapInArrow(
            partial(_place, banding),
            f"{distinct.schema.toDDL()}, buckets array<binary>",
        )
        items = scratch.stage(
            bucketed.drop("radius").withColumn("load", F.lit(1 / chunk_rows))
        )
        candidate_filter = partial(
            _screen, quantiser, banding.bands, threshold, deviations
        )
        comparison = Comparison(
            candidate_filter,
            _cosines,
            threshold,
            core=math.cos(math.acos(threshold) / 2),
        )
        links = find_links(items, vectors, comparison, scratch)
        summary = summarise_links(vectors.select("id"), members, links, scratch)
        return checkpoint(summary.withColumnRenamed("id", "vec_id"))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so that squaring cannot overflow."""
    matrix = (
        vectors.flatten()
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )
    return (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]) + 0.0
    )


def _iter_valid_vectors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the ids and scaled matrix of the finite, non-zero vectors in each batch, grouped by dimension."""
    for batch in batches:
        lengths = list_lengths(batch["payload"])
        for dimensions in np.unique(lengths[lengths > 0]):
            rows = batch.filter(lengths == dimensions)
            matrix = _to_scaled_matrix(rows["payload"])
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            if is_valid.any():
                yield rows["id"].filter(is_valid), matrix[is_valid]


def _sketch(
    quantiser: Quantiser, pole: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, matrix in _iter_valid_vectors(batches):
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        (codes, factors), (centred, radius) = quantiser.encode(
            unit_vectors
        ), orthogonal_component(unit_vectors, pole)
        yield pa.record_batch(
            {
                "id": ids,
                "digest": [hashlib.sha256(vector).digest()[:16] for vector in matrix],
                "dimensions": np.full(len(matrix), matrix.shape[1], np.int32),
                "codes": matrix_to_binary(codes),
                "factors": matrix_to_binary(factors),
                "centred": matrix_to_binary(
                    np.packbits(quantiser.signs(centred), axis=1)
                ),
                "radius": radius,
            }
        )


def _sample_unit_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Sample up to `size` distinct unit vectors, keeping only the most common dimension in the sample."""
    batches = (
        vectors.orderBy(F.xxhash64("id"))
        .limit(size)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    matrix = np.unique(
        max(
            (matrix for _, matrix in _iter_valid_vectors(batches)),
            key=len,
            default=np.ones((1, 1)),
        ),
        axis=0,
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _place(
    banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a `buckets` column: the vector's key in each band it uses, combined with its dimension."""
    for batch in (
        source[i : i + _BATCH_ROWS]
        for source in batches
        for i in range(0, len(source), _BATCH_ROWS)
    ):
        n_bands = banding.bands_at(batch["radius"].to_numpy())
        keys = band_keys(banding.bands, _extract_sign_bits(batch))[
            np.arange(len(banding.bands)) < n_bands[:, None]
        ]
        buckets = matrix_to_binary(
            np.column_stack([keys, batch["dimensions"].to_numpy().repeat(n_bands)])
        )
        yield batch.append_column(
            "buckets", lists(lengths_to_offsets(n_bands), buckets)
        )


def _extract_sign_bits(rows: pa.RecordBatch) -> np.ndarray:
    """Return the bits used for banding: the leading bits of `codes`, followed by `centred` if present."""
    buffers = (
        to_byte_buffer(rows[name])
        for name in ("codes", "centred")
        if name in rows.column_names
    )
    return np.unpackbits(
        np.hstack(
            [
                data[offsets[:-1, None] + np.arange(SIGN_BITS // 8)]
                for data, offsets in buffers
            ]
        ),
        axis=1,
    )


def _screen(
    quantiser: Quantiser,
    bands: np.ndarray,
    threshold: float,
    deviations: float,
    batch: pa.RecordBatch,
) -> Callable[[slice, slice, int], np.ndarray]:
    def build_candidate_mask(
        left_rows: slice, right_rows: slice, band_index: int
    ) -> np.ndarray:
        left, right = batch[left_rows], batch[right_rows]
        mask = np.zeros((len(left), len(right)), bool)
        if not mask.size:
            return mask
        dimensions = left["dimensions"][0].as_py()

        def decode(
            rows: pa.RecordBatch, code_index: int
        ) -> tuple[np.ndarray, np.ndarray]:
            codes = binary_to_matrix(rows["codes"], np.uint8)
            factors = binary_to_matrix(rows["factors"], np.float32)
            return quantiser.restore(codes, factors, dimensions, code_index)

        (left_vectors, left_errors), (right_vectors, right_errors) = decode(
            left, 0
        ), decode(right, 1)
        margin = deviations * quantiser.deviation(
            left_errors, right_errors, dimensions, threshold
        )
        left_idx, right_idx = np.nonzero(
            left_vectors @ right_vectors.T + margin >= threshold
        )
        for left_keys, right_keys in zip(
            *(
                band_keys(bands[:band_index], _extract_sign_bits(rows)).T
                for rows in (left, right)
            )
        ):
            is_new = left_keys[left_idx] != right_keys[right_idx]
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
        mask[left_idx, right_idx] = True
        return mask

    return build_candidate_mask


def _cosines(vectors: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    dot_products = matrix @ matrix.T
    return dot_products[left, right] / np.sqrt(
        dot_products[left, left] * dot_products[right, right]
    )
