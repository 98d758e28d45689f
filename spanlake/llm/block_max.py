"""Exact cosine nearest-neighbour search over sparse vectors, using a block-max inverted index.

Similar vectors are stored contiguously and split into blocks. Each posting list records its maximum weight per block,
which gives a query an upper bound for every block. Blocks are scored in descending order of bound, until no bound
reaches the current k-th best score (Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning").
"""

from typing import NamedTuple, Self

import numpy as np

from spanlake.llm.arrays import split_by_size, lengths_to_offsets, concat_ranges

# Cosines are rounded to this many decimals so that floating-point summation order cannot break ties.
DECIMALS = 12

_BLOCK_SIZE = 32
_MAX_BLOCKS_PER_ROUND = 16
_MAX_CELLS = 2**21


class SparseVectors(NamedTuple):
    """Vectors in CSR format. `offsets[i]:offsets[i + 1]` slices the `terms` and positive `weights` of vector `i`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.offsets))

    def take(self, indices: np.ndarray) -> Self:
        lengths = np.diff(self.offsets)[indices]
        positions = concat_ranges(self.offsets[indices], lengths)
        return self._replace(
            offsets=lengths_to_offsets(lengths),
            terms=self.terms[positions],
            weights=self.weights[positions],
        )

    def scaled(self, factors: np.ndarray) -> Self:
        """Multiply each term's weight by its factor, then L2-normalize. Terms with a factor of 0 are dropped."""
        weights = self.weights * factors[self.terms]
        norms = np.sqrt(np.bincount(self.owners(), weights**2, self.size))[
            self.owners()
        ]
        is_positive = weights > 0
        return self._make(
            (
                lengths_to_offsets(is_positive)[self.offsets],
                self.terms[is_positive],
                weights[is_positive] / norms[is_positive],
            )
        )


class Neighbours(NamedTuple):
    """Pairs of a query and an indexed vector, sorted by query and then by descending cosine."""

    query: np.ndarray
    vector: np.ndarray
    cosine: np.ndarray


_EMPTY_NEIGHBOURS = Neighbours(
    np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
)


class BlockMaxIndex:
    """An index of unit vectors over `dimensions` terms. `postings_read` counts the postings that searches did not prune."""

    def __init__(self, vectors: SparseVectors, dimensions: int):
        non_empty = np.flatnonzero(np.diff(vectors.offsets))
        max_positions = np.lexsort((vectors.weights, vectors.owners()))[
            vectors.offsets[non_empty + 1] - 1
        ]
        self._vector_at = non_empty[
            np.lexsort((vectors.weights[max_positions], vectors.terms[max_positions]))
        ]
        self._blocks = len(non_empty) // _BLOCK_SIZE + 1
        reordered = vectors.take(self._vector_at)
        term_order = np.argsort(reordered.terms, kind="stable")
        positions = reordered.owners()[term_order]
        self._weights = reordered.weights[term_order]
        self._slots = (positions % _BLOCK_SIZE).astype(np.uint8)

        # A run is the segment of one term's posting list that falls within one block.
        keys = (
            reordered.terms[term_order].astype(np.int64) * self._blocks
            + positions // _BLOCK_SIZE
        )
        runs, starts = np.unique(keys, return_index=True)
        self._run_starts, self._run_block = (
            np.append(starts, len(keys)),
            runs % self._blocks,
        )
        self._run_max = np.maximum.reduceat(self._weights, starts)
        self._term_runs = lengths_to_offsets(
            np.bincount(runs // self._blocks, minlength=dimensions)
        )
        self.postings_read = 0

    def nearest(self, queries: SparseVectors, k: int) -> Neighbours:
        """Return each query's `k` nearest vectors among those that share a term with it. Ties go to the lower index."""
        posting_counts = np.diff(
            lengths_to_offsets(
                np.diff(self._run_starts[self._term_runs])[queries.terms]
            )[queries.offsets]
        )
        active_queries = np.flatnonzero(posting_counts)
        results = [_EMPTY_NEIGHBOURS]
        for start, stop in split_by_size(
            lengths_to_offsets(
                posting_counts[active_queries]
                + self._blocks
                + _MAX_BLOCKS_PER_ROUND * _BLOCK_SIZE
            ),
            _MAX_CELLS,
        ):
            neighbours = self._search(queries.take(active_queries[start:stop]), k)
            results.append(
                neighbours._replace(query=active_queries[start:stop][neighbours.query])
            )
        return Neighbours(*map(np.concatenate, zip(*results)))

    def _search(self, queries: SparseVectors, k: int) -> Neighbours:
        lengths = np.diff(self._term_runs)[queries.terms]
        run = concat_ranges(self._term_runs[queries.terms], lengths)
        query = np.repeat(queries.owners(), lengths)
        weight = np.repeat(queries.weights, lengths)
        cell = query * self._blocks + self._run_block[run]
        bounds = np.bincount(
            cell, weight * self._run_max[run], queries.size * self._blocks
        ).round(DECIMALS)
        block_order = np.argsort(-bounds.reshape(-1, self._blocks))
        block_rank = np.argsort(block_order).reshape(-1)[cell]
        bound = bounds[cell]

        top_k = _EMPTY_NEIGHBOURS
        thresholds = np.full(queries.size, 10.0**-DECIMALS / 2)
        pending, start_rank = np.arange(len(run)), 0
        while len(pending):
            width = min(start_rank + 1, _MAX_BLOCKS_PER_ROUND)
            in_round = block_rank[pending] < start_rank + width
            current = pending[in_round]
            pending = pending[~in_round]
            cosines = self._score(
                run[current],
                weight[current],
                query[current] * width + block_rank[current] - start_rank,
                queries.size * width,
            )
            cosines = cosines.reshape(queries.size, width, _BLOCK_SIZE)
            hit_query, rank_offset, slot = np.nonzero(
                cosines >= thresholds[:, None, None]
            )
            vector = self._vector_at[
                block_order[hit_query, start_rank + rank_offset] * _BLOCK_SIZE + slot
            ]
            top_k, is_kth = _merge_top_k(
                top_k,
                Neighbours(hit_query, vector, cosines[hit_query, rank_offset, slot]),
                k,
            )
            thresholds[top_k.query[is_kth]] = top_k.cosine[is_kth]
            pending = pending[bound[pending] >= thresholds[query[pending]]]
            start_rank = start_rank + width
        return top_k

    def _score(
        self, run: np.ndarray, weight: np.ndarray, row: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Accumulate the weighted postings of each run into its score row, which has one cell per vector in a block."""
        lengths = self._run_starts[run + 1] - self._run_starts[run]
        postings = concat_ranges(self._run_starts[run], lengths)
        self.postings_read += len(postings)
        cells = np.repeat(row * _BLOCK_SIZE, lengths) + self._slots[postings]
        return np.bincount(
            cells,
            np.repeat(weight, lengths) * self._weights[postings],
            num_rows * _BLOCK_SIZE,
        ).round(DECIMALS)


def _merge_top_k(
    top_k: Neighbours, candidates: Neighbours, k: int
) -> tuple[Neighbours, np.ndarray]:
    """Merge `candidates` into each query's top `k`, and return the result with a mask of the k-th ranked entries."""
    query, vector, cosine = map(np.concatenate, zip(top_k, candidates))
    order = np.lexsort((vector, -cosine, query))
    rank = concat_ranges(1, np.bincount(query))
    selected = order[rank <= k]
    return (
        Neighbours(query[selected], vector[selected], cosine[selected]),
        rank[rank <= k] == k,
    )
