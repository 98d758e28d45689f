"""Select a sparse set of anchor suffixes that is sufficient to find all long repeated substrings of a text.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer (Roberts et al., 2004):
the position whose next bytes have the smallest hash, among those where a full *head* (the suffix's
fixed-length prefix) fits in the window. The anchor depends only on the window's bytes, so two identical
windows contain suffixes with the same head at the same offset. Adjacent windows usually share an anchor,
so about one suffix in 35 is enough to find every 100-byte repeat.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spanlake.llm.arrays import split_by_size, lengths_to_offsets, concat_ranges

# A group of windows in `region` that start in `[start, end)` and share the same `anchor`.
GROUP_DTYPE = np.dtype(
    [("region", np.int64), ("start", np.int64), ("end", np.int64), ("anchor", np.int64)]
)
_STEP = 2**17
_GROUPS_PER_BATCH = 2**18


@dataclass(frozen=True)
class AnchorSelector:
    window: int = 100
    head: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.head <= self.window <= 2**15:
            raise ValueError(
                "the head must have at least one byte and fit in the window, which may have 32,768"
            )

    def groups(
        self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded-size batches of `GROUP_DTYPE` rows for the windows that start within each region."""
        chunk_counts = np.maximum(-((starts - ends) // _STEP), 0)
        region_ids = np.repeat(np.arange(len(starts)), chunk_counts)
        chunk_starts = starts[region_ids] + _STEP * concat_ranges(0, chunk_counts)
        sizes = np.minimum(ends[region_ids] - chunk_starts, _STEP) + self.window - 1
        buffered: list[np.ndarray] = []
        for low, high in split_by_size(lengths_to_offsets(sizes), _STEP):
            buffered.append(
                self._groups_of(
                    content,
                    region_ids[low:high],
                    chunk_starts[low:high],
                    sizes[low:high],
                )
            )
            if sum(map(len, buffered)) >= _GROUPS_PER_BATCH or high == len(sizes):
                yield np.concatenate(buffered)
                buffered = []

    def heads(self, content: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the first `head` bytes of each suffix at `anchors`, as byte strings that sort in suffix order."""
        return sliding_window_view(content, self.head)[anchors].view(f"S{self.head}")[
            :, 0
        ]

    def _groups_of(
        self,
        content: np.ndarray,
        region_ids: np.ndarray,
        chunk_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        offsets = lengths_to_offsets(sizes)
        chunks = [
            content[start : start + size]
            for start, size in zip(chunk_starts.tolist(), sizes.tolist())
        ]
        anchors = self._anchors(
            np.concatenate([*chunks, np.zeros(self.window + 8, np.uint8)])
        )[: offsets[-1] + 1]
        # A group ends where the anchor changes or where a window would cross into the next chunk.
        limits = offsets[1:] - self.window + 1
        is_boundary = np.append(True, anchors[1:] != anchors[:-1])
        is_boundary[offsets] = is_boundary[limits] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_ids = offsets.searchsorted(boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < limits[chunk_ids]
        start = boundaries[:-1][in_bounds]
        end = boundaries[1:][in_bounds]
        chunk_ids = chunk_ids[in_bounds]
        shift = (chunk_starts - offsets[:-1])[chunk_ids]
        return np.rec.fromarrays(
            [region_ids[chunk_ids], start + shift, end + shift, anchors[start] + shift],
            dtype=GROUP_DTYPE,
        )

    def _anchors(self, content: np.ndarray) -> np.ndarray:
        """Return the anchor of the window at each position, breaking hash ties by the leftmost position."""
        ranks = np.ndarray(len(content) - 7, "<u8", content, strides=(1,)) & np.uint64(
            2 ** (8 * min(self.head, 8)) - 1
        )
        ranks *= np.uint64(0x9E3779B97F4A7C15)
        ranks.view("<u4")[::2] = np.arange(len(ranks), dtype=np.uint32)
        covered = 1
        num_candidates = self.window - self.head + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered += step
        return ranks.astype(np.uint32)


def merge_ranges(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the ranges of each key and merge those that overlap or are adjacent. Positions must be below 2**32."""
    order = np.lexsort((starts, keys))
    keys = keys[order]
    starts = starts[order].astype(np.int64)
    ends = ends[order].astype(np.int64)
    key_offsets = np.cumsum(keys != np.roll(keys, 1)) << 32
    running_max_end = np.maximum.accumulate(ends + key_offsets)
    first_indices = np.flatnonzero(
        starts + key_offsets > np.append(-1, running_max_end)[:-1]
    )
    return (
        keys[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )
