"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 256. Each block stores deltas from its minimum, bit-packed at the
width needed for a given percentile of them. Deltas that do not fit are exceptions. The block layout is:

    `width` bit planes of 32 bytes each, least significant first
    the position of each of the `exceptions`, one byte each
    the high bits of each exception, little-endian, `patch_bytes` bytes each

One `INDEX_DTYPE` entry per block stores these parameters and the block's byte offset, so any range
of blocks can be read and decoded independently.
"""

import math

import numpy as np

from spanlake.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 256
INDEX_DTYPE = np.dtype(
    [
        ("start", "<u8"),
        ("base", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("patch_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float, start: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and encoded bytes, with offsets from `start`. Pads the last block with its last value."""
    blocks = (
        np.concatenate([values, values[-1:].repeat(-len(values) % BLOCK_SIZE)])
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    index = np.zeros(len(blocks), INDEX_DTYPE)
    sorted_blocks = np.sort(blocks, axis=1)
    base, cutoff, maximum = (
        sorted_blocks[:, rank]
        for rank in (0, max(1, math.ceil(percentile * BLOCK_SIZE)) - 1, -1)
    )
    width = _bit_length(cutoff - base)
    deltas = blocks - base[:, None]
    overflow = deltas >> width[:, None]
    block, position = np.divmod(np.flatnonzero(overflow != 0), BLOCK_SIZE)
    n_exceptions = np.bincount(block, minlength=len(blocks))
    index["base"], index["width"], index["exceptions"] = base, width, n_exceptions
    index["patch_bytes"] = (_bit_length((maximum - base) >> width) + 7) // 8
    index["start"] = start + lengths_to_offsets(block_sizes(index))[:-1]

    matrix = _BlockMatrix(index)
    slot = concat_ranges(0, n_exceptions)
    matrix.positions[block, slot] = position
    matrix.patches[block, slot] = (
        overflow[block, position].view(np.uint8).reshape(-1, 4)
    )
    for bit in range(matrix.planes.shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        matrix.planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(
            -1, _PLANE_BYTES
        )
    return index, matrix.cells[matrix.used]


def decode_blocks(index: np.ndarray, encoded: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks from their index entries. `encoded` must contain exactly those blocks' bytes."""
    matrix = _BlockMatrix(index)
    matrix.cells[matrix.used] = encoded
    deltas = np.zeros(len(index) * BLOCK_SIZE, "<u4")
    for low_bit in range(0, matrix.planes.shape[1], 8):
        byte = np.zeros(len(deltas), np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, matrix.planes.shape[1]))):
            byte += byte
            byte |= np.unpackbits(matrix.planes[:, bit])
        deltas |= byte.astype("<u4") << low_bit
    deltas = deltas.reshape(-1, BLOCK_SIZE)
    n_exceptions = index["exceptions"].astype(np.int64)
    block = np.repeat(np.arange(len(index)), n_exceptions)
    slot = concat_ranges(0, n_exceptions)
    deltas[block, matrix.positions[block, slot]] |= (
        matrix.patches[block, slot].view("<u4")[:, 0] << index["width"][block]
    )
    return (deltas + index["base"][:, None]).ravel()


def block_sizes(index: np.ndarray) -> np.ndarray:
    width = index["width"].astype(np.int64)
    n_exceptions = index["exceptions"].astype(np.int64)
    return width * _PLANE_BYTES + n_exceptions * (1 + index["patch_bytes"])


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype("<u4")


class _BlockMatrix:
    """Byte matrix with one padded row per block.

    `used` is a mask of the `cells` that are serialized. `planes`, `positions` and `patches` are views into `cells`.
    """

    def __init__(self, index: np.ndarray):
        n_blocks = len(index)
        width = int(index["width"].max(initial=0))
        n_slots = int(index["exceptions"].max(initial=0))
        has_plane = np.arange(width) < index["width"][:, None]
        has_slot = np.arange(n_slots) < index["exceptions"][:, None]
        has_patch = has_slot.repeat(4, axis=1) & np.tile(
            np.arange(4) < index["patch_bytes"][:, None], n_slots
        )
        self.used = np.hstack(
            [has_plane.repeat(_PLANE_BYTES, axis=1), has_slot, has_patch]
        )
        self.cells = np.zeros(self.used.shape, np.uint8)
        planes, self.positions, patches = np.hsplit(
            self.cells, [width * _PLANE_BYTES, width * _PLANE_BYTES + n_slots]
        )
        self.planes = planes.reshape(n_blocks, width, _PLANE_BYTES)
        self.patches = patches.reshape(n_blocks, n_slots, 4)
