"""Compute the CRC-32 of any substring from prefix CRCs.

A CRC is a polynomial remainder over GF(2), so `crc(A + B) = shift(crc(A), len(B)) ^ crc(B)`, where `shift`
multiplies by x^8 per byte. The prefix `A` can therefore be cancelled out, at a cost that does not depend on
the number of words in `B`.
"""

import numpy as np

# The zlib CRC-32 polynomial, in bit-reversed form.
_POLYNOMIAL = np.uint32(0xEDB88320)
# Radix used to decompose shift lengths, and also the number of bytes per scan lane.
_BASE = 64
_DIGITS = 6


class CrcShifter:
    """Advances CRC registers over zero bytes. Shifts are linear, so each is stored as one table per register byte."""

    def __init__(self) -> None:
        self.byte_table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            self.byte_table = self.byte_table >> 1 ^ (self.byte_table & 1) * _POLYNOMIAL
        identity = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        unit_shift = identity >> 8 ^ self.byte_table[identity & 255]
        # `_tables[exponent][digit]` shifts by `digit * _BASE**exponent` bytes.
        self._tables = np.empty((_DIGITS, _BASE, 4, 256), np.uint32)
        for tables in self._tables:
            tables[0] = identity
            for digit in range(1, _BASE):
                tables[digit] = _look_up(unit_shift, tables[digit - 1])
            unit_shift = _look_up(unit_shift, tables[-1])

    def shift(
        self, registers: np.ndarray, lengths: np.ndarray, exponent: int = 0
    ) -> np.ndarray:
        """Advance each register by the corresponding number of zero bytes in `lengths`."""
        shifted = _look_up(self._tables[exponent], registers, lengths % _BASE)
        pending = np.flatnonzero(lengths >= _BASE)
        if len(pending):
            shifted[pending] = self.shift(
                shifted[pending], lengths[pending] // _BASE, exponent + 1
            )
        return shifted

    def shift_all(self, registers: np.ndarray, length: int) -> np.ndarray:
        for tables in self._tables:
            length, digit = divmod(length, _BASE)
            registers = _look_up(tables, registers, digit) if digit else registers
        return registers


class PrefixCrcs:
    """CRC registers for every prefix of a byte buffer, computed in a single scan.

    The buffer is split into lanes that are scanned in parallel. The carry from earlier lanes into each lane
    is then computed with a doubling prefix scan and applied at lookup time.
    """

    def __init__(self, content: np.ndarray, shifter: CrcShifter):
        self._shifter = shifter
        lanes = (
            np.pad(content, (0, _BASE - len(content) % _BASE))
            .reshape(-1, _BASE)
            .T.copy()
        )
        self._within = np.zeros((_BASE + 1, lanes.shape[1]), np.uint32)
        for prev_crc, next_crc, column in zip(self._within, self._within[1:], lanes):
            np.bitwise_xor(
                prev_crc >> 8,
                shifter.byte_table.take(prev_crc.astype(np.uint8) ^ column),
                out=next_crc,
            )
        self._carried = np.append(np.uint32(0), self._within[-1, :-1])
        for stride in (
            1 << bit for bit in range((len(self._carried) - 1).bit_length())
        ):
            self._carried[stride:] ^= shifter.shift_all(
                self._carried[:-stride], stride * _BASE
            )

    def prefixes(self, ends: np.ndarray) -> np.ndarray:
        """Return the CRC register for the prefix ending at each offset in `ends` (exclusive)."""
        lane, offset = ends // _BASE, ends % _BASE
        return (
            self._shifter.shift(self._carried[lane], offset)
            ^ self._within[offset, lane]
        )

    def between(
        self,
        start_registers: np.ndarray,
        end_registers: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the CRC-32 of each substring, given its length and the prefix registers at its start and end."""
        return ~(end_registers ^ self._shifter.shift(~start_registers, lengths))


def _look_up(
    tables: np.ndarray, registers: np.ndarray, table_idx: np.ndarray | int = 0
) -> np.ndarray:
    flat_tables = tables.reshape(-1)
    offset = table_idx * 1024
    result = flat_tables.take(offset + (registers & 255))
    for byte in range(1, 4):
        result ^= flat_tables[256 * byte :].take(offset + (registers >> 8 * byte & 255))
    return result
