"""Elias-Fano encoding of a non-decreasing sequence, with constant-time random access.

Each of n values up to u is split in two. The low ``log2(u / n)`` bits are stored verbatim. The
high part sets one bit, at ``high part + index``, in a vector of about 2n bits. Element i is decoded
by a *select* query for the i-th set bit. This uses about ``2 + log2(u / n)`` bits per value, within
one bit of the information-theoretic lower bound.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# The position of every 256th set bit is stored as a uint32, so a select scans only one block.
BLOCK_SIZE = 256
MAX_VALUES = 1 << 30
_HEADER = struct.Struct("<IBq")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of ``count`` signed 64-bit integers, stored relative to the first."""

    count: int
    low_width: int
    first: int
    block_starts: np.ndarray
    low_bits: np.ndarray
    high_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of 1 to ``MAX_VALUES`` values."""
        values = np.asarray(values, np.int64)
        if not 0 < len(values) <= MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(f"expected 1 to {MAX_VALUES:,} values in ascending order")
        offsets = (values - values[0]).view(np.uint64)
        width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        low = np.unpackbits(
            offsets[:, None].view(np.uint8), axis=1, count=width, bitorder="little"
        )
        set_bits = (offsets >> width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(set_bits[-1] + 1, bool)
        high[set_bits] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return cls(
            len(values),
            width,
            int(values[0]),
            set_bits[::BLOCK_SIZE].astype("<u4"),
            *packed,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize the output of ``to_bytes`` without unpacking the bits."""
        count, width, first = _HEADER.unpack_from(data)
        block_starts = np.frombuffer(data, "<u4", -(-count // BLOCK_SIZE), _HEADER.size)
        bits = np.frombuffer(data, np.uint8, offset=_HEADER.size + block_starts.nbytes)
        low_bytes = -(-count * width // 8)
        return cls(
            count, width, first, block_starts, bits[:low_bytes], bits[low_bytes:]
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, block starts, low bits and high bits, in that order."""
        parts = (self.block_starts, self.low_bits, self.high_bits)
        header = _HEADER.pack(self.count, self.low_width, self.first)
        return header + b"".join(part.tobytes() for part in parts)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding only the blocks needed."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(
                f"{start}:{stop} is outside a sequence of {self.count} values"
            )
        first_block, index_in_block = divmod(start, BLOCK_SIZE)
        next_block_starts = self.block_starts[-(-stop // BLOCK_SIZE) :]
        start_bit = int(self.block_starts[first_block])
        stop_bit = (
            int(next_block_starts[0])
            if len(next_block_starts)
            else 8 * len(self.high_bits)
        )
        set_bits = np.flatnonzero(_unpack_bits(self.high_bits, start_bit, stop_bit))[
            index_in_block:
        ][: stop - start]
        high = (set_bits + start_bit - np.arange(start, stop)).astype(np.uint64)

        width = self.low_width
        bits = _unpack_bits(self.low_bits, start * width, stop * width).reshape(
            stop - start, width
        )
        low = bits @ (1 << np.arange(width, dtype=np.uint64))
        return (high << width | low).view(np.int64) + self.first


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
