"""Ascending integers in near-minimal space, readable at any position.

Each value is split: its low bits are packed as they are, and its high part is
a one in a bit string, placed at that part's value plus the number of values
before it. The i-th one is found from counts of ones before each block of 512
bits, kept as 32-bit integers; no table of 64-bit offsets is needed.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64  # bytes


class EliasFano:
    """A read-only ascending sequence; equal neighbours are allowed."""

    def __init__(self, n: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.n, self.least, self.low_bits = n, least, low_bits
        self.low, self.high, self.ranks = low, high, ranks

    @classmethod
    def of(cls, values) -> EliasFano:
        values = np.asarray(values, "int64")
        least = int(values[0]) if len(values) else 0
        rest = values.view("uint64") - np.uint64(least % (1 << 64))
        span = int(rest[-1]) if len(values) else 0
        low_bits = max(0, (span // max(1, len(values))).bit_length() - 1)
        shifts = np.arange(low_bits, dtype="uint64")
        bits = [((rest[i:i + 65536, None] >> shifts) & np.uint64(1)).astype("uint8").ravel()
                for i in range(0, len(rest), 65536)]
        low = np.packbits(np.concatenate([*bits, np.zeros(0, "uint8")]), bitorder="little")
        ones = (rest >> np.uint64(low_bits)).astype("int64") + np.arange(len(rest))
        marks = np.zeros((int(ones[-1]) // (8 * BLOCK) + 1) * 8 * BLOCK if len(ones) else 0, "uint8")
        marks[ones] = 1
        counts = marks.reshape(-1, 8 * BLOCK).sum(axis=1)
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4") if len(counts) else np.zeros(0, "<u4")
        return cls(len(values), least, low_bits, low, np.packbits(marks, bitorder="little"), ranks)

    def __len__(self) -> int:
        return self.n

    def select(self, positions) -> np.ndarray:
        """The values at these positions."""
        at = np.asarray(positions, "int64")
        block = np.searchsorted(self.ranks, at, side="right") - 1
        bits = np.unpackbits(self.high.reshape(-1, BLOCK)[block], axis=1, bitorder="little")
        nth = at - self.ranks[block]
        one = (np.cumsum(bits, axis=1, dtype="int64") == (nth + 1)[:, None]).argmax(axis=1)
        value = (block * 8 * BLOCK + one - at).astype("uint64") << np.uint64(self.low_bits)
        padded = np.concatenate([self.low, np.zeros(9, "uint8")]).astype("uint64")
        first = at * self.low_bits
        byte, shift = first >> 3, (first & 7).astype("uint64")
        word = np.zeros(len(at), "uint64")
        for k in range(8):
            word |= padded[byte + k] << np.uint64(8 * k)
        word >>= shift
        word |= np.where(shift > 0, padded[byte + 8] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        value |= word & np.uint64((1 << self.low_bits) - 1)
        return (value + np.uint64(self.least % (1 << 64))).view("int64")

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.least, self.low_bits, len(self.low), len(self.high)], "<i8")
        return b"".join(part.tobytes() for part in (head, self.low, self.high, self.ranks))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, least, low_bits, n_low, n_high = map(int, np.frombuffer(data, "<i8", 5))
        low = np.frombuffer(data, "uint8", n_low, 40)
        high = np.frombuffer(data, "uint8", n_high, 40 + n_low)
        return cls(n, least, low_bits, low, high, np.frombuffer(data, "<u4", n_high // BLOCK, 40 + n_low + n_high))
