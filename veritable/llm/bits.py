"""Bit vectors with rank and select, for whole arrays of positions at a time."""

from __future__ import annotations

import numpy as np

from veritable.llm.texts import U64


class Bits:
    """Bits in 64-bit words; a running count per word answers both queries."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.append(words, U64(0))
        self.before = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    @classmethod
    def of(cls, flags: np.ndarray) -> "Bits":
        packed = np.packbits(flags, bitorder="little")
        return cls(np.pad(packed, (0, -len(packed) % 8)).view(U64))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each position."""
        at = np.asarray(at, np.int64)
        inside = (U64(1) << (at & 63).astype(U64)) - U64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & inside)

    def select(self, nth: np.ndarray) -> np.ndarray:
        """The position of each ``nth`` one, counted from 0: first its word by
        search in the running counts, then its place by halving the word."""
        word = np.searchsorted(self.before, nth, "right") - 1
        left, bits, at = nth - self.before[word], self.words[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits & U64((1 << width) - 1)).astype(np.int64)
            above = left >= low
            left = left - np.where(above, low, 0)
            bits = np.where(above, bits >> U64(width), bits)
            at = at + width * above
        return at
