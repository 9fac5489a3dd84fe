"""Vectorised word hashing over Arrow text columns.

A word is a run of ASCII letters and digits and of non-ASCII characters; ASCII
letters are folded to lower case.  Hashes depend on the word alone, so they
agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_GAMMA = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: close inputs give unrelated outputs."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _fold_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for code in range(256):
        if code >= 128 or chr(code).isalnum():
            table[code] = ord(chr(code).lower()) if code < 128 else code
    return table


_FOLD = _fold_table()
_PLACES = mix(np.arange(1, 65, dtype=U64) * _GAMMA) | U64(1)
_BASE = 0x5851F42D4C957F2D
# Bytes hashed at a time, so that a long text takes little more memory than a short one.
_BLOCK = 1 << 20
_powers = [np.ones(1, U64), np.ones(1, U64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, 1 << 20), base, U64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, and
    one row at least, which bounds the memory of the arrays built from it."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null rows are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, fold: np.ndarray = _FOLD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per row the index of its first word
    (one more entry closes the last row).  ``fold`` maps each byte to the value
    that counts for it, or to 0 where it divides words."""
    raw, offsets = text_bytes(texts)
    folded = fold[raw]
    inside = np.zeros(len(raw) + 1, bool)
    np.not_equal(folded, 0, out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    rows = offsets[:-1][offsets[:-1] < len(raw)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    found, first = np.empty(len(starts), U64), 0
    while first < len(starts):
        # A word's hash is a polynomial in its bytes: a difference of running sums, moved to the word's start.
        begin = starts[first]
        last = int(np.searchsorted(starts, begin + _BLOCK))
        part = folded[begin: starts[last] if last < len(starts) else len(raw)]
        power, inverse = _powers_to(len(part))
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(part * power[: len(part)], out=sums[1:])
        at = starts[first:last] - begin
        found[first:last] = mix((np.append(sums[at[1:]], sums[-1]) - sums[at]) * inverse[at])
        first = last
    return found, bounds


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of a row, and the row of each.

    A row of fewer words has one shingle of all its words; one without words
    has none.
    """
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words), U64)
    for i in range(size):
        part = words[i:] * _PLACES[i]
        same = rows[i:] == rows[: len(rows) - i]
        total[: len(part)] += np.where(same, part, U64(0))
    place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    keep = place < np.maximum(np.repeat(counts, counts) - size + 1, 1)
    return mix(total[keep]), rows[keep]
