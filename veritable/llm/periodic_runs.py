"""Runs: stretches of a text in which the same words come round again and again.

Repeats are found by internal pattern matching.  Blocks of 4, 8, 16, ... words,
laid half a block apart, are looked up in the words that follow them.  A suffix
array holds the occurrences of a block side by side, and a wavelet tree over it
gives the next one at or after a position.  Occurrences closer than half a block
form a progression, so they need no lookups of their own.  The distances are the
candidate periods; comparing the words themselves then decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.llm.bits import Bits
from veritable.llm.texts import slices, text_bytes

SHORTEST = 12
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class WaveletTree:
    """Answers, for ranges of an array, which value comes next at or above a bound."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, Bits.of(ones), len(ones) - np.count_nonzero(ones)))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest value from ``least`` on at the places ``low`` to ``high - 1``;
        ``none`` where there is none.  ``least`` may exceed all values by one bit at most."""
        smaller, a, b = np.zeros(len(low), np.int64), low, high
        for bit, ones, zeros in self.levels:
            p, q, up = ones.rank(a), ones.rank(b), (least >> bit) & 1 == 1
            smaller += np.where(up, b - a - (q - p), 0)
            a, b = np.where(up, zeros + p, a - p), np.where(up, zeros + q, b - q)
        smaller = np.where(least >> len(self.levels) > 0, high - low, smaller)
        found, some, a, b = np.zeros(len(low), np.int64), smaller < high - low, low, high
        for bit, ones, zeros in self.levels:
            p, q = ones.rank(a), ones.rank(b)
            below = b - a - (q - p)
            up = smaller >= below
            found |= up.astype(np.int64) << bit
            smaller = np.where(up, smaller - below, smaller)
            a, b = np.where(up, zeros + p, a - p), np.where(up, zeros + q, b - q)
        return np.where(some, found, none)


def _agreeing(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int, way: int = 1) -> np.ndarray:
    """How many symbols from ``left`` on equal those from ``right`` (a later
    place) on, up to ``limit``; ``way`` -1 goes backwards.  The last symbol is
    unlike all others and stands for what lies outside."""
    length, todo, step, last = np.zeros(len(left), np.int64), np.arange(len(left)), 8, len(symbols) - 1
    while len(todo):
        going = []
        for part in np.array_split(todo, (len(todo) * step >> 20) + 1):
            moved = way * (length[part, None] + np.arange(step))
            one, two = (symbols[np.clip(side[part, None] + moved, -1, last)] for side in (left, right))
            whole = (one == two).all(axis=1)
            length[part] += np.where(whole, step, (one == two).argmin(axis=1))
            going.append(part[whole & (length[part] < limit)])
        todo, step = np.concatenate(going), min(2 * step, 4096)
    return np.minimum(length, limit)


def repeated_blocks(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The part of the suffix array where suffixes share four symbols or more,
    and for each width the blocks that occur again: place, and the range of the
    array that holds their occurrences.

    Suffixes are sorted by prefix doubling; those already alone are left out.
    """
    order = np.argsort(symbols, kind="stable")
    new = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
    rank = np.full(len(symbols) + 1, -1)
    slots, width, found, base = np.arange(len(order)), 1, [], np.zeros(0, np.int64)
    while True:
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(slots)))
        rank[order[slots]] = low = np.repeat(slots[first], size)
        again = np.repeat(size, size) > 1
        if width == 4:
            base = slots[again]
        if width >= 4:
            laid = again & (order[slots] % (width // 2) == 0)
            start = np.searchsorted(base, low[laid])
            found.append((width, order[slots[laid]], start, start + np.repeat(size, size)[laid]))
        slots = slots[again]
        if not len(slots):
            return order[base], found
        suffix = order[slots]
        key = rank[suffix] * (len(symbols) + 1) + rank[np.minimum(suffix + width, len(symbols))] + 1
        by = np.argsort(key, kind="stable")
        order[slots], key = suffix[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        width *= 2


def _distances(symbols: np.ndarray, tree: WaveletTree, width: int, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks with the distances at which they occur again nearby.  Of a stretch
    in which the block's own period goes on, only that period counts."""
    none, reach = 4 * len(symbols), 3 * width - 2
    here = at
    while len(at):
        after = tree.successor(low, high, here + 1, none)
        step, count = after - here, np.ones(len(at), np.int64)
        close = step <= width // 2
        count[close] = (_agreeing(symbols, here[close], after[close], 4 * width) + step[close] - width) // step[close] + 1
        own = here == at
        yield at[own & close], step[own & close]
        far = ~own
        nth = np.arange(count[far].sum()) - np.repeat(np.cumsum(count[far]) - count[far], count[far])
        distance = np.repeat((here - at)[far], count[far]) + nth * np.repeat(step[far], count[far])
        yield np.repeat(at[far], count[far]), distance
        after[close] = tree.successor(low[close], high[close], (here + (count - 1) * step + 1)[close], none)
        near = after - at <= reach
        at, low, high, here = at[near], low[near], high[near], after[near]


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start, then period.

    A run holds its period twice and ``SHORTEST`` symbols at least, and neither
    neighbour continues it.  Symbols are integers from 0 on.
    """
    suffixes, levels = repeated_blocks(symbols)
    tree, symbols = WaveletTree(suffixes), np.append(symbols, -1)
    starts, ends, periods = ([np.zeros(0, np.int64)] for _ in range(3))
    for width, at, low, high in levels:
        block, period = (np.concatenate(part) for part in zip(*_distances(symbols, tree, width, at, low, high), (at[:0], at[:0])))
        # A run without its last period holds max(period, 12 - period) symbols or more, and so a whole block of one width.
        room = np.maximum(period, SHORTEST - period)
        fits = (room >= 3 * width // 2 - 1) & (room < 3 * width - 1)
        if not fits.any():
            continue
        order = np.lexsort((block[fits], period[fits]))
        block, period = block[fits][order], period[fits][order]
        joined = np.append(False, (period[1:] == period[:-1]) & (block[1:] - block[:-1] <= width // 2))
        first, last = block[~joined], block[np.append(~joined[1:], True)]
        period = period[~joined]
        before = _agreeing(symbols, first - 1, first - 1 + period, width, -1)
        behind = _agreeing(symbols, last + width, last + width + period, width)
        start, end = first - before, last + width + behind + period
        # Longer agreement means that a smaller period goes on there, whose blocks give the run.
        good = (before < width) & (behind < width) & (end - start >= np.maximum(SHORTEST, 2 * period))
        for part, values in ((starts, start), (ends, end), (periods, period)):
            part.append(values[good])
    start, end, period = (np.concatenate(part) for part in (starts, ends, periods))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column in order, and per row the index of its first one."""
    raw, offsets = text_bytes(texts)
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(raw)]
    begins[rows] = inside[rows]
    places = np.flatnonzero(begins[inside])
    bounds = np.searchsorted(np.flatnonzero(begins), offsets)
    letters = raw[inside]
    ends = np.append(places, len(letters)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(ends), pa.py_buffer(letters)]), bounds


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in slices(batches, limit=1 << 21):
        words, bounds = _words(batch.column("text"))
        codes = np.asarray(words.dictionary_encode().indices, dtype=np.int64)
        row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        # Words of different rows never count as equal.
        start, length, period = find_runs(row * (len(words) + 1) + codes)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        places = np.append(0, np.cumsum(kept))[bounds]
        texts = pc.binary_join(pa.LargeListArray.from_arrays(places, words.filter(pa.array(kept))), pa.scalar(b" ", pa.large_binary()))
        where = row[start]
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[where], length, period)], fields=list(struct))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(where, np.arange(batch.num_rows + 1)), pa.int32()), runs)
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists, texts.cast(pa.binary())], ["id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Returns ``id_column``, ``runs`` (``start`` and ``length`` in words and
    ``period``, by start, then period) and ``collapsed``, whose words are joined
    by one space.  Words are divided by spaces and the codes 9 to 13.  Null and
    empty texts have no runs and collapse to an empty text.  Rows that repeat
    are treated alike, null ids stay, an empty table gives no rows.  A text of
    any length is searched whole in one task; time grows with ``n log n``.
    """
    drawn = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = drawn.mapInArrow(_collapse, f"id {drawn.schema['id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select(F.col("id").alias(id_column), "runs", F.col("collapsed").cast("string").alias("collapsed"))
