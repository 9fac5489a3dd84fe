"""A word-pair language model in a trie of flat, compact levels.

The first level holds the words that follow (``w``), the second the words before
them (``v``).  Monotone sequences (the words of a shard, the pointers from a word
to its pairs) are Elias-Fano coded: high parts in unary with rank and select, low
parts in as few bytes as they need.  A pair is found by successor search among
those of its word alone, and has its smoothed weight in 16 bits.

The probability of ``w`` after ``v`` is ``(c(v, w) + k p(w)) / (c(v) + k)``, with
``p`` the frequency of single words (a word never seen counts as seen once).  It falls into a part that needs
``w`` and its pairs and a part that needs ``v`` alone, so one lookup per word
and pair yields the whole score.

Both levels are divided among shards by word, so the model may be of any size.
Documents don't move: tasks count the pairs in a block of texts, send each group
of shards its part of them and add up what comes back for the block.  The pairs
of very common words are spread over all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.llm.bits import Bits
from veritable.llm.tables import keep
from veritable.llm.texts import U64, hash_words, mix, slices

# Marks of a text's beginning and end; they are treated as words.
START, END = U64(0x243F6A8885A308D3), U64(0x13198A2E03707344)
_SCALE = 4096
# Words that hold more than this share of all tokens are known to every task.
_COMMON = 1 / 1024
_SHARD_TOKENS, _BLOCK_TOKENS, _BLOCK_TEXTS = 1 << 20, 1 << 20, (1 << 16) - 1
# How many shards one task may hold at a time.
_HELD = 32
_LEVELS = ("word_high", "word_low", "pointer_high", "pointer_low", "counts", "before", "weights")


def _fold() -> np.ndarray:
    """White space divides words and A to Z become lower case.  The zero byte
    takes the value of a tab, which no word holds."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 9
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


_WORDS = _fold()


class Monotone:
    """An Elias-Fano coded sequence that never falls."""

    def __init__(self, high: np.ndarray, low: np.ndarray, bits: int) -> None:
        self.ones, self.zeros = Bits(high), Bits(~high)
        self.low, self.bits = low, bits

    @staticmethod
    def levels(values: np.ndarray, largest: int) -> tuple[bytes, bytes]:
        bits = Monotone.low_bits(len(values), largest)
        flags = np.zeros((largest >> bits) + len(values) + 1, bool)
        flags[(values >> U64(bits)).astype(np.int64) + np.arange(len(values))] = True
        low = (values & U64((1 << bits) - 1)).view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)]
        return Bits.of(flags).words[:-1].tobytes(), low.tobytes()

    @staticmethod
    def low_bits(count: int, largest: int) -> int:
        return max(0, largest.bit_length() - max(count, 1).bit_length())

    @classmethod
    def view(cls, high: bytes, low: bytes, count: int, largest: int) -> "Monotone":
        bits = cls.low_bits(count, largest)
        return cls(np.frombuffer(high, U64), np.frombuffer(low, np.uint8).reshape(count, -(-bits // 8)), bits)

    def _low(self, at: np.ndarray) -> np.ndarray:
        whole = np.zeros((len(at), 8), np.uint8)
        whole[:, : self.low.shape[1]] = self.low[at]
        return whole.view(U64).ravel()

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return ((self.ones.select(at) - at) << self.bits) | self._low(at).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 if it is missing."""
        high = (values >> U64(self.bits)).astype(np.int64)
        until = self.zeros.select(high) - high
        since = np.where(high > 0, self.zeros.select(np.maximum(high - 1, 0)) - high + 1, 0)
        return _search(self._low, values & U64((1 << self.bits) - 1), since, until)


def _search(get, wanted: np.ndarray, since: np.ndarray, until: np.ndarray) -> np.ndarray:
    """Where ``wanted`` stands among the sorted values ``get(since)`` to
    ``get(until - 1)``, -1 if it does not."""
    low, high = since.copy(), until.copy()
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) >> 1
        less = get(middle) < wanted[todo]
        low[todo[less]], high[todo[~less]] = middle[less] + 1, middle[~less]
        todo = todo[low[todo] < high[todo]]
    inside = np.flatnonzero(low < until)
    found = np.full(len(wanted), -1)
    inside = inside[get(low[inside]) == wanted[inside]]
    found[inside] = low[inside]
    return found


@dataclass(frozen=True)
class Model:
    """``shards`` holds the levels of ``parts`` shards, of which ``group`` are
    asked together; the rest applies to all of them."""

    shards: DataFrame
    parts: int
    group: int
    tokens: int
    words: int
    texts: int
    common: np.ndarray
    common_counts: np.ndarray
    prior: float


def _blocks(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Texts in blocks, with the hashes of all their words and the row of each."""
    rows, words, places, texts, tokens = [], [], [], 0, 0
    for batch in slices(batches):
        for start in range(0, batch.num_rows, _BLOCK_TEXTS // 2):
            part = batch.slice(start, _BLOCK_TEXTS // 2)
            found, bounds = hash_words(part.column("text"), _WORDS)
            found = np.insert(found, bounds[1:], END)
            if rows and (texts + part.num_rows > _BLOCK_TEXTS or tokens + len(found) > _BLOCK_TOKENS):
                yield pa.Table.from_batches(rows), np.concatenate(words), np.concatenate(places)
                rows, words, places, texts, tokens = [], [], [], 0, 0
            rows.append(part.select(columns))
            words.append(found)
            places.append(np.repeat(np.arange(texts, texts + part.num_rows), np.diff(bounds) + 1))
            texts, tokens = texts + part.num_rows, tokens + len(found)
    if rows:
        yield pa.Table.from_batches(rows), np.concatenate(words), np.concatenate(places)


def _frequent(share: float):
    """Of each block the number of tokens (no word), the number of texts (the
    end) and the counts of words that hold more than ``share`` of it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, places in _blocks(batches, []):
            found, counts = np.unique(words[words != END], return_counts=True)
            many = counts > len(words) * share
            found, counts = found[many].view(np.int64).tolist(), counts[many].tolist()
            yield pa.RecordBatch.from_arrays([pa.array([None, int(END), *found], pa.int64()), pa.array([len(words), int(places[-1]) + 1, *counts], pa.int64())], ["word", "n"])

    return run


def _count_among(chosen: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _blocks(batches, []):
            at = np.minimum(np.searchsorted(chosen, words), len(chosen) - 1)
            counts = np.bincount(at[chosen[at] == words], minlength=len(chosen))
            yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64)), pa.array(counts, pa.int64())], ["word", "n"])

    return run


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))


def _lengths(starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.flatnonzero(starts), len(starts)))


def _packed(parts: int, common: np.ndarray, group: int = 0):
    """For each shard one row per block of texts, with the pairs that it answers
    for: the words, how many words stand before each, those words, and how often
    each pair occurs.

    With ``group`` rows are for that many shards each and ask about single
    texts: ``shards`` names the shard of each word, ``spans`` says how many texts
    have a pair and ``refs`` which.  The first row of a block names its texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (rows, words, places) in enumerate(_blocks(batches, ["id"] if group else [])):
            known, codes = np.unique(np.append(words, START), return_inverse=True)
            start, codes = codes[-1], codes[:-1]
            before = np.append(start, codes[:-1])
            before[_starts(places)] = start
            # One number holds a pair and its text, so one sort brings equal ones together.
            wide, narrow = len(known).bit_length(), int(places[-1]).bit_length() if group else 0
            key = ((codes << wide) | before) << narrow
            key, times = np.unique(key | places if group else key, return_counts=True)
            text, pair = key & ((1 << narrow) - 1), key >> narrow
            word, before = pair >> wide, pair & ((1 << wide) - 1)
            spread = np.isin(known, common)[word]
            shard = (mix(known[word] + np.where(spread, known[before], U64(0))) % U64(parts)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            part = shard[order] // max(group, 1)
            names = {"ids": pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("id").combine_chunks()), "tokens": _binary(np.bincount(places))} if group else {}
            for some in np.split(order, np.flatnonzero(_starts(part))[1:]):
                new_word, new_pair = _starts(word[some], shard[some]), _starts(pair[some])
                first = some[new_pair]
                packed = {
                    "part": pa.array([shard[some[0]] // max(group, 1)], pa.int32()), "words": _binary(known[word[some[new_word]]]),
                    "sizes": _binary(_lengths(new_word[new_pair]).astype(np.uint32)), "before": _binary((known[before[first]] >> U64(32)).astype(np.uint32)),
                    "times": _binary(times[some].astype(np.uint32)),
                }
                if group:
                    packed |= {
                        "block": pa.array([(TaskContext.get().partitionId() << 32) + number]), "shards": _binary(shard[some[new_word]]),
                        "spans": _binary(_lengths(new_pair).astype(np.uint16)), "refs": _binary(text[some].astype(np.uint16)), **names,
                    }
                    names = {c: pa.nulls(1, v.type) for c, v in names.items()}
                yield pa.RecordBatch.from_pydict(packed)

    return run


def _binary(values: np.ndarray) -> pa.Array:
    """An array as one cell.  The first bytes of all values come first, then the
    second ones: the upper bytes of sorted or small values compress well."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.array([zstandard.compress(np.ascontiguousarray(planes), 1)], pa.binary())


def _values(cell: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.repeat(_values(row["words"], U64), _values(row["sizes"], np.uint32)), _values(row["before"], np.uint32), _values(row["times"], np.uint32)


def _summed(word: np.ndarray, before: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((before, word))
    word, before = word[order], before[order]
    first = np.flatnonzero(_starts(word, before))
    return word[first], before[first], np.add.reduceat(times[order], first, dtype=np.int64)


def _levels_of(word: np.ndarray, before: np.ndarray, times: np.ndarray, common: np.ndarray, common_counts: np.ndarray, prior: float, tokens: int) -> dict:
    first = np.flatnonzero(_starts(word))
    known, counts = word[first], np.add.reduceat(times, first)
    spread = np.isin(known, common)
    counts[spread] = common_counts[np.searchsorted(common, known[spread])]
    pointers = np.append(first, len(word))
    weights = np.log10(times + np.repeat(prior * counts / (tokens + 1), np.diff(pointers)))
    levels = (
        *Monotone.levels(known, 2**64 - 1), *Monotone.levels(pointers.astype(U64), len(word)), counts.tobytes(), before.tobytes(),
        np.round(weights * _SCALE).astype(np.uint16).tobytes(),
    )
    return {"own_words": int((~spread).sum()), **dict(zip(_LEVELS, levels))}


def _build(*settings):
    """Sum the counts of each shard and lay out its levels; rows come by shard."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int32()), ("own_words", pa.int64()), *((c, pa.binary()) for c in _LEVELS)])
        shard, held, size, whole = None, [], 0, 0

        def levels() -> pa.RecordBatch:
            pairs = _summed(*(np.concatenate(part) for part in zip(*held)))
            return pa.RecordBatch.from_pylist([{"shard": shard, **_levels_of(*pairs, *settings)}], schema)

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["part"] != shard:
                    if held:
                        yield levels()
                    shard, held, size, whole = row["part"], [], 0, 0
                held.append(_unpack(row))
                size += len(held[-1][0])
                if size > 2 * whole + _SHARD_TOKENS:
                    held = [_summed(*(np.concatenate(part) for part in zip(*held)))]
                    size = whole = len(held[0][0])
        if held:
            yield levels()

    return run


def train(docs: DataFrame, text_column: str = "text", prior: float = 500.0) -> Model:
    """Count all texts of ``docs`` and lay out the model.

    ``prior`` is the weight of single-word frequencies against the words seen
    after the same word.  Nulls count as empty texts, each of which teaches one
    end.  Only the common words are collected, at most 2,048.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # A word holding a share of all tokens holds half of that share in blocks that are at least half as rich in it.
    frequent = keep(texts.mapInArrow(_frequent(_COMMON / 2), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent_words")
    totals = {r["word"]: r["n"] for r in frequent.where(F.col("word").isNull() | (F.col("word") == int(END))).collect()}
    tokens, ends = totals.get(None, 0), totals.get(int(END), 0)
    likely = frequent.where((F.col("n") > tokens * _COMMON / 2) | (F.col("word") == int(END))).select("word").dropna().toPandas()
    common = np.sort(likely["word"].to_numpy(np.int64).view(U64))
    counts = np.zeros(len(common), np.int64)
    if tokens:
        exact = texts.mapInArrow(_count_among(common), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
        counts[np.searchsorted(common, exact["word"].to_numpy(np.int64).view(U64))] = exact["n"]
    parts = math.ceil(max(tokens, 1) / _SHARD_TOKENS)
    packed = texts.mapInArrow(_packed(parts, common), "part int, words binary, sizes binary, before binary, times binary")
    levels = packed.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(
        _build(common, counts, prior, tokens), "shard int, own_words long, " + ", ".join(f"{c} binary" for c in _LEVELS)
    )
    shards = keep(levels, "ngram_levels")
    words = len(common) + (shards.agg(F.sum("own_words")).first()[0] or 0)
    # Few groups mean few answers to add up; all cores should have one.
    groups = max(4 * docs.sparkSession.sparkContext.defaultParallelism, math.ceil(parts / _HELD))
    return Model(shards.drop("own_words"), parts, math.ceil(parts / groups), tokens, words, ends, common, counts, prior)


class _Shard:
    """The levels of a shard, read in place."""

    def __init__(self, row: dict | None) -> None:
        self.empty = row is None
        if row:
            self.counts, self.before, self.weights = (np.frombuffer(row[c], t) for c, t in (("counts", np.int64), ("before", np.uint32), ("weights", np.uint16)))
            self.words = Monotone.view(row["word_high"], row["word_low"], len(self.counts), 2**64 - 1)
            self.pointers = Monotone.view(row["pointer_high"], row["pointer_low"], len(self.counts) + 1, len(self.before))

    def look_up(self, words: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word, and the weight of each of its pairs (nan if unseen)."""
        counts, weights = np.zeros(len(words), np.int64), np.full(len(before), np.nan)
        if not self.empty:
            at = self.words.find(words)
            some = at >= 0
            counts[some] = self.counts[at[some]]
            since, until = np.zeros((2, len(words)), np.int64)
            since[some], until[some] = self.pointers[at[some]], self.pointers[at[some] + 1]
            place = _search(self.before.__getitem__, before, np.repeat(since, sizes), np.repeat(until, sizes))
            weights[place >= 0] = self.weights[place[place >= 0]] / _SCALE
        return counts, weights


def _answer(common: np.ndarray, common_counts: np.ndarray, prior: float, tokens: int, words_known: int, texts: int):
    """What a group of shards adds to the scores of the texts in a block."""
    types = {"words": U64, "shards": np.int32, "sizes": np.uint32, "before_each": np.uint32, "spans": np.uint16, "times": np.uint32, "refs": np.uint16}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, {}
        for whole in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            row = whole.select(["part", "shard", *_LEVELS, *types]).to_pylist()[0]
            if row["part"] != part:
                part, held = row["part"], {}
            if row["shard"] is not None:
                held[row["shard"]] = _Shard(row)
                continue
            words, shards, sizes, before, spans, times, refs = (_values(row[c], t) for c, t in types.items())
            counts, weights, pairs = np.zeros(len(words), np.int64), np.full(len(before), np.nan), np.append(0, np.cumsum(sizes, dtype=np.int64))
            bounds = np.append(np.flatnonzero(_starts(shards)), len(shards))
            for a, b in zip(bounds[:-1], bounds[1:]):
                if shards[a] in held:
                    counts[a:b], weights[pairs[a]: pairs[b]] = held[shards[a]].look_up(words[a:b], sizes[a:b], before[pairs[a]: pairs[b]])
            spread = np.isin(words, common)
            counts[spread] = common_counts[np.searchsorted(common, words[spread])]
            # An end precedes no word; in its place stands the beginning of the text.
            follows = np.log10(np.where(words == END, texts, counts) + prior)
            unseen = np.log10(prior * np.maximum(counts, 1) / (tokens + 1))
            base = np.log10((counts + 0.5) / (tokens + 0.5 * (words_known + 1)))
            pair = np.where(np.isnan(weights), np.repeat(unseen, sizes), weights) - np.repeat(follows, sizes)
            place = np.repeat(np.repeat(np.arange(len(words)), sizes), spans)
            used, refs = np.unique(refs, return_inverse=True)
            total = lambda values: np.bincount(refs, times * values)
            sums = {"refs": used, "known": total((counts > 0)[place]).astype(np.uint32), "base": total(base[place]), "score": total(np.repeat(pair, spans))}
            names = {c: whole.column(c) for c in ("block", "ids", "tokens")}
            yield pa.RecordBatch.from_pydict(names | {c: _binary(v) for c, v in sums.items()})

    return run


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the answers for each block; the row that names its texts comes first."""
    ids, sums = None, []
    for whole in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        if whole.column("ids").is_valid()[0].as_py():
            if sums:
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, sums)], ["id", "tokens", "known", "base", "score"])
            ids, tokens = whole.column("ids").flatten(), _values(whole.column("tokens")[0].as_py(), np.int64)
            sums = [tokens, np.zeros(len(ids), np.int64), np.zeros(len(ids)), np.zeros(len(ids))]
        refs = _values(whole.column("refs")[0].as_py(), np.uint16)
        for values, name, kind in zip(sums[1:], ("known", "base", "score"), (np.uint32, np.float64, np.float64)):
            values[refs] += _values(whole.column(name)[0].as_py(), kind)
    if sums:
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, sums)], ["id", "tokens", "known", "base", "score"])


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every text: ``id_column``, ``n_tokens`` (words and
    one end), ``n_known`` (those seen in training), ``base_score`` (by the
    frequency of single words) and ``score`` (by the word before).

    Null texts count as empty and have one token, the end.  Rows that repeat
    come back as often, null ids stay, an empty table gives no rows.  A model
    trained on nothing gives every text the probability 1.  Words are told apart
    by 64-bit hashes.  A text of any length is one block, of about 100 bytes a
    word in memory.  Texts are known by their place in a block, so ``docs`` must
    give its rows in the same order when a lost task runs again, as stored
    tables do.
    """
    named = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    columns = "words binary, sizes binary, before binary, times binary, block long, shards binary, spans binary, refs binary"
    asked = named.mapInArrow(_packed(model.parts, model.common, model.group), f"part int, {columns}, ids array<{kind}>, tokens binary").withColumnRenamed("before", "before_each")
    shards = model.shards.withColumn("part", F.floor(F.col("shard") / model.group).cast("int"))
    both = shards.unionByName(asked, allowMissingColumns=True)
    # The levels of a group come first, then the questions to it.
    dealt = both.repartition(math.ceil(model.parts / model.group), "part").sortWithinPartitions("part", F.col("shard").isNull())
    answers = dealt.mapInArrow(
        _answer(model.common, model.common_counts, model.prior, model.tokens, model.words, model.texts),
        f"block long, ids array<{kind}>, tokens binary, refs binary, known binary, base binary, score binary",
    )
    sums = answers.repartition("block").sortWithinPartitions("block", F.col("ids").isNull()).mapInArrow(_gather, f"id {kind}, tokens long, known long, base double, score double")
    return sums.select(F.col("id").alias(id_column), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.col("base").alias("base_score"), "score")
