"""Text classification by compression with contrasting zstandard dictionaries.

Two dictionaries are made from labelled text.  Both end with the same common
text; before it, a class has the passages that its texts use far more often
than the other's.  A window with such passages gets shorter with its class's
dictionary, and text without them compresses alike with both.  A logistic curve turns the differences into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritable.llm.tables import keep
from veritable.llm.texts import slices

FEATURES = 8
_GRAM, _BUCKETS = 5, 1 << 20


def _gram_buckets(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = max(0, len(codes) - _GRAM + 1)
    found = np.zeros(n, np.uint64)
    for i in range(_GRAM):
        found = found * np.uint64(0x100000001B3) + codes[i: i + n]
    return ((found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def contrasting_passages(own: bytes, other: bytes, size: int, odds: float = 15.0) -> bytes:
    """Passages of ``own`` made of character sequences that are at least
    ``odds`` times as frequent there as in ``other``, the most common last.

    A passage shrinks to its most frequent part, and of passages that contain
    each other the more common one stays alone, so passages carry little of the
    ordinary text around them.
    """
    grams = _gram_buckets(own)
    mine, theirs = np.bincount(grams, minlength=_BUCKETS), np.bincount(_gram_buckets(other), minlength=_BUCKETS)
    marked = mine * len(other) > odds * (theirs + 3.0) * len(own)
    hits = np.flatnonzero(marked[grams])
    if not len(hits):
        return b""
    runs = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
    peaks = np.repeat(np.maximum.reduceat(mine[grams[hits]], runs), np.diff(np.append(runs, len(hits))))
    hits = hits[mine[grams[hits]] * 2 >= peaks]
    covered = np.zeros(len(own) + 1, np.int8)
    for i in range(_GRAM):
        covered[hits + i] = 1
    edges = np.flatnonzero(np.diff(covered, prepend=0))
    found = Counter(own[a: min(b, a + 32)] for a, b in zip(edges[::2], edges[1::2], strict=True))
    chosen, total = [], 0
    for passage, count in sorted(found.items(), key=lambda x: (-x[1], x[0])):
        if count < 3 or total + len(passage) > size:
            break
        if not any(core in passage for core in chosen):
            chosen.append(passage)
            total += len(passage)
    return b"".join(reversed(chosen))


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries, the window length in bytes, and the fitted curve."""

    one: bytes
    zero: bytes
    window: int
    weights: tuple[float, ...] = (0.0,) * (FEATURES + 1)

    def scorer(self) -> "_Scorer":
        return _Scorer(self)


class _Scorer:
    def __init__(self, model: CompressionModel):
        self.model = model
        self.spans = re.compile(rb"(?s).{1,%d}(?:\s|$)|.{%d}" % (model.window, model.window))
        # zstandard stores a window as it is where compression gains next to nothing.  A lead that
        # both dictionaries know lets it compress always, so that every single match shows.
        self.lead = model.zero[-64:]
        self.packers = [self._packer(model.one), self._packer(model.zero)]

    @staticmethod
    def _packer(content: bytes) -> zstandard.ZstdCompressor:
        shape = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=14, hash_log=14, search_log=4, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=0, write_dict_id=0,
        )
        if len(content) < 8:
            return zstandard.ZstdCompressor(compression_params=shape)
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=shape)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=shape)

    def features(self, text: bytes) -> np.ndarray:
        """Per text: mean, largest and summed difference of its windows'
        compressed sizes, and how far the text compresses at all."""
        one, zero = self.packers
        spans = [self.lead + s for s in self.spans.findall(text) or [b""]]
        with_one = np.array([len(one.compress(s)) for s in spans], float)
        with_zero = np.array([len(zero.compress(s)) for s in spans], float)
        gain = with_zero - with_one
        length = len(text) + self.model.window
        ratio = with_zero.sum() / (length + 12 * len(spans))
        return np.array([
            100 * gain.sum() / length, math.log1p(max(0.0, gain.max())), math.log1p(np.maximum(gain - 1, 0).sum()),
            math.log1p(np.maximum(-gain - 1, 0).sum()), 100 * np.maximum(gain - 1, 0).sum() / length, ratio, ratio * ratio, math.log1p(len(text)),
        ])

    def score(self, text: bytes) -> float:
        weights = self.model.weights
        line = float(np.dot(self.features(text), weights[1:])) + weights[0]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, line))))


def fit_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton steps; features are scaled inside."""
    if not len(labels):
        return (0.0,) * (FEATURES + 1)
    middle, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(labels)), (features - middle) / spread])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [ridge] * features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    slopes = w[1:] / spread
    return (float(w[0] - slopes @ middle), *map(float, slopes))


def build_dictionaries(ones: bytes, zeros: bytes, window: int, both: bool, size: int = 16 << 10, common: int = 1 << 10) -> CompressionModel:
    """Dictionaries from the text of either class.  With ``both`` each class has
    passages of its own; else class 0 is ordinary text and only class 1 has."""
    shared = zeros[:common]
    return CompressionModel(
        contrasting_passages(ones, zeros, size) + shared, (contrasting_passages(zeros, ones, size) if both else b"") + shared, window
    )


def _pieces(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            rows = [(label, t[i: i + size]) for t, label in zip(texts, batch.column("label").to_pylist(), strict=True) for i in range(0, len(t), size)]
            yield pa.RecordBatch.from_pydict({"label": pa.array([r[0] for r in rows], pa.int32()), "piece": pa.array([r[1] for r in rows], pa.binary())})

    return run


def _measure(model: CompressionModel, calibrated: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in slices(batches):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            if calibrated:
                found = pa.array([scorer.score(t) for t in texts], pa.float64())
            else:
                found = pa.array([scorer.features(t).tolist() for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [batch.schema.names[0], "found"])

    return run


def _share(column: str, salt: str) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)


def train(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str,
    both: bool, window: int = 48, sample_rows: int = 24_000, sample_bytes: int = 6 << 20,
) -> CompressionModel:
    """Fit a model to the texts of labelled rows (label 0 or 1).

    ``both`` is as in :func:`build_dictionaries`.  At most about ``sample_rows`` labelled rows take part, evenly from both
    classes where there are enough, and at most about ``sample_bytes`` of text
    for each class go into the dictionaries.  One half of the rows gives the
    dictionaries, the other half the curve.  Without rows of both classes every
    score is 0.5.  Rows without label or text are not used.
    """
    marked = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    counts = {r["label"]: r["n"] for r in marked.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return CompressionModel(b"", b"", window)
    rate = F.when(F.col("label") == 1, sample_rows / 2 / counts[1]).otherwise(sample_rows / 2 / counts[0])
    chosen = F.broadcast(marked.where(_share("id", "rows") < rate).withColumn("half", _share("id", "half") < 0.5))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    texts = keep(texts.join(chosen, "id").select("half", "label", "text"), "labelled_texts")
    first = texts.where("half")
    sizes = {r["label"]: max(1, r["n"]) for r in first.groupBy("label").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    kept = F.when(F.col("label") == 1, sample_bytes / sizes.get(1, 1)).otherwise(sample_bytes / sizes.get(0, 1))
    drawn = first.select("label", "text").mapInArrow(_pieces(512), "label int, piece binary").where(_share("piece", "piece") < kept).toArrow()
    # Sorted by a hash, so that the dictionaries don't depend on the order in which tasks end; copies count once.
    pieces = sorted(set(zip(drawn.column("piece").to_pylist(), drawn.column("label").to_pylist(), strict=True)), key=lambda r: (crc32(r[0]), r))
    ones, zeros = (b"\n".join(piece for piece, label in pieces if label == kind) for kind in (1, 0))
    model = build_dictionaries(ones, zeros, window, both)
    rest = texts.where("not half").select("label", "text").mapInArrow(_measure(model, False), "label int, found array<double>").toArrow()
    weights = fit_curve(np.array(rest.column("found").to_pylist(), float).reshape(-1, FEATURES), np.array(rest.column("label"), float))
    # The sample is balanced; the curve is moved back to the labels' own shares.
    taken = [min(counts[k], sample_rows / 2) for k in (0, 1)]
    prior = math.log(counts[1] / counts[0]) - math.log(taken[1] / taken[0])
    return CompressionModel(model.one, model.zero, window, (weights[0] + prior, *weights[1:]))


def classify(docs: DataFrame, model: CompressionModel, id_column: str, text_column: str) -> DataFrame:
    """``id_column`` and ``score`` (0 to 1) of every row, from its whole text.
    A null text counts as empty; the score of an empty text is the model's for no evidence."""
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    found = rows.mapInArrow(_measure(model, True), f"id {kind}, found double")
    return found.select(F.col("id").alias(id_column), F.col("found").alias("score"))
