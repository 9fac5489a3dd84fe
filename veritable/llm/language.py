"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritable.llm.texts import U64, slices

SIZES = (1, 2, 3)
BITS = 16
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.array([code if chr(code).isalpha() else 0 for code in range(sys.maxunicode + 1)], np.uint32)


def grams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all texts in order, the index at which each
    text begins, and the number of letters of each text.  Everything but
    letters counts as a space, and letters are folded to lower case."""
    coded = [np.frombuffer((" " + t.lower() + "  ").encode("utf-32-le", "replace"), np.uint32) for t in texts]
    ends = np.cumsum([len(c) for c in coded])
    codes = _letters()[np.concatenate(coded)].astype(U64)
    starts = np.concatenate([[0], ends[:-1]])
    hashed = np.zeros(len(codes), U64)
    found = np.empty((len(codes), len(SIZES)), np.int64)
    for i in range(max(SIZES)):
        hashed[: len(codes) - i] = (hashed[: len(codes) - i] + codes[i:] + U64(1)) * U64(0x9E3779B97F4A7C15)
        if i + 1 in SIZES:
            found[:, SIZES.index(i + 1)] = (hashed ^ (hashed >> U64(29))) >> U64(64 - BITS)
    return found.ravel(), starts * len(SIZES), np.add.reduceat(codes > 0, starts, dtype=np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log probability of every bucket in each
    (float32, one row for a bucket), less the mean over the languages."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        texts, names = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for name in set(names):
            found = grams([t for t, n in zip(texts, names, strict=True) if n == name])[0]
            totals[name] = totals.get(name, 0) + np.bincount(found, minlength=1 << BITS)
    for name, counts in totals.items():
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(some), pa.string()), "bucket": some.astype(np.int32), "n": counts[some]})


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", sample_rows: int = 4000) -> LanguageModel:
    """Learn from rows with a text and a language, about ``sample_rows`` different
    texts of each language at most; copies of a text count once.  The number of languages must fit a matrix of 65,536 rows
    that is sent to all tasks; no labelled rows give a model without languages."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    texts = rows.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32))
    rate = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, sample_rows / n)])[F.col("lang")]
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30) < rate).distinct()
    counted = drawn.mapInArrow(_count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(set(counted.column("lang").to_pylist())))
    table = np.full((1 << BITS, len(languages)), 0.5)
    place = {name: i for i, name in enumerate(languages)}
    table[np.array(counted.column("bucket")), [place[name] for name in counted.column("lang").to_pylist()]] += np.array(counted.column("n"))
    logs = np.log(table / table.sum(axis=0))
    return LanguageModel(languages, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32))


def _predict(model: LanguageModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 19):
            found, starts, letters = grams([t or "" for t in batch.column("text").to_pylist()])
            known = letters > 0
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if model.languages:
                sums = np.add.reduceat(model.weights[found], starts, axis=0).astype(np.float64)
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                names[known] = np.array(model.languages, object)[sums.argmax(axis=1)][known]
                scores[known] = (1 / odds.sum(axis=1))[known]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns)), pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"]
            )

    return run


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of every text: the columns ``keep``, ``lang_pred`` and ``score``.

    ``score`` is the probability of the language among those learned.  Null
    texts and texts without a letter are ``und`` with score 0; equally likely
    languages go to the first by name.
    """
    names = {c: "text" if c == text_column else f"c{i}" for i, c in enumerate(keep)}
    others = {c: n for c, n in names.items() if n != "text"}
    rows = docs.select(*[F.col(c).alias(n) for c, n in others.items()], F.col(text_column).cast("string").alias("text"))
    schema = "".join(f"{n} {docs.schema[c].dataType.simpleString()}, " for c, n in others.items())
    found = rows.mapInArrow(_predict(model), f"{schema}text string, lang_pred string, score double")
    return found.select(*[F.col(n).alias(c) for c, n in names.items()], "lang_pred", "score")


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to one of ``parts`` folds drawn by the CRC-32 of its key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts)) == part
