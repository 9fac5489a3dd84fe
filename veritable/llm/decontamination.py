"""Benchmark leaks found by latent semantic retrieval.

All passages of the corpus enter one random sketch of their TF-IDF matrix,
whose leading singular vectors span a small latent space.  Every passage is
placed in that space and compared with the benchmark by cosine.  Foreign words
around an item lower the cosine, so it is measured against the one that the
item would have with that passage if it stood there whole.  Close passages must
then share most of an item's words in order, its telling words (or its answer)
included.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.context import shared_dir
from veritable.llm.tables import in_groups
from veritable.llm.texts import U64, hash_words, mix, slices

TERMS, SKETCH = 8192, 128
PASSAGE = 48  # words of a passage in the TF-IDF matrix
BLOCK = 12  # words between the passages that are searched
PIECE = 32  # most words of an item that are compared with one passage
CELLS = 1 << 22  # passages times pieces compared at a time
ITEMS = 4096


@dataclass(frozen=True)
class LatentSpace:
    """``terms`` places every term bucket in the latent space, weighted by ``idf``."""

    terms: np.ndarray
    idf: np.ndarray


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> U64(51)).astype(np.int64)


def _every(bounds: np.ndarray, step: int) -> np.ndarray:
    """Every ``step``-th word of each row, from its first."""
    counts = -(-np.diff(bounds) // step)
    return np.repeat(bounds[:-1], counts) + step * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds every passage, with a random sign, to one row of the sketch; the last
    two rows count the passages that hold a term, and all passages."""
    total = np.zeros((SKETCH + 2) * TERMS, np.int64)
    for batch in slices(batches, limit=1 << 19):
        every, bounds = hash_words(batch.column("text"))
        begins = np.append(_every(bounds, PASSAGE), len(every))
        for first in range(0, len(begins) - 1, 1 << 13):
            starts = begins[first: first + (1 << 13) + 1]
            words, lengths, starts = every[starts[0]: starts[-1]], np.diff(starts), starts[:-1] - starts[0]
            terms = (words >> U64(51)).astype(np.uint32)
            drawn = mix(np.add.reduceat(words, starts))
            cells = np.repeat(((drawn >> U64(57)) * U64(TERMS)).astype(np.uint32), lengths) + terms
            plus = np.repeat((drawn & U64(1)).astype(bool), lengths)
            for sign, part in ((1, cells[plus]), (-1, cells[~plus])):
                total[: SKETCH * TERMS] += sign * np.bincount(part, minlength=SKETCH * TERMS)
            seen = np.sort(np.repeat(np.arange(len(starts), dtype=np.uint32) * np.uint32(TERMS), lengths) + terms)
            seen = seen[np.append(True, seen[1:] != seen[:-1])]
            total[SKETCH * TERMS: -TERMS] += np.bincount(seen & np.uint32(TERMS - 1), minlength=TERMS)
            total[-TERMS] += len(starts)
    yield pa.RecordBatch.from_pydict({"row": np.arange(SKETCH + 2, dtype=np.int32), "sums": pa.array(list(total.reshape(-1, TERMS)), pa.list_(pa.int64()))})


def latent_space(docs: DataFrame, text_column: str = "text") -> LatentSpace:
    """Randomised singular value decomposition of the TF-IDF matrix of all passages.

    Each task returns a sketch of fixed size, whatever it has read, and Spark
    adds them up; the decomposition itself is one of a 128-row matrix.
    """
    parts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(_sketch, "row int, sums array<bigint>")
    summed = parts.select("row", F.posexplode("sums").alias("term", "n")).where("n <> 0").groupBy("row", "term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((SKETCH + 2, TERMS))
    total[np.array(summed.column("row"), np.int64), np.array(summed.column("term"), np.int64)] = np.array(summed.column("n"))
    return decompose(total)


def decompose(total: np.ndarray) -> LatentSpace:
    """The latent space of a summed sketch with its two rows of counts."""
    idf = np.log((total[-1, 0] + 1) / (total[-2] + 1)).clip(0)
    sketch = total[:SKETCH] * idf
    power, left = np.linalg.eigh(sketch @ sketch.T)
    # Directions weaker than a tenth of the strongest are noise of the sketch.
    strong = power > 0.01 * power.max()
    right = (sketch.T @ left[:, strong]) / np.sqrt(power[strong])
    # Terms keep only their direction, and the mean passage becomes the origin; else the few
    # most frequent terms would make all passages of a language alike.
    share = total[-2] / max(1.0, total[-2].sum())
    right -= share @ right
    right /= np.linalg.norm(right, axis=1, keepdims=True) + 1e-12
    terms = idf[:, None] * right
    return LatentSpace((terms - share @ terms).astype(np.float32), idf)


@dataclass(frozen=True)
class _Piece:
    item: int
    masks: dict[int, int]
    size: int
    telling: frozenset[int]


def common_subsequence(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` with the sequence
    of ``size`` words whose places ``masks`` holds as bits."""
    full = (1 << size) - 1
    row = full
    for word in words:
        hit = row & masks.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return size - row.bit_count()


def _pieces(texts: pa.Array, answers: pa.Array, space: LatentSpace) -> tuple[list[_Piece], np.ndarray]:
    """Items cut evenly into pieces that fit a passage, and their places in the latent space."""
    words, bounds = hash_words(texts)
    known, ends = hash_words(answers)
    pieces, vectors = [], []
    for item in range(len(texts)):
        own = words[bounds[item]: bounds[item + 1]]
        for part in np.array_split(own, max(1, -(-len(own) // PIECE))):
            if not len(part):
                continue
            masks: dict[int, int] = {}
            for i, word in enumerate(part.tolist()):
                masks[word] = masks.get(word, 0) | 1 << i
            answer = known[ends[item]: ends[item + 1]]
            rare = part[np.argsort(-space.idf[_buckets(part)], kind="stable")[: max(1, len(part) // 4)]]
            pieces.append(_Piece(item, masks, len(part), frozenset((answer if len(answer) else rare).tolist())))
            vectors.append(space.terms[_buckets(part)].sum(axis=0))
    return pieces, np.array(vectors, np.float32).reshape(len(pieces), space.terms.shape[1])


def _candidates(words: np.ndarray, starts: np.ndarray, row: np.ndarray, table: np.ndarray, by_length: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks (by number) and pieces such that the passage from the block on, just
    long enough to hold the piece wherever it begins in the block, is close to it.
    ``starts`` has the first word of each block and the end of the last."""
    terms = np.append(_buckets(words), np.full(BLOCK, TERMS))
    blocks = table[terms[starts[:-1]]]
    more = np.empty_like(blocks)
    for i in range(1, BLOCK):
        # Blocks at the end of a row are filled up with a term that adds nothing.
        blocks += table.take(np.where(starts[:-1] + i < starts[1:], terms[starts[:-1] + i], TERMS), axis=0, out=more, mode="clip")
    passages = blocks.copy()
    for length in range(1, max(by_length) + 1):
        if length > 1:
            passages[: 1 - length] += blocks[length - 1:] * (row[length - 1:] == row[: 1 - length])[:, None]
        if length in by_length:
            own, vectors, cuts = by_length[length]
            at, piece = np.divmod(np.flatnonzero(passages @ vectors.T >= cuts), len(own))
            yield at, own[piece]


def _held(telling: np.ndarray, words: np.ndarray, begin: np.ndarray, end: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """At least as many as there are telling words of ``piece`` from ``begin`` to ``end``."""
    held = np.zeros(len(begin), np.uint8)
    if len(begin):
        first, width = begin.min(), int((end - begin).max())
        cells = np.append(_buckets(words[first: end.max()]), np.zeros(width, np.int64)) * telling.shape[1]
        flat, begin = telling.ravel(), begin - first
        for i in range(width):
            held += flat.take(cells.take(begin + i) + piece)
    return held.astype(np.int64)


def _search(space: LatentSpace, pieces: list[_Piece], vectors: np.ndarray, least_cosine: float, least_overlap: float):
    lengths = np.array([-(-(p.size + BLOCK - 1) // BLOCK) for p in pieces], np.int64)
    # A passage P that holds the piece q whole has a cosine of about |q| / |P| with it,
    # so the cosine reaches a share of that where P.q reaches the same share of q.q.
    cuts = least_cosine * np.einsum("ij,ij->i", vectors, vectors) - np.float32(1e-6)
    by_length = {int(n): (own := np.flatnonzero(lengths == n), vectors[own], cuts[own]) for n in np.unique(lengths)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.vstack([space.terms, np.zeros((1, space.terms.shape[1]), np.float32)])
        telling = np.zeros((TERMS, len(pieces)), np.uint8)
        for i, piece in enumerate(pieces):
            telling[_buckets(np.array(list(piece.telling), U64)), i] = 1
        needed = np.array([len(p.telling) for p in pieces])
        step = max(1 << 8, CELLS // max(1, len(pieces)))
        for batch in slices(batches, limit=1 << 18):
            words, bounds = hash_words(batch.column("text"))
            found: dict[tuple[int, int], float] = {}
            starts = np.append(_every(bounds, BLOCK), len(words))
            row = np.searchsorted(bounds, starts[:-1], "right") - 1
            for first in range(0, len(row) if pieces else 0, step):
                # The blocks after the last one complete the passages that begin before them.
                last = min(first + step + int(lengths.max()) - 1, len(row))
                base = starts[first]
                for at, piece in _candidates(words[base: starts[last]], starts[first: last + 1] - base, row[first:last], table, by_length):
                    at = at + first
                    begin = np.maximum(bounds[row[at]], starts[at] - BLOCK // 2)
                    end = np.minimum(bounds[row[at] + 1], starts[at] + lengths[piece] * BLOCK + BLOCK // 2)
                    likely = np.flatnonzero(2 * _held(telling, words, begin, end, piece) >= needed[piece])
                    for doc, which, start, stop in zip(*(x[likely].tolist() for x in (row[at], piece, begin, end)), strict=True):
                        want = pieces[which]
                        if found.get((doc, want.item), 0.0) == 1.0:
                            continue
                        near = words[start:stop].tolist()
                        if 2 * len(want.telling.intersection(near)) < len(want.telling):
                            continue
                        overlap = common_subsequence(want.masks, want.size, near) / want.size
                        if overlap >= least_overlap:
                            found[doc, want.item] = max(overlap, found.get((doc, want.item), 0.0))
            docs = batch.column("id").take(pa.array([d for d, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([docs, pa.array([i for _, i in found], pa.int32()), pa.array(found.values(), pa.float64())], ["id", "item", "overlap"])

    return run


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text: str = "text", answer_column: str | None = None,
    least_cosine: float = 0.5, least_overlap: float = 0.7,
) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of it.

    Returns ``id_column``, ``item_column`` and ``overlap`` (share of the words
    of the best matching part of the item that the document has in the same
    order), one row for each pair.  Items of more than 32 words are cut into
    parts, and one part is enough.  A match needs half of the answer's words,
    or without an answer half of the item's rarest words, in the same passage.

    All passages of all documents are searched.  One is compared with a part
    if its cosine with it is at least ``least_cosine`` of the cosine it would
    have if it held the part whole, however common the part's words are.  Long
    texts are worked through piece by piece.  Items are read in groups of
    about ``ITEMS``, each of which runs over the whole corpus.  Null and empty
    texts match nothing; rows with equal ids are searched one by one.
    """
    spark = docs.sparkSession
    space = latent_space(docs, text_column)
    answer = F.col(answer_column).cast("string") if answer_column else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text).cast("string").alias("text"), answer.alias("answer"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type, item_type = docs.schema[id_column].dataType, benchmark.schema[item_column].dataType
    path = shared_dir(spark, "llm/leaks")
    schema = f"id {id_type.simpleString()}, item_id {item_type.simpleString()}, overlap double"
    spark.createDataFrame([], schema).write.parquet(path)
    for group in in_groups(items, "text", ITEMS):
        pieces, vectors = _pieces(group.column("text"), group.column("answer"), space)
        search = _search(space, pieces, vectors, least_cosine, least_overlap)
        found = rows.mapInArrow(search, f"id {id_type.simpleString()}, item int, overlap double")
        names = spark.createDataFrame(list(enumerate(group.column("item_id").to_pylist())), f"item int, item_id {item_type.simpleString()}")
        found.join(F.broadcast(names), "item").select("id", "item_id", "overlap").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).select(F.col("id").alias(id_column), F.col("item_id").alias(item_column), "overlap")
