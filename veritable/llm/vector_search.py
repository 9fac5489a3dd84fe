"""Exact top-k search by inner product with block-at-a-time pruning.

The vectors are stored as forward indexes of document-range blocks: the ids
and integer components of up to ``BLOCK`` consecutive vectors.  A query visits
blocks in the order of the largest score that their component maxima allow and
stops where that bound falls below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veritable.context import shared_dir
from veritable.llm.tables import in_groups, keep

BLOCK, QUERIES = 1024, 8192


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``id`` and ``v``, the components as ``floor(scale * x)``.

    Vectors that are null or hold a null, infinite or NaN component are left
    out, and so are rows without an id.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(F.col(id_column).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_column).cast("bigint").alias("id"), whole.alias("v")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    lengths = np.asarray(column.value_lengths(), dtype=np.int64)
    values = np.asarray(column.flatten(), dtype=np.int64)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            matrix = _matrix(part.column("v"))
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([part.column("id").to_numpy()]), "width": pa.array([matrix.shape[1]], pa.int32()),
                "v": pa.array([matrix.ravel()], pa.list_(pa.int64())),
                "high": pa.array([matrix.max(axis=0)], pa.list_(pa.int64())), "low": pa.array([matrix.min(axis=0)], pa.list_(pa.int64())),
            })


def build_index(vectors: DataFrame, partitions: int | None = None) -> DataFrame:
    """The block table of quantised vectors, stored in the shared folder."""
    ranged = vectors.repartitionByRange(partitions, "id") if partitions else vectors.repartitionByRange("id")
    schema = "ids array<bigint>, width int, v array<bigint>, high array<bigint>, low array<bigint>"
    return keep(ranged.sortWithinPartitions("id").mapInArrow(_pack, schema), "vector_blocks")


class _Best:
    """The k best candidates of each query so far: higher score, then smaller id.
    A score of minus infinity marks a vector that is no candidate."""

    def __init__(self, n: int, k: int):
        self.k, self.floor = k, np.full(n, -np.inf)
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.floor[queries]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
        query = np.concatenate([self.query, queries[row]])
        found = np.concatenate([self.id, ids[column]])
        score = np.concatenate([self.score, scores[row, column].astype(np.int64)])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k
        self.query, self.id, self.score = query[top], found[top], score[top]
        full = place[top] == self.k - 1
        self.floor[self.query[full]] = self.score[full]


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    largest = int(np.abs(queries).max(initial=0))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries), k)
        for batch in batches:
            blocks = []
            for row in batch.to_pylist():
                width = min(row["width"], queries.shape[1])
                matrix = np.array(row["v"], np.int64).reshape(len(row["ids"]), -1)[:, :width]
                reach = largest * max(1, int(np.abs(matrix).max(initial=0))) * max(width, 1)
                kind = np.float64 if reach < 2**53 else np.int64  # float products of whole numbers are exact below 2**53
                q = queries[:, :width].astype(np.float64)
                high, low = np.array(row["high"][:width], np.float64), np.array(row["low"][:width], np.float64)
                bound = np.maximum(q, 0) @ high + np.minimum(q, 0) @ low
                blocks.append((np.array(row["ids"]), matrix.astype(kind), bound * (1 + 1e-9 * np.sign(bound))))
            bounds = np.stack([b[2] for b in blocks], axis=1)
            order = np.argsort(-bounds, axis=1, kind="stable")
            for step in range(len(blocks)):
                turn = order[:, step]
                active = bounds[np.arange(len(queries)), turn] >= best.floor
                if not active.any():
                    break
                for block in np.unique(turn[active]):
                    ids, matrix, _ = blocks[block]
                    chosen = np.flatnonzero(active & (turn == block))
                    scores = queries[chosen, : matrix.shape[1]].astype(matrix.dtype) @ matrix.T
                    if matrix.dtype == np.float64:
                        scores[query_ids[chosen][:, None] == ids] = -np.inf
                        best.add(chosen, ids, scores)
                    else:
                        for one, line in zip(chosen, scores, strict=True):
                            other = ids != query_ids[one]
                            best.add(np.array([one]), ids[other], line[other][None, :])
        yield pa.RecordBatch.from_pydict({"query_id": query_ids[best.query], "vec_id": best.id, "score": best.score})

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates of highest integer inner product for every query.

    Both inputs come from :func:`quantised`.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a
    candidate with the query's own id is left out.  Fewer candidates than
    ``k`` are all returned; no queries or no candidates give no rows.  A query
    id that repeats is answered once, for one of its rows; a candidate row that
    repeats counts each time.  Vectors of different length are compared over
    the components that both have.

    Queries are read in groups of about ``QUERIES``, which bounds what is sent
    to the tasks; every group runs over all blocks.
    """
    spark = candidates.sparkSession
    index = build_index(candidates)
    stored = keep(queries.groupBy("id").agg(F.min("v").alias("v")), "queries")
    path = shared_dir(spark, "llm/neighbours")
    schema = "query_id bigint, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    for group in in_groups(stored, "id", QUERIES):
        search = _search(group.column("id").to_numpy(), _matrix(group.column("v")), k)
        index.mapInArrow(search, schema).write.mode("append").parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
