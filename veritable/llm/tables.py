"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.context import shared_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the stored rows: nothing is computed twice, and a
    lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = shared_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_groups(queries: DataFrame, key: str, size: int) -> Iterator[pa.RecordBatch]:
    """A stated query set in groups of about ``size`` rows, split by a hash of
    ``key``: each group is small enough to be sent to all tasks."""
    groups = -(-queries.count() // size)
    for group in range(groups):
        part = queries.where(F.pmod(F.xxhash64(key), F.lit(groups)) == group).toArrow()
        if part.num_rows:
            yield part.combine_chunks().to_batches()[0]


def likely_in(df: DataFrame, column: str, keys: DataFrame, bits: int = 24) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in ``keys`` (one column of that
    name), and a few others that share a hash with one.

    The filter is a bitmap of fixed size, so it can always be sent to all tasks;
    it keeps wide rows out of the shuffle of an exact join that follows.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(1 << bits))
    one = F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")
    words = keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(one).alias("mask"))
    tested = df.withColumn("slot", slot).withColumn("word", F.floor(F.col("slot") / 64))
    return tested.join(F.broadcast(words), "word").where(F.col("mask").bitwiseAND(one) != 0).select(df.columns)
