"""Correcting a loaded table until it equals its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.operators.checks import align_pair, expand_copies
from veritable.operators.columns import col


def _as_target(name: str, have: T.DataType, want: T.DataType) -> Column:
    """A source cell in the target's type; wall times become instants in UTC."""
    if isinstance(have, T.TimestampNTZType) and isinstance(want, T.TimestampType):
        return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{name}`)"))
    return col(name).cast(want)


def repaired_rows(source: DataFrame, target: DataFrame, stamp: str, now: Column) -> DataFrame:
    """The rows of ``target`` after a repair, and those the repair removes.

    Rows are compared as whole rows without ``stamp`` (the load time), columns
    paired by position.  The result has the target's columns and ``state``:
    ``table`` for rows that stay or are added (with ``now`` as their stamp), and
    ``removed`` for rows that the source lacks or has less often.  Of equal
    copies the earliest loaded stay.

    Equal rows collapse before any of them is sorted, so a row repeated many
    times costs no more than another.
    """
    rest = [c for c in target.columns if c != stamp]
    kind = target.schema[stamp].dataType
    s, t = align_pair(source.withColumn(stamp, F.lit(None).cast(kind)), target.select(*[col(c) for c in rest], col(stamp)), "source")
    names = s.columns[:-1]
    both = s.withColumn("_loaded", F.lit(False)).unionByName(t.withColumn("_loaded", F.lit(True)))
    lines = both.groupBy(*[col(c) for c in s.columns], "_loaded").agg(F.count(F.lit(1)).alias("_n"))
    equal = Window.partitionBy(*[col(c) for c in names])
    count = lambda loaded: F.when(F.col("_loaded") == loaded, F.col("_n")).otherwise(0)
    earlier = equal.orderBy("_loaded", stamp).rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.select(
        "*", F.sum(count(False)).over(equal).alias("_want"), F.sum(count(True)).over(equal).alias("_have"), F.coalesce(F.sum(count(True)).over(earlier), F.lit(0)).alias("_before")
    )
    stays = F.greatest(F.least(F.col("_n"), F.col("_want") - F.col("_before")), F.lit(0))
    missing = F.greatest(F.col("_want") - F.col("_have"), F.lit(0))
    in_table = F.when(F.col("_loaded"), stays).otherwise(missing)
    states = F.array(
        F.struct(F.lit("table").alias("state"), in_table.alias("copies")),
        F.struct(F.lit("removed").alias("state"), F.when(F.col("_loaded"), F.col("_n") - stays).otherwise(0).alias("copies")),
    )
    stamped = F.when(F.col("_loaded"), col(stamp)).otherwise(now).alias(stamp)
    cells = {c: _as_target(n, s.schema[n].dataType, target.schema[c].dataType).alias(c) for c, n in zip(rest, names)} | {stamp: stamped}
    dealt = lines.withColumn("_at", F.explode(states)).select(*[cells[c] for c in target.columns], "_at.state", "_at.copies")
    return expand_copies(dealt)
