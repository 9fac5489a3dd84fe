"""Standing key counts of two tables that arrive in batches.

A ledger holds, per batch and key, the rows of each side.  It is much smaller
than the tables, and a new batch is checked against all earlier ones by it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veritable.operators.checks import key_counts


def batch_key_counts(source: DataFrame, target: DataFrame, batch: str, keys: list[str]) -> DataFrame:
    """Ledger lines of the given rows: ``batch``, the key as ``k1``, ``k2``, ...,
    and its rows ``s`` in source and ``t`` in target."""
    counts, names = key_counts(source, target, [batch, *keys])
    return counts.select(F.col(names[0]).cast("bigint").alias("batch"), *names[1:], "s", "t")


def with_batches(ledger: DataFrame | None, arrived: DataFrame, batches: list[int]) -> DataFrame:
    """The ledger once ``batches`` have arrived; one that was there is replaced."""
    return arrived if ledger is None else ledger.where(~F.col("batch").isin(batches)).unionByName(arrived)


def standing_by_batch(ledger: DataFrame) -> DataFrame:
    """Key checks over each batch and all lower ones together.

    A key's part in a figure changes only in batches that hold the key.  These
    changes are added up per batch, and then over the batches, one line each.
    """
    keys = [c for c in ledger.columns if c not in ("batch", "s", "t")]
    so_far = Window.partitionBy(*keys).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ledger.select("batch", "s", "t", F.sum("s").over(so_far).alias("all_s"), F.sum("t").over(so_far).alias("all_t"))
    figures = {
        "source_rows": lambda s, t: s,
        "target_rows": lambda s, t: t,
        "repeated_keys": lambda s, t: (t > 1).cast("bigint"),
        "only_in_target": lambda s, t: F.greatest(t - s, F.lit(0)),
        "only_in_source": lambda s, t: F.greatest(s - t, F.lit(0)),
    }
    s, t = F.col("all_s"), F.col("all_t")
    changes = running.groupBy("batch").agg(*[F.sum(f(s, t) - f(s - F.col("s"), t - F.col("t"))).alias(name) for name, f in figures.items()])
    batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("batch", *[F.sum(name).over(batches).cast("bigint").alias(name) for name in figures])
