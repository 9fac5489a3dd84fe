"""Content fingerprints of a table's parts.

Two holders of a table find the parts in which their copies differ by comparing
one short line per part, without sending each other any rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.operators.columns import col


def part_fingerprints(df: DataFrame, parts: list[str]) -> DataFrame:
    """Per value of ``parts``: its ``rows`` and a ``fingerprint`` of their content.

    Parts have the same fingerprint if they hold the same rows equally often, in
    any order; NULL equals NULL, and it matters in which column a NULL stands.
    A fingerprint is made of the sums of two 64-bit hashes of each row.  Sums
    are added up before the shuffle, so a part of any size sends one line a task.
    """
    cells = [cell for c in df.columns for cell in (col(c), col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")).alias(f"_sum{seed}") for seed in (1, 2)]
    counted = df.groupBy(*[col(p) for p in parts]).agg(F.count(F.lit(1)).alias("rows"), *sums)
    return counted.select(*[col(p) for p in parts], "rows", F.sha2(F.concat_ws(":", "rows", "_sum1", "_sum2"), 256).alias("fingerprint"))


def compare_fingerprints(source: DataFrame, target: DataFrame, parts: list[str]) -> DataFrame:
    """Every part of two tables, told from their fingerprints alone, with
    ``reload`` true where the target's content differs from the source's."""
    both = source.withColumn("_side", F.lit("source")).unionByName(target.withColumn("_side", F.lit("target")))
    of = lambda side, value: F.max(F.when(F.col("_side") == side, F.col(value)))
    found = both.groupBy(*[col(p) for p in parts]).agg(
        *[F.coalesce(of(side, "rows"), F.lit(0)).cast("bigint").alias(f"{side}_rows") for side in ("source", "target")],
        *[of(side, "fingerprint").alias(f"{side}_fingerprint") for side in ("source", "target")],
    )
    return found.withColumn("reload", ~F.col("source_fingerprint").eqNullSafe(F.col("target_fingerprint")))
