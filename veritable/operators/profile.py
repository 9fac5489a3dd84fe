"""Per-batch and per-column profiles of large loads.

Each profile is one or two aggregates; per-batch results group on the batch
column after a keyed aggregate, so only partial counts cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions import null_like
from veritable.operators.checks import range_failing, row_counts, align_pair
from veritable.operators.columns import col, resolve


def _status(failed) -> F.Column:
    return F.when(failed > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))


def batch_duplicates(df: DataFrame, keys: list[str], batch_col: str) -> DataFrame:
    """Per batch: rows, key tuples repeated within the batch, and surplus rows
    (rows minus distinct key tuples)."""
    names = [resolve(df, k) for k in keys]
    batch = resolve(df, batch_col)
    per_key = df.groupBy(col(batch), *[col(n) for n in names]).agg(F.count(F.lit(1)).alias("_n"))
    out = per_key.groupBy(col(batch)).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
    )
    return out.withColumn("status", _status(F.col("repeated_keys")))


def batch_range(df: DataFrame, column: str, low: float | None, high: float | None, batch_col: str) -> DataFrame:
    """Per batch: rows and rows whose value is NaN or outside [low, high]."""
    name, batch = resolve(df, column), resolve(df, batch_col)
    failing = range_failing(col(name), df.schema[name].dataType, low, high)
    out = df.groupBy(col(batch)).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(failing).cast("bigint").alias("failed"),
    )
    return out.withColumn("status", _status(F.col("failed")))


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, rows with a missing value (NULL, NaN, or null-like
    text), and status.  One scan for all columns."""
    names = [resolve(df, c) for c in columns]
    agg = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.count_if(null_like(col(n), df.schema[n].dataType)).cast("bigint").alias(f"n{i}") for i, n in enumerate(names)],
    )
    long = agg.select(
        "rows",
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, n in enumerate(names)])),
    )
    return long.select("column_name", "rows", "null_count", _status(F.col("null_count")).alias("status"))


def _sketch_input(field: T.StructField) -> F.Column:
    """The value an HLL sketch counts: ints, longs and text as they are,
    anything else as a 64-bit hash.  NaN is one value and -0.0 equals 0.0."""
    value = col(field.name)
    dtype = field.dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType)):
        return value
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return value.cast("int")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = F.when(F.isnan(value), F.lit(float("nan"))).when(value == 0, F.lit(0.0)).otherwise(value.cast("double"))
    return F.when(value.isNull(), F.lit(None).cast("bigint")).otherwise(F.xxhash64(value))


def approx_distinct(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per column: all rows (exact) and an HLL estimate of distinct non-NULL
    values (relative error about 1.04 / sqrt(2 ** lg_config_k), 0.8% by
    default).

    One scan builds one mergeable DataSketches HLL sketch per column; the
    sketches are binary aggregation buffers, so the cost stays flat however
    many columns the table has, and partial sketches merge across tasks.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f), lg_config_k)).alias(f"d{i}") for i, f in enumerate(fields)],
    )
    long = agg.select(
        "rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f"d{i}").cast("double").alias("approx_distinct"))
                    for i, f in enumerate(fields)
                ]
            )
        ),
    )
    return long.select("column_name", "rows", "approx_distinct")


def batch_quantiles(df: DataFrame, column: str, batch_col: str, accuracy: int = 10000) -> DataFrame:
    """Per batch over non-NULL, non-NaN values: count and approximate median
    and 95th percentile (rank error about ``1 / accuracy`` of the count)."""
    name, batch = resolve(df, column), resolve(df, batch_col)
    value = col(name)
    valid = df.where(value.isNotNull() & ~F.isnan(value))
    out = valid.groupBy(col(batch)).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx(value, [0.5, 0.95], accuracy).alias("_q"),
    )
    return out.select(col(batch), "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def batch_reconcile(source: DataFrame, target: DataFrame, batch_col: str) -> DataFrame:
    """Row-level bag reconciliation per batch.

    Columns pair by position and target cells take the source's types.  Each
    distinct row adds its source surplus to only_in_source and its target
    surplus to only_in_target, in the batch the row names.
    """
    s, t = align_pair(source, target, mode="source")
    batch = resolve(s, batch_col)
    counts = row_counts(s, t)
    out = counts.groupBy(col(batch)).agg(
        F.sum("_s").cast("bigint").alias("source_rows"),
        F.sum("_t").cast("bigint").alias("target_rows"),
        F.sum(F.greatest(F.col("_s") - F.col("_t"), F.lit(0))).cast("bigint").alias("only_in_source"),
        F.sum(F.greatest(F.col("_t") - F.col("_s"), F.lit(0))).cast("bigint").alias("only_in_target"),
    )
    failed = F.col("only_in_source") + F.col("only_in_target")
    return out.select(col(batch), "source_rows", "target_rows", "only_in_source", "only_in_target",
                      failed.alias("failed"), _status(failed).alias("status"))


def top_share(df: DataFrame, group_col: str, key_col: str, top: int) -> DataFrame:
    """Per group, the ``top`` most frequent keys (ties broken by key) with their
    row counts and share of the group.  Rows are counted per (group, key)
    first, with map-side combining, so the ranking window sees one row per
    key however hot it is."""
    group, key = resolve(df, group_col), resolve(df, key_col)
    counts = df.groupBy(col(group), col(key)).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    totals = Window.partitionBy(col(group))
    ranked = counts.withColumn("rank", F.row_number().over(totals.orderBy(F.col("rows").desc(), col(key).asc())))
    shares = ranked.withColumn("share", F.col("rows") / F.sum("rows").over(totals))
    return shares.where(F.col("rank") <= top).select(col(group), "rank", col(key), "rows", "share")


def rule_profile(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """Per named rule, all rows and the rows failing it (a failing condition
    per rule), in one scan; one output row per rule in the given order."""
    names = list(rules)
    agg = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.count_if(F.coalesce(rules[n], F.lit(True))).cast("bigint").alias(f"f{i}") for i, n in enumerate(names)],
    )
    long = agg.select(
        "rows",
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"f{i}").alias("failed")) for i, n in enumerate(names)])),
    )
    return long.select("column_name", "rows", "failed", _status(F.col("failed")).alias("status"))
