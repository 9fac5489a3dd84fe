"""Resumable batch-by-batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.context import input_digest, path_exists, table_dir, write_marker
from veritable.operators.columns import col
from veritable.sources.catalog import ParquetCatalog


def incremental_load(
    spark: SparkSession,
    source: DataFrame,
    batch_col: str,
    target: str,
    ledger: str,
    stop_after: int | None = None,
    per_batch: bool = True,
) -> DataFrame:
    """Load ``source`` into ``target`` batch by batch, in ascending order.

    Each write overwrites only the partitions it writes (dynamic partition
    overwrite), so a batch cut off mid-write is replaced on the next run; a
    marker in ``ledger`` records a batch complete and later runs skip it.  The
    batch list is the distinct values of the batch column (one per month).

    ``per_batch`` writes one job per batch: progress is durable batch by
    batch, and each job reads only its batch when the source is partitioned
    or clustered by it.  Otherwise one job writes every pending batch in a
    single scan and marks them all at its end.  ``stop_after`` ends the run
    after that many batches, as an operator stop.  Returns rows loaded per
    batch, read from the target.
    """
    batches = sorted(r[0] for r in source.select(col(batch_col)).distinct().collect())
    pending = [b for b in batches if not path_exists(spark, f"{ledger}/{batch_col}={b}")]
    if stop_after is not None:
        pending = pending[:stop_after]
    groups = [[b] for b in pending] if per_batch else ([pending] if pending else [])
    for group in groups:
        (
            source.where(col(batch_col).isin(group))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(batch_col)
            .parquet(target)
        )
        for batch in group:
            write_marker(spark, f"{ledger}/{batch_col}={batch}")
    if not path_exists(spark, target):
        return spark.createDataFrame([], f"{batch_col} int, rows_loaded bigint")
    stored = spark.read.parquet(target)
    return stored.groupBy(col(batch_col)).agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))


def trip_monthly_incremental_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the lake trips month by month; a first run is stopped after two
    months and a second run finishes the rest.  Months loaded before are skipped
    as long as the lake's files are the same; changed files are loaded anew, into
    a part of the table that is named by their digest."""
    catalog = ParquetCatalog(spark, root)
    lake = catalog.table("trip_records")
    inputs = f"inputs={input_digest(spark, [catalog.path('trip_records')])}"
    base = folder or table_dir(spark, "loads/trips", root)
    target, ledger = f"{base}/table/{inputs}", f"{base}/ledger/{inputs}"
    incremental_load(spark, lake, "batch_id", target, ledger, stop_after=2)
    return incremental_load(spark, lake, "batch_id", target, ledger)
