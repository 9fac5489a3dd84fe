"""Checks of landed taxi trips against their warehouse copy, per monthly batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.context import DEFAULT_CONTEXT
from veritable.operators import checks, profile
from veritable.operators.checks import Labels
from veritable.operators.fingerprints import compare_fingerprints, part_fingerprints
from veritable.operators.layers import add_hash_key as _add_hash
from veritable.operators.ledger import batch_key_counts, standing_by_batch, with_batches
from veritable.operators.repair import repaired_rows
from veritable.plans.publish import publish, published
from veritable.sources.catalog import ParquetCatalog

LAKE = "trip_records"
WAREHOUSE = "trip_warehouse"
TRIP_KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cat = ParquetCatalog(spark, root)
    return cat.table(LAKE), cat.table(WAREHOUSE)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Columns missing, extra or retyped between the lake trips and the warehouse copy."""
    lake, warehouse = _tables(spark, root)
    return checks.schema_differences(lake, warehouse)


def duplicate_keys_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every trip key repeated in the warehouse copy with its row count."""
    _, warehouse = _tables(spark, root)
    return checks.repeated_keys(warehouse, [k.upper() for k in TRIP_KEY])


def trip_duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly batch of landed trips: rows, repeated trip keys and surplus rows."""
    lake, _ = _tables(spark, root)
    return profile.batch_duplicates(lake, TRIP_KEY, "batch_id")


def trip_fare_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly batch: trips whose fare is NaN or outside 0 to 500."""
    lake, _ = _tables(spark, root)
    return profile.batch_range(lake, "fare_amount", 0.0, 500.0, "batch_id")


def trip_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the landed trips: rows with a NULL, NaN or null-like value."""
    lake, _ = _tables(spark, root)
    columns = ["passenger_count", "RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "Airport_fee", "total_amount"]
    return profile.null_profile(lake, columns)


def trip_batch_count_check(spark: SparkSession, root: str, batch: int = 202403) -> DataFrame:
    """Count check of one monthly batch; the batch filter reaches both scans."""
    lake, warehouse = _tables(spark, root)
    source = lake.where(F.col("batch_id") == batch)
    target = warehouse.where(F.col("BATCH_ID") == batch)
    return checks.count_check(source, target, Labels(LAKE, WAREHOUSE, "adls", "snowflake"), "VendorID").summary


def trip_batch_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Row-level bag reconciliation of lake and warehouse trips, one result per batch."""
    lake, warehouse = _tables(spark, root)
    return profile.batch_reconcile(lake, warehouse.drop("LOAD_TS"), "batch_id")


def trip_cell_differences(spark: SparkSession, root: str) -> DataFrame:
    """Every differing cell between lake trips and their warehouse copy, rows
    matched on the trip key, to see what a load changed and not only where."""
    lake, warehouse = _tables(spark, root)
    return checks.column_differences(lake, warehouse.drop("LOAD_TS"), TRIP_KEY, "source", null_keys=True)


def trip_batch_key_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, trips lost or added by the load judged by trip key alone
    (bag counts), separating missing and extra trips from changed values."""
    lake, warehouse = _tables(spark, root)
    counts, names = checks.key_counts(lake, warehouse, ["batch_id", *TRIP_KEY])
    out = counts.groupBy(F.col(names[0]).cast("int").alias("batch_id")).agg(
        F.sum("s").cast("bigint").alias("source_rows"),
        F.sum("t").cast("bigint").alias("target_rows"),
        F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))).cast("bigint").alias("missing_in_target"),
        F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))).cast("bigint").alias("extra_in_target"),
        F.count_if(F.col("t") > 1).cast("bigint").alias("repeated_target_keys"),
    )
    failed = F.col("missing_in_target") + F.col("extra_in_target")
    return out.withColumn("status", F.when(failed > 0, F.lit("FAIL")).otherwise(F.lit("PASS")))


def trip_batch_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, trips whose pickup precedes the batch month (late arrivals),
    with the earliest and latest such pickup, to size late-data handling."""
    lake, _ = _tables(spark, root)
    start = F.to_timestamp_ntz(F.concat(F.col("batch_id").cast("string"), F.lit("01")), F.lit("yyyyMMdd"))
    late = F.col("tpep_pickup_datetime") < start
    return lake.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.min(F.when(late, F.col("tpep_pickup_datetime"))).alias("earliest_late_pickup"),
        F.max(F.when(late, F.col("tpep_pickup_datetime"))).alias("latest_late_pickup"),
    )


def trip_zone_skew_profile(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Per batch, the ``top`` busiest pickup zones with their trips and share
    of the batch: the hot keys that drive skew in trip checks.  The ranking
    window runs over per-zone counts, one row per zone, not over trips."""
    lake, _ = _tables(spark, root)
    return profile.top_share(lake, "batch_id", "PULocationID", top)


def add_hash_key(spark: SparkSession, root: str) -> DataFrame:
    """Landed trips with a collision-safe SHA-256 of vendor, pickup time and pickup zone."""
    lake, _ = _tables(spark, root)
    picked = lake.select("VendorID", "tpep_pickup_datetime", "PULocationID")
    return _add_hash(picked, ["VendorID", "tpep_pickup_datetime", "PULocationID"], "row_hash")


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values per trip column, for fast uniqueness profiling."""
    lake, _ = _tables(spark, root)
    return profile.approx_distinct(lake)


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of fares per batch, for tuning range checks."""
    lake, _ = _tables(spark, root)
    return profile.batch_quantiles(lake, "fare_amount", "batch_id")


def trip_warehouse_repair(spark: SparkSession, root: str) -> DataFrame:
    """Correct the warehouse copy until it holds the lake's trips, each as often,
    and report per batch what that took.

    The table is written once, its rows under ``state=table`` and the removed
    ones beside them under ``state=removed``; ``trip_warehouse`` stays as it is.
    """
    lake, warehouse = _tables(spark, root)
    stored = publish(repaired_rows(lake, warehouse, "LOAD_TS", F.lit(DEFAULT_CONTEXT.now)), spark, "repaired/trip_warehouse", root, "state")
    before = warehouse.groupBy(F.col("BATCH_ID").cast("int").alias("batch_id")).agg(F.count(F.lit(1)).alias("rows_before"))
    after = stored.groupBy(F.col("BATCH_ID").cast("int").alias("batch_id")).agg(
        F.count_if(F.col("state") == "removed").alias("removed"), F.count_if(F.col("state") == "table").alias("rows_after")
    )
    rows_before = F.coalesce("rows_before", F.lit(0))
    return after.join(before, "batch_id", "left").select(
        "batch_id", rows_before.alias("rows_before"), "removed", (F.col("rows_after") - rows_before + F.col("removed")).alias("added"), "rows_after"
    )


def trip_reload_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Which pickup days and zones of the warehouse copy need loading again.

    Each side writes a manifest of its own, a fingerprint per day and zone, and
    the answer comes from the two manifests alone."""
    lake, warehouse = _tables(spark, root)
    parts = ["pickup_date", "PULocationID"]
    manifests = []
    for name, side in zip((LAKE, WAREHOUSE), checks.align_pair(lake, warehouse.drop("LOAD_TS"), "source")):
        dated = side.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
        manifests.append(publish(part_fingerprints(dated, parts), spark, f"manifests/{name}", root))
    return compare_fingerprints(*manifests, parts).select(
        *parts, "source_rows", "target_rows", "source_fingerprint", "target_fingerprint", "reload"
    )


def trip_key_ledger(spark: SparkSession, root: str, batches: list[int] | None = None) -> DataFrame:
    """Key checks of all trips up to each batch, from stored key counts.

    Without ``batches`` the ledger is built from all trips.  With them, only
    these batches are read: they join the stored ledger, each in place of an
    earlier delivery of the same batch."""
    lake, warehouse = _tables(spark, root)
    earlier = None
    if batches is not None:
        lake, warehouse = (side.where(F.col("batch_id").isin(batches)) for side in (lake, warehouse))
        earlier = published(spark, "ledgers/trip_keys", root)
    arrived = batch_key_counts(lake, warehouse, "batch_id", TRIP_KEY)
    ledger = publish(with_batches(earlier, arrived, batches or []), spark, "ledgers/trip_keys", root)
    return standing_by_batch(ledger).withColumnRenamed("batch", "batch_id")
