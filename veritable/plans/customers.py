"""Expected states of the customer dimension (type 1 and type 2) and their
comparison with what the load produced."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.context import DEFAULT_CONTEXT, table_dir
from veritable.operators import checks, history, scd
from veritable.operators.checks import Labels
from veritable.operators.layers import add_audit_columns as _audit
from veritable.plans.publish import publish
from veritable.sources.catalog import ParquetCatalog

KEY = "CUSTOMER_ID"
DIM_COLUMNS = ["CUSTOMER_ID", "NAME", "CITY"]
LATEST_BATCH = 202406
AS_OF = date(2024, 7, 1)


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ParquetCatalog(spark, root).table("customer_master").select(*DIM_COLUMNS)


def _deltas(spark: SparkSession, root: str) -> DataFrame:
    """Every delta file, all months together."""
    return ParquetCatalog(spark, root).table("customer_delta")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return ParquetCatalog(spark, root).table("customer_history")


def incoming_batch(deltas: DataFrame, batch: int) -> DataFrame:
    """One batch's delta rows with a known id, as type 2 input."""
    return deltas.where((F.col("batch_month") == batch) & F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("id"), F.col("NAME").alias("name"), F.col("CITY").alias("city")
    )


def check_date_format(spark: SparkSession, root: str) -> DataFrame:
    """Delta rows whose update date is not a real day-month-year date."""
    deltas = _deltas(spark, root)
    return checks.date_check(deltas, "UPDATED_ON", Labels("customer_delta", "customer_delta")).summary


def scd1_updates(spark: SparkSession, root: str) -> DataFrame:
    """Delta rows (all months) whose customer exists in the snapshot."""
    return scd.scd1_updates(_snapshot(spark, root), _deltas(spark, root).select(*DIM_COLUMNS), KEY)


def scd1_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Delta rows (all months) whose customer the snapshot lacks; NULL ids included."""
    return scd.scd1_inserts(_snapshot(spark, root), _deltas(spark, root).select(*DIM_COLUMNS), KEY)


def scd1_not_received(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows whose customer no delta has; kept, never deleted."""
    return scd.scd1_not_received(_snapshot(spark, root), _deltas(spark, root).select(*DIM_COLUMNS), KEY)


def scd1_merge(spark: SparkSession, root: str) -> DataFrame:
    """Expected type 1 dimension, every delta row plus untouched snapshot rows,
    written in place of the earlier expected table."""
    merged = scd.scd1_merge(_snapshot(spark, root), _deltas(spark, root).select(*DIM_COLUMNS), KEY)
    return publish(merged, spark, "expected/scd1", root)


def scd1_expected_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the expected dimension and replace the expected table with it."""
    return scd1_merge(spark, root)


def scd1_expected_vs_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Data comparison of the freshly built expected dimension (written first,
    then read back) with the dimension the load produced."""
    expected = scd1_expected_build(spark, root)
    actual = ParquetCatalog(spark, root).table("customer_dimension").drop("LOADED_AT")
    labels = Labels("customer_master", "customer_dimension", "derived", "table")
    return checks.data_compare(expected, actual, labels, KEY).summary


def scd1_monthly_replay(spark: SparkSession, root: str) -> DataFrame:
    """Dimension after applying each month's delta in order as a type 1 merge."""
    deltas = _deltas(spark, root).select(*DIM_COLUMNS, "batch_month")
    return scd.scd1_replay(_snapshot(spark, root), deltas, KEY, "batch_month")


def scd2_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Open a version for every snapshot row, append them to the table of
    initial loads and return them."""
    rows = _snapshot(spark, root).select(F.col(KEY).alias("id"), F.col("NAME").alias("name"), F.col("CITY").alias("city"))
    opened = scd.scd2_open(rows, AS_OF)
    opened.write.mode("append").parquet(table_dir(spark, "expected/scd2_initial", root))
    return opened


def scd2_new_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest-batch rows of customers with history, opened as new versions."""
    return scd.scd2_new_versions(_history(spark, root), incoming_batch(_deltas(spark, root), LATEST_BATCH), AS_OF)


def scd2_expire(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of customers arriving in the latest batch, closed the day before."""
    return scd.scd2_expire(_history(spark, root), incoming_batch(_deltas(spark, root), LATEST_BATCH), AS_OF)


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Whole expected type 2 history after the latest batch, written in place
    of the earlier expected table."""
    merged = scd.scd2_merge(_history(spark, root), incoming_batch(_deltas(spark, root), LATEST_BATCH), AS_OF)
    return publish(merged, spark, "expected/scd2", root)


def scd2_expected_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the expected history for the latest batch and write it."""
    return scd2_merge(spark, root)


def scd2_monthly_replay(spark: SparkSession, root: str) -> DataFrame:
    """History after applying each month's delta in order as a type 2 merge."""
    deltas = _deltas(spark, root).where(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("id"), F.col("NAME").alias("name"), F.col("CITY").alias("city"), "batch_month"
    )
    return scd.scd2_replay(_history(spark, root), deltas, "batch_month")


def add_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows stamped with batch, timestamps and user from the run context."""
    return _audit(ParquetCatalog(spark, root).table("customer_master"), DEFAULT_CONTEXT)


def copy_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet only when ``path`` does not exist yet; return the folder's
    rows after the write (the earlier rows when it existed)."""
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def parquet_filter_copy(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """History rows with id below 2000000, written only if the target folder is absent."""
    kept = _history(spark, root).where(F.col("id") < 2000000)
    return copy_if_absent(kept, path or table_dir(spark, "copies/customer_history", root))


def scd2_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the rules of a sound history that its versions break."""
    return history.audit_history(_history(spark, root))


def scd2_history_repair(spark: SparkSession, root: str) -> DataFrame:
    """The history made sound again, written as a table of its own; versions
    left out are written beside it for review."""
    kept, left_out = history.split_history(_history(spark, root))
    publish(left_out, spark, "repaired/customer_history_left_out", root)
    return publish(kept, spark, "repaired/customer_history", root)


def dimension_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Customers added, changed or gone between the snapshot and the produced
    dimension, written as a change file for the next merge."""
    new = ParquetCatalog(spark, root).table("customer_dimension").select(*DIM_COLUMNS)
    return publish(scd.change_feed(_snapshot(spark, root), new, KEY), spark, "changes/customer_dimension", root)
