"""Streaming jobs: running per-batch trip totals, type 1 upserts of arriving
deltas, and validation with quarantine of arriving contact files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.operators.scd import latest_batch_rows
from veritable.sources.declared import contact_declared
from veritable.streaming import versions


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    """Files landing under ``path``; ``files_per_trigger`` caps a micro-batch
    (unset, each micro-batch takes what has arrived)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def batch_start(batch: F.Column) -> F.Column:
    """First instant of a yyyyMM batch month."""
    return F.to_timestamp_ntz(F.concat(batch.cast("string"), F.lit("01")), F.lit("yyyyMMdd"))


def trip_batch_totals(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    checkpoint: str,
    output: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-batch trip counts, fare totals and late rows.

    A stateful aggregation keyed by batch (no watermark, so no row is dropped
    for arriving late); each micro-batch writes the complete, batch-sized
    result as a new version.  The state store in ``checkpoint`` makes a restart
    resume without counting a file twice.
    """
    trips = _file_stream(spark, landing, schema, files_per_trigger)
    late = F.col("tpep_pickup_datetime") < batch_start(F.col("batch_id"))
    totals = trips.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("fare_amount").cast("double").alias("fare_total"),
        F.count_if(late).cast("bigint").alias("late_rows"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(versions.epoch_path(output, epoch))

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = versions.latest(spark, output)
    if result is None:
        return spark.createDataFrame([], "batch_id int, rows bigint, fare_total double, late_rows bigint")
    return result


def scd1_stream_upsert(
    spark: SparkSession,
    snapshot: DataFrame,
    landing: str,
    schema: T.StructType,
    key: str,
    batch_col: str,
    checkpoint: str,
    state: str,
    columns: list[str],
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply delta files as they arrive to a dimension as type 1 upserts.

    The stored dimension remembers the batch of each row.  A key keeps all its
    rows of the latest batch that has it, among stored and new rows, so a batch
    may arrive in any number of files and micro-batches; rows without a key all
    stay.  The version written by an epoch is derived only from older versions,
    so re-running an epoch after a restart gives the same table.
    """
    deltas = _file_stream(spark, landing, schema, files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        previous = versions.latest(spark, state, before=epoch)
        if previous is None:
            previous = snapshot.select(*columns, F.lit(None).cast(schema[batch_col].dataType).alias(batch_col))
        merged = latest_batch_rows(previous.unionByName(batch.select(*columns, batch_col)), key, batch_col)
        merged.write.mode("overwrite").parquet(versions.epoch_path(state, epoch))

    query = (
        deltas.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = versions.latest(spark, state)
    return (result if result is not None else snapshot).select(*columns)


def contact_quarantine(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    checkpoint: str,
    passed_path: str,
    quarantine_path: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Type arriving contact files by their declared schema; rows with an
    identifier are appended to the raw table, the rest to quarantine with
    their file name and line.  Both sinks are file sinks, whose commit logs
    make every row land exactly once across restarts.  Returns per-file
    counts read back from the two tables.
    """
    typed = contact_declared(_file_stream(spark, landing, schema, files_per_trigger))
    good = typed.where(F.col("Identifier").isNotNull())
    bad = typed.where(F.col("Identifier").isNull())
    queries = [
        good.writeStream.format("parquet").option("path", passed_path)
        .option("checkpointLocation", f"{checkpoint}/passed").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start(),
    ]
    for query in queries:
        query.awaitTermination()
    passed = spark.read.parquet(passed_path).select("file_name", F.lit(1).alias("_p"))
    held = spark.read.parquet(quarantine_path).select("file_name", F.lit(0).alias("_p"))
    both = passed.unionByName(held)
    return both.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("_p") == 1).cast("bigint").alias("passed"),
        F.count_if(F.col("_p") == 0).cast("bigint").alias("quarantined"),
    )
