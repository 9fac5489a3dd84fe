"""Database tables and queries over JDBC, and database sinks.

Reads can be split across tasks by a numeric column; the driver class and
credentials come from the caller's options, never from files in the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole table; with a partition column the read runs as
    ``partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, options: dict[str, str] | None = None, **partitioning) -> DataFrame:
    """Run SQL inside the database and read its result.  With partitioning
    options the query is wrapped as a derived table so it can be split."""
    if partitioning.get("partition_column"):
        return read_table(spark, url, f"({sql}) q", options, **partitioning)
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str, options: dict[str, str] | None = None) -> None:
    """Write to a database table: ``overwrite`` replaces it, ``append`` adds rows."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
