"""Writing job results as lasting tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.context import table_dir
from veritable.streaming import versions


def publish(df: DataFrame, spark: SparkSession, name: str, source: str, *partitions: str) -> DataFrame:
    """Replace the table ``name`` derived from the tables in ``source`` and return it.

    The rows become a new version; readers take the newest complete one, so a
    stopped write changes nothing and DataFrames of earlier versions stay
    readable.  Older versions are left to whoever owns the shared folder.  With
    ``partitions`` rows lie in a folder for each value of these columns.
    """
    return versions.replace(df, table_dir(spark, name, source), *partitions)


def published(spark: SparkSession, name: str, source: str) -> DataFrame | None:
    """The table last written by :func:`publish`, if there is one."""
    return versions.latest(spark, table_dir(spark, name, source))
