"""Nested people documents and sparse postal records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.operators import checks, nested
from veritable.operators.checks import Labels
from veritable.sources.catalog import ParquetCatalog


def _people(spark: SparkSession, root: str) -> DataFrame:
    return ParquetCatalog(spark, root).table("people_documents")


def flatten_struct(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the household struct replaced by its fields."""
    return nested.flatten_struct(_people(spark, root), "household")


def explode_array(spark: SparkSession, root: str) -> DataFrame:
    """One row per person of each document, keeping documents without people."""
    return nested.explode_array(_people(spark, root), "people")


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    """Documents flattened into plain columns, one row per person and tag."""
    return nested.flatten(_people(spark, root))


def postal_json_quality(spark: SparkSession, root: str) -> DataFrame:
    """The postal records' null and uniqueness checks, one scan each."""
    postal = ParquetCatalog(spark, root).table("postal_records")
    labels = Labels("postal_records", "postal_records")
    nulls = checks.null_value_check(postal, ["WorldRegion", "TotalWages", "Notes"], labels).summary
    unique = checks.uniqueness_check(postal, ["RecordNumber", "Zipcode"], labels).summary
    return nulls.unionByName(unique)
