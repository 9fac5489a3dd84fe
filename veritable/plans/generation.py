"""Repeatable contact test data, named after the landed contact layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.context import DEFAULT_CONTEXT, shared_dir
from veritable.operators import generate
from veritable.sources.catalog import ParquetCatalog
from veritable.sources.declared import LANDING_LINEAGE


def contact_columns(spark: SparkSession, root: str) -> list[str]:
    """The 18 data column names of the landed contact table (values unused)."""
    landing = ParquetCatalog(spark, root).table("contact_landing")
    return [c for c in landing.columns if c not in LANDING_LINEAGE]


def generate_valid_rows(spark: SparkSession, root: str, n: int = 1_000_000, seed: int = 7) -> DataFrame:
    """Repeatable well-formed contact rows."""
    return generate.valid_rows(spark, n, seed, contact_columns(spark, root))


def generate_invalid_rows(spark: SparkSession, root: str, n: int = 1_000_000, seed: int = 7) -> DataFrame:
    """Repeatable contact rows breaking every field's rule."""
    return generate.invalid_rows(spark, n, seed, contact_columns(spark, root))


def generate_mixed_dataset(spark: SparkSession, root: str, n: int = 999_999, seed: int = 7, folder: str | None = None) -> DataFrame:
    """Valid then invalid rows, also written as a headered CSV named by run date."""
    rows = generate.mixed_rows(spark, n, seed, contact_columns(spark, root))
    generate.write_contact_file(rows, folder or shared_dir(spark, "generated"), DEFAULT_CONTEXT)
    return rows


def contact_test_file_generate(spark: SparkSession, root: str, n: int = 100_000, seed: int = 7, folder: str | None = None) -> DataFrame:
    """A half valid, half invalid contact test file; returns its 18 text columns."""
    rows = generate.mixed_rows(spark, n, seed, contact_columns(spark, root))
    generate.write_contact_file(rows, folder or shared_dir(spark, "generated"), DEFAULT_CONTEXT)
    return rows.drop("row_id")
