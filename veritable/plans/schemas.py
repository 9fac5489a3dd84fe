"""Schema listings and exports of the workload's tables (metadata only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.operators import schema
from veritable.sources.catalog import ParquetCatalog

WORKLOAD_TABLES = [
    "trip_records", "trip_warehouse", "contact_landing", "contact_warehouse", "customer_master",
    "customer_delta", "customer_history", "customer_dimension", "people_documents", "postal_records",
    "test_cases",
]
EXPORTED_TABLES = ["trip_records", "contact_landing", "contact_warehouse", "customer_delta", "people_documents", "postal_records"]


def schema_column_listing(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of every workload table, as rows."""
    cat = ParquetCatalog(spark, root)
    return schema.column_listing(spark, {name: cat.table(name) for name in WORKLOAD_TABLES})


def schema_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Schema JSON of the main tables, loadable by the declared-schema reader."""
    cat = ParquetCatalog(spark, root)
    return schema.schema_export(spark, {name: cat.table(name) for name in EXPORTED_TABLES})
