"""The contact load through raw, bronze and silver tables.

Each layer is written (replacing earlier content) and the next layer reads the
written table, so a rerun or a lost executor never recomputes the chain from
the landing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.context import DEFAULT_CONTEXT
from veritable.operators import layers
from veritable.plans.publish import publish, published
from veritable.sources.catalog import ParquetCatalog


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return ParquetCatalog(spark, root).table("contact_landing")


def layer_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw contact layer, written and read back."""
    return publish(layers.layer_raw(_landing(spark, root), DEFAULT_CONTEXT), spark, "layers/raw", root)


def layer_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze contact layer built from the written raw layer."""
    return publish(layers.layer_bronze(layer_raw(spark, root), DEFAULT_CONTEXT), spark, "layers/bronze", root)


def layer_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver contact layer built from the written bronze layer."""
    return publish(layers.layer_silver(layer_bronze(spark, root), DEFAULT_CONTEXT), spark, "layers/silver", root)


def contact_layers_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the three layers and report each written table's row count."""
    silver = layer_silver(spark, root)
    tables = {"raw": published(spark, "layers/raw", root), "bronze": published(spark, "layers/bronze", root), "silver": silver}
    parts = [df.select(F.lit(name).alias("layer")).groupBy("layer").count() for name, df in tables.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("layer", F.col("count").cast("bigint").alias("row_count"))
