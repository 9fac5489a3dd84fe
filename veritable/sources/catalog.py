"""A folder of Parquet tables addressed by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ParquetCatalog:
    """Tables stored as ``<root>/<name>.parquet``.

    Reads are lazy: filters and projections applied later are pushed into the
    Parquet scan by Catalyst.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def register(self, names) -> None:
        """Expose tables as temporary views so SQL text can name them."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)
