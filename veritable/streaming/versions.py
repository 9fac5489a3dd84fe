"""Per-epoch table versions written from ``foreachBatch``.

Each micro-batch writes its complete output under ``epoch=<n>``.  A re-run of
an epoch after a failure overwrites the same folder with the same rows, so the
sink is idempotent; readers take the newest committed epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.context import path_exists


def epoch_path(root: str, epoch: int) -> str:
    """Folder of the version written by one micro-batch."""
    return f"{root.rstrip('/')}/epoch={epoch:012d}"


def _epochs(spark: SparkSession, root: str, committed: bool) -> list[int]:
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("epoch=") and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epoch numbers with a committed write (a ``_SUCCESS`` file)."""
    return _epochs(spark, root, committed=True)


def replace(df: DataFrame, root: str, *partitions: str) -> DataFrame:
    """Write ``df`` as the newest version under ``root`` and return it as stored."""
    spark = df.sparkSession
    path = epoch_path(root, max(_epochs(spark, root, committed=False), default=-1) + 1)
    df.write.partitionBy(*partitions).parquet(path)
    return spark.read.parquet(path)


def latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (optionally older than ``before``)."""
    epochs = [e for e in committed_epochs(spark, root) if before is None or e < before]
    if not epochs:
        return None
    return spark.read.parquet(epoch_path(root, epochs[-1]))
