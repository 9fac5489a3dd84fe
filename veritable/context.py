"""Run context and shared working folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from zlib import crc32

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunContext:
    """Values a run stamps on its output: batch id, user and wall clock.

    Operators never read the clock themselves, so a rerun with the same
    context writes equal rows.
    """

    batch_id: str
    user: str
    now: datetime

    @classmethod
    def at(cls, now: datetime, user: str) -> "RunContext":
        if now.tzinfo is None:
            now = now.replace(tzinfo=timezone.utc)
        return cls(now.astimezone(timezone.utc).strftime("%Y%m%d%H%M%S"), user, now)

    @property
    def run_date(self) -> datetime:
        return self.now.astimezone(timezone.utc)


# The fixed context the packaged jobs run with, so their output is repeatable.
DEFAULT_CONTEXT = RunContext.at(datetime(2024, 7, 2, 1, 30, 0, tzinfo=timezone.utc), "etl_tester")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: a machine-local temporary folder
    is not visible to other executors.  In local mode an unset value is filled
    with a fresh temporary folder, which is then also used by ``checkpoint()``.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="veritable-")
    spark.sparkContext.setCheckpointDir(path)
    try:
        spark.conf.set("spark.checkpoint.dir", path)
    except Exception:
        # Some sessions reject runtime changes of core settings; the
        # context's checkpoint folder set above is read first next time.
        pass
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get().rstrip("/") if jdir.isDefined() else path


def shared_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root for tables a job writes.

    With ``fresh`` each call gets a new, unused folder, so a job never
    overwrites a path that another plan still reads.
    """
    root = checkpoint_root(spark)
    path = f"{root}/{name}"
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of a table that a job derives from the tables in
    ``source``: later runs over the same input find it, other inputs have
    folders of their own."""
    base = source.rstrip("/")
    return f"{checkpoint_root(spark)}/tables/{base.rsplit('/', 1)[-1]}-{crc32(base.encode()):08x}/{name}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def input_digest(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the names, sizes and modification times of all files at or
    under ``paths``; it changes when one is added, removed or rewritten."""
    found = []
    for path in paths:
        fs, hpath = _hadoop_path(spark, path)
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            while files.hasNext():
                file = files.next()
                found.append(f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record a finished unit of work)."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, True).close()
