"""Table loading and the shared working folder.

Jobs that write models, profiles or stream sinks put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
That setting is read from the session; only a local session that lacks it
gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_FOLDER = "quakelens"
COMPLETE_MARKER = "_SAVED"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the archive, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _configured_root(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and lineage cuts.

    Uses ``spark.checkpoint.dir``.  When it is unset, a local session gets a new
    folder of its own; a cluster session must set it, since a machine-local
    folder is not visible to every executor.
    """
    root = _configured_root(spark)
    sc = spark.sparkContext
    if root is None:
        existing = sc.getCheckpointDir()
        if existing:
            root = os.path.dirname(existing.rstrip("/"))
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="quakelens-")
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the shared root.

    With ``fresh`` the path gets a new unique leaf, for outputs that must not
    exist yet (a write that fails when its target exists).
    """
    path = "/".join([shared_root(spark), PACKAGE_FOLDER, *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _file_system(spark, path)
    return bool(fs.exists(at))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder of few entries; none where there is no such folder."""
    fs, at = _file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(at)] if fs.exists(at) else []


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the marker that says everything in ``folder`` has been saved."""
    fs, at = _file_system(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(at, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{COMPLETE_MARKER}")


def source_id(spark: SparkSession, path: str) -> str:
    """A short name for an input, for folders that later runs must find again.

    A folder is known by its path, since files may be added to it.  A single
    file is known by its length and time of change too, so a replaced file
    counts as a new input.
    """
    fs, at = _file_system(spark, path)
    status = fs.getFileStatus(at)
    version = "" if status.isDirectory() else f":{status.getLen()}:{status.getModificationTime()}"
    return hashlib.sha1(f"{path.rstrip('/')}{version}".encode()).hexdigest()[:12]


def content_version(spark: SparkSession, path: str) -> str:
    """A short name for what a table's files hold now, by their names, lengths and times of change.

    Files are listed by Spark, so a folder may hold very many.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return hashlib.sha1(f"{row[0]}:{row[1]}".encode()).hexdigest()[:12]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, at = _file_system(spark, path)
    return bool(fs.exists(at) and fs.getFileStatus(at).isFile())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Used between iterative rounds so a lost executor recomputes from the saved
    files rather than from the whole chain of earlier rounds.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    Like ``cut_lineage``, but Spark then plans with the table's true size.
    """
    path = job_folder(df.sparkSession, "saved", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` persisted (memory, spilling to disk) for several passes, released afterwards.

    A lost executor's blocks are recomputed from the short lineage (scan and
    de-duplication), so the cache only saves work and never holds the only copy.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
