"""Writing tables all-or-nothing into a shared folder.

Each write of a table adds a new version folder ``<table>/v=<time>-<token>``.
Spark's commit protocol writes a ``_SUCCESS`` marker only after every task has
committed, so a version without the marker is an unfinished write and readers
skip it; the table is the newest committed version. Readers therefore see the
old or the new table, never a part, and nothing is deleted or overwritten, so a
reader in the middle of a scan keeps a stable snapshot. A step whose table is
already committed is not computed again, which lets a stopped run resume
without loading anything twice. File-system calls go through Hadoop, so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Paths of the committed versions of a table, oldest first."""
    fs, jpath = _fs(spark, table_path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(status.getPath().toString())
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1])


def current_version(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return versions[-1] if versions else None


def publish(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``table_path``; return its path."""
    version = f"{table_path.rstrip('/')}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version, partitionBy=partition_by)
    return version


class TableStore:
    """A folder of versioned tables, one sub-folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return current_version(self.spark, self.path(name)) is not None

    def location(self, name: str) -> str:
        found = current_version(self.spark, self.path(name))
        if found is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        return found

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a new version of ``name`` and return it read back from storage."""
        return self.spark.read.parquet(publish(df, self.path(name)))

    def ensure(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """The committed table ``name``, building and publishing it only if none exists yet."""
        if not self.has(name):
            publish(build(), self.path(name), partition_by)
        return self.read(name)
