"""Reading the registry tables and naming the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet`` with its declared schema.

    The explicit schema keeps column types stable whatever the files say and lets
    the Parquet scan prune columns and push filters down.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = schemas.ALL_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The seven raw tables of the registry, as DataFrames."""

    organizations: DataFrame
    networks: DataFrame
    internet_exchanges: DataFrame
    ix_lans: DataFrame
    asset_facilities: DataFrame
    facility_network_map: DataFrame
    network_ixlan_connections: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **changed: DataFrame) -> "RawTables":
        return replace(self, **changed)


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read all seven raw tables from a folder of Parquet files."""
    return RawTables(**{name: read_table(spark, folder, name) for name in schemas.RAW_SCHEMAS})


def read_api_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fetch log of paged API responses."""
    return read_table(spark, folder, "api_pages")


def work_root(spark: SparkSession) -> str:
    """The shared folder for jobs that write tables: the cluster's checkpoint folder.

    Every executor and the driver can reach it, so written tables survive the loss
    of an executor. The setting comes from ``spark.checkpoint.dir``. Only a
    single-machine session (``local`` master) without the setting gets a scratch
    folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        root = tempfile.mkdtemp(prefix="peerlens-work-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work root for one run of a job that writes tables."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


__all__ = [
    "RawTables",
    "read_table",
    "read_raw_tables",
    "read_api_log",
    "work_root",
    "new_run_folder",
]
