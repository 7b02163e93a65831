"""Numbered versions of tables, and removing those that nobody needs any more."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import delete_folder, publish


class VersionedTables:
    """Tables whose every write makes a new version, numbered from 1.

    Whoever reads an older version, or will go on with a run that started from it,
    holds it (:meth:`hold`) until done. :meth:`clean_up` removes the versions that are
    neither the newest nor held, and only folders that this object wrote itself.
    Versions share no files, so one that stays is never touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.locations: dict[tuple[str, int], str] = {}
        self.held: Counter[tuple[str, int]] = Counter()

    def newest(self, name: str) -> int:
        return max((version for table, version in self.locations if table == name), default=0)

    def write(self, name: str, rows: DataFrame) -> int:
        version = self.newest(name) + 1
        self.locations[name, version] = publish(rows, f"{self.root}/{name}")
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.locations[name, version or self.newest(name)])

    def hold(self, name: str, version: int) -> None:
        """Keep a version; as often as it is held, it must be released."""
        if (name, version) not in self.locations:
            raise KeyError(f"{name} has no version {version}")
        self.held[name, version] += 1

    def release(self, name: str, version: int) -> None:
        self.held[name, version] -= 1

    def clean_up(self) -> list[tuple[str, int]]:
        """Remove all versions that are not needed; return which."""
        unneeded = [key for key in self.locations if key[1] < self.newest(key[0]) and self.held[key] <= 0]
        for key in unneeded:
            delete_folder(self.spark, self.locations[key])
            del self.locations[key]
        return unneeded

    def census(self) -> DataFrame:
        """Every version that is left, with its number of rows."""
        counts = [
            self.read(name, version).agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(version).alias("version"), "row_count"
            )
            for name, version in sorted(self.locations)
        ]
        return reduce(DataFrame.unionByName, counts)
