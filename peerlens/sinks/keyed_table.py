"""Tables kept in buckets of their key, with small change files on top.

A change names keys and gives the rows that replace all rows of these keys, which may
be none. It is written as it is; files of the table stay untouched. Reading merges the
two: rows of a replaced key count only from its latest change. Now and then the
changes are folded in, which rewrites only the buckets that they touch.

A :class:`KeyedTable` is a list of files and never changes; each operation returns a
new one. Whoever keeps that list (:meth:`KeyedTable.to_json`) decides which version
is current, and can switch several tables at once.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

_BUCKET, _VERSION, _LATEST = "key_bucket", "change_version", "latest_change"


def _struct(schema: str) -> StructType:
    return StructType.fromJson(json.loads(schema))


@dataclass(frozen=True)
class KeyedTable:
    """Files of one version: ``base`` maps folders to the buckets that count in them, ``changes`` are in order."""

    root: str
    key: tuple[str, ...]
    schema: str
    buckets: int
    base: dict[str, list[int]]
    changes: tuple[str, ...] = ()

    @classmethod
    def create(cls, rows: DataFrame, root: str, key: list[str], buckets: int = 32) -> KeyedTable:
        """Write ``rows`` as a new table under ``root``."""
        schema = rows.schema.json()
        table = cls(root.rstrip("/"), tuple(key), schema, buckets, {})
        return replace(table, base=table._write(rows, range(buckets)))

    @classmethod
    def from_json(cls, text: str) -> KeyedTable:
        values = json.loads(text)
        return cls(**values | {"key": tuple(values["key"]), "changes": tuple(values["changes"])})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, buckets) -> dict[str, list[int]]:
        # Every task writes its own file per bucket, so that no row of a large table is shuffled.
        folder = f"{self.root}/base-{uuid.uuid4().hex}"
        rows.withColumn(_BUCKET, self._bucket()).write.partitionBy(_BUCKET).parquet(folder)
        return {folder: list(buckets)}

    def _read(self, spark: SparkSession, buckets: list[int] | None, columns: tuple[Column | str, ...] = ()) -> DataFrame:
        columns = columns or tuple(_struct(self.schema).fieldNames())
        parts = []
        for folder, own in self.base.items():
            wanted = own if buckets is None else sorted(set(own) & set(buckets))
            if wanted:
                files = spark.read.schema(_struct(self.schema).add(_BUCKET, IntegerType())).parquet(folder)
                parts.append(files.where(F.col(_BUCKET).isin(wanted)).drop(_BUCKET).withColumn(_VERSION, F.lit(0)))
        for version, folder in enumerate(self.changes, 1):
            rows = spark.read.schema(_struct(self.schema)).parquet(f"{folder}/rows")
            rows = rows if buckets is None else rows.where(self._bucket().isin(buckets))
            parts.append(rows.withColumn(_VERSION, F.lit(version)))
        if not parts:
            return spark.createDataFrame([], _struct(self.schema)).select(*columns)
        rows = reduce(DataFrame.unionByName, [part.select(*columns, _VERSION) for part in parts])
        if not self.changes:
            return rows.drop(_VERSION)
        latest = self.changed_keys(spark).groupBy(*self.key).agg(F.max(_VERSION).alias(_LATEST))
        current = F.col(_LATEST).isNull() | (F.col(_VERSION) >= F.col(_LATEST))
        return rows.join(latest, list(self.key), "left").where(current).select(*rows.drop(_VERSION).columns)

    def read(self, spark: SparkSession, *columns: Column | str) -> DataFrame:
        """The rows of this version, or only ``columns`` of them.

        Such columns must include the key. They are computed before changes are merged in,
        so that short ones make little data to shuffle.
        """
        return self._read(spark, None, columns)

    def last_change(self, spark: SparkSession) -> DataFrame:
        """The rows that the last change gave."""
        return spark.read.schema(_struct(self.schema)).parquet(f"{self.changes[-1]}/rows")

    def changed_keys(self, spark: SparkSession) -> DataFrame:
        """Keys of all changes not folded in yet, with the number of the change."""
        parts = [spark.read.parquet(f"{folder}/keys").withColumn(_VERSION, F.lit(i)) for i, folder in enumerate(self.changes, 1)]
        return reduce(DataFrame.unionByName, parts)

    def changed(self, keys: DataFrame, rows: DataFrame) -> KeyedTable:
        """Replace all rows of ``keys`` by ``rows``; nothing but these is written."""
        folder = f"{self.root}/change-{uuid.uuid4().hex}"
        keys.select(*self.key).distinct().write.parquet(f"{folder}/keys")
        rows.select(*_struct(self.schema).fieldNames()).write.parquet(f"{folder}/rows")
        return replace(self, changes=(*self.changes, folder))

    def compacted(self, spark: SparkSession) -> KeyedTable:
        """Fold the changes in by writing the buckets that they touch anew."""
        if not self.changes:
            return self
        touched = sorted(r[0] for r in self.changed_keys(spark).select(self._bucket()).distinct().collect())
        kept = {folder: [b for b in own if b not in touched] for folder, own in self.base.items()}
        written = self._write(self._read(spark, touched), touched) if touched else {}
        return replace(self, base={folder: own for folder, own in kept.items() if own} | written, changes=())

    def folders(self) -> list[str]:
        """All folders that this version reads."""
        return [*self.base, *self.changes]
