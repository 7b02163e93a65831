"""Intermediate tables in the cluster's shared folder, and work on groups of their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import new_run_folder


def stored(frame: DataFrame, kind: str) -> DataFrame:
    """Write ``frame`` under the shared work folder and read it back.

    What follows no longer depends on the jobs before it, so a lost executor
    costs the tasks it was running and nothing earlier.
    """
    path = new_run_folder(frame.sparkSession, kind)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def runs_of(keys: list[str], work: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to each run of rows of equal integer ``keys``.

    Rows must arrive sorted by them. Runs of one row are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts = None, []
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy() for c in keys], 1)
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(values)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b and tuple(values[a]) != key:
                    if sum(map(len, parts)) > 1:
                        yield work(pa.Table.from_batches(parts))
                    key, parts = tuple(values[a]), []
                parts.append(batch.slice(a, b - a))
        if sum(map(len, parts)) > 1:
            yield work(pa.Table.from_batches(parts))

    return run


def with_class(rows: DataFrame, classes: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with what ``classes`` says of each row's class, null for rows of none.

    ``classes`` has one row per value of ``keys`` and ``copies``, the number of
    rows of that class. A class with over a thousandth of all rows would land in
    one task. There are fewer than a thousand such classes, so they are broadcast.
    """
    many = rows.count() / 1000
    large = F.broadcast(classes.where(F.col("copies") > many))
    small = rows.join(large.select(*keys), keys, "left_anti").join(classes.where(F.col("copies") <= many), keys, "left")
    return rows.join(large, keys).unionByName(small)
