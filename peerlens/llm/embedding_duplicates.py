"""Near-duplicate embeddings by lattice hashing.

Vectors of one label are linked if their cosine is at least ``threshold``.

1. Equal vectors collapse into one class, so a vector copied a million times costs
   one row from here on.
2. In each of ``TABLES`` hash tables a vector is projected at random to two points
   of eight dimensions, and each is decoded to the nearest point of the E8 lattice.
   The pair of lattice points names a cell. Besides its own cell a vector also goes
   into the ``NEIGHBOURS`` nearest neighbouring ones. Two vectors with a cosine of
   0.98 share a cell of one table with a probability of about 0.76, and miss each
   other in all tables with one of about 1 in 100,000; unrelated ones share a cell
   about once in 50,000 times.
3. Vectors that share a cell are compared by cosine in double precision, in blocks of
   bounded size. A pair counts where it first meets, in the order of cell numbers,
   so no list of pairs is ever made: a comparison returns how many links each vector
   gained, and a spanning forest of the links.
4. Groups are the connected components of those links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, spanning_forest
from .storage import runs_of, stored, with_class
from .text_arrays import combine

TABLES, NEIGHBOURS = 8, 2
# Length of a lattice cell in units of a projected coordinate's standard deviation.
CELL = 1.6
# Vectors of one block, about; two blocks meet in a task.
BLOCK = 512


def _even_points(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum of coordinates."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row: even integer points, or those moved by a half everywhere."""
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


@cache
def _shortest() -> np.ndarray:
    """The 240 shortest vectors of the lattice, which lead from a cell to its neighbours."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            found.append([a * (k == i) + b * (k == j) for k in range(8)])
    found += [halves for halves in product((0.5, -0.5), repeat=8) if sum(halves) % 2 == 0]
    return np.array(found, float)


@cache
def _projection(dimensions: int, table: int) -> tuple[np.ndarray, np.ndarray]:
    """A random projection of unit vectors to 16 coordinates in units of a cell, and a shift."""
    draw = np.random.default_rng([dimensions, table])
    return draw.normal(size=(dimensions, 16)) / CELL, draw.uniform(0, 2, 16)


def cells(vectors: np.ndarray, salt: int) -> np.ndarray:
    """Numbers of the cells of unit vectors: per row, its own and neighbouring ones of each table."""
    found = []
    for table in range(TABLES):
        projection, shift = _projection(vectors.shape[1], table)
        points = vectors @ projection + shift
        own = [lattice_points(points[:, :8]), lattice_points(points[:, 8:])]
        # How much closer a neighbour lies than others, for both halves of the cell.
        gain = np.hstack([(points[:, :8] - own[0]) @ _shortest().T, (points[:, 8:] - own[1]) @ _shortest().T])
        home = np.hstack(own)
        nearest = np.argpartition(-gain, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        for step in [None, *nearest.T]:
            cell = home.copy()
            if step is not None:
                second = step >= 240
                cell[~second, :8] += _shortest()[step[~second]]
                cell[second, 8:] += _shortest()[step[second] - 240]
            parts = (2 * cell).astype(np.int64).view(np.uint64)
            found.append(combine([parts[:, k] for k in range(16)] + [np.full(len(cell), table, np.uint64), np.full(len(cell), salt, np.uint64)]))
    return np.stack(found, 1).view(np.int64)


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the cells of each class; classes of one label and length are hashed together."""
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            part = batch.slice(first, 2000)
            labels, sizes = part.column("label").to_numpy(), np.array([len(v) for v in part.column("embedding")])
            found: list = [None] * part.num_rows
            for label, size in sorted(set(zip(labels.tolist(), sizes.tolist()))):
                rows = np.flatnonzero((labels == label) & (sizes == size))
                for row, own in zip(rows.tolist(), cells(_unit(part.column("embedding").take(pa.array(rows))), hash((label, size)) % (1 << 63))):
                    found[row] = own
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in ("id", "copies", "embedding")] + [pa.array(found, pa.list_(pa.int64()))],
                names=["id", "copies", "embedding", "cells"],
            )


def _first_meeting(cell: int, own: np.ndarray) -> np.ndarray:
    """Which pairs of rows share no cell with a smaller number than this one."""
    first = np.ones((len(own), len(own)), bool)
    row, column = np.nonzero(own < cell)
    numbers = own[row, column]
    order = np.argsort(numbers, kind="stable")
    numbers, row = numbers[order], row[order]
    starts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]) if len(numbers) else []
    for a, b in zip(starts, [*starts[1:], len(numbers)]):
        if b - a > 1:
            first[np.ix_(row[a:b], row[a:b])] = False
    return first


def _compared(threshold: float):
    """Links within each run of rows of equal (cell, low, high); rows arrive sorted by them."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        cell, low, high = (rows.column(c)[0].as_py() for c in ("cell", "low", "high"))
        ids, copies, own = (rows.column(c).to_numpy() for c in ("id", "copies", "own"))
        vectors = _unit(rows.column("embedding"))
        linked = (vectors @ vectors.T >= threshold) & (ids[:, None] != ids[None, :])
        if low != high:
            linked &= own[:, None] != own[None, :]
        if linked.any():
            linked &= _first_meeting(cell, np.array(rows.column("cells").to_pylist(), np.int64))
        gained = linked @ copies
        edges = np.array(spanning_forest(linked), int).reshape(-1, 2)
        some = np.flatnonzero(gained)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.r_[ids[some], ids[edges[:, 0]]]), pa.array(np.r_[ids[some], ids[edges[:, 1]]]), pa.array(np.r_[gained[some], np.zeros(len(edges), int)])],
            names=["a", "b", "gained"],
        )

    return runs_of(["cell", "low", "high"], links)


def near_duplicate_embeddings(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``embeddings`` has ``vec_id`` and ``label`` (integers) and ``embedding`` (an
    array of numbers); other columns are ignored. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly, copies included),
    ``component_id`` (smallest vec_id of its group) and ``kept`` (it is that vector).

    Vectors that are null, empty, zero or hold a null, NaN or infinity, and those
    without a label or vec_id, are linked with nothing; vectors of different lengths
    are not linked. Rows that repeat a vec_id with the same vector count as copies;
    with different vectors they share all their links. An empty table gives an empty
    result.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(sound & F.col("vec_id").isNotNull(), F.col("label").cast("long")).alias("label"),
        "embedding",
        F.xxhash64("label", "embedding").alias("hash_a"),
        F.xxhash64("embedding", "label").alias("hash_b"),
    )
    same = ["hash_a", "hash_b"]
    classes = rows.where("label is not null").groupBy(*same).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    classes = stored(classes, "embeddings")
    kind = embeddings.schema["embedding"].dataType.simpleString()
    hashed = stored(classes.mapInArrow(_described, f"id long, copies long, embedding {kind}, cells array<long>"), "embeddings")

    inside = hashed.select("id", F.explode("cells").alias("cell"))
    shared = inside.groupBy("cell").count().where("count > 1").select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = inside.join(shared, "cell").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", "cell", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    met = placed.join(hashed, "id").repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    links = stored(met.mapInArrow(_compared(threshold), "a long, b long, gained long"), "embeddings")

    groups = connected_components(links.select("a", "b"))
    gained = links.groupBy(F.col("a").alias("id")).agg(F.sum("gained").alias("gained"))
    found = (
        classes.select(*same, "id", "copies")
        .join(gained, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(*same, "copies", (F.col("copies") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    rows = rows.select("vec_id", *[F.when(F.col("label").isNotNull(), F.col(c)).alias(c) for c in same])
    return (
        with_class(rows, found, same)
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
