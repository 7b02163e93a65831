"""A Merkle manifest of a dataset, and an audit of rows against it.

Every row is a leaf. Leaves of a part (a source) are hashed in runs of
``FANOUT`` into parents, these into grandparents and so on up to one subroot; the
subroots of all parts are hashed in the same way into the root. One changed row
changes the root, and a row is checked against the root by its siblings alone.

A child's digest is 64 bytes of text, and a parent hashes its children one after
the other. The state of that hash before each child is kept, so folding a
replaced child into its parent resumes there: only the replacement and the
siblings to its right are hashed again.

How it runs: leaves are numbered by a range partitioning, so a part may be of any
size. ``SECTION`` consecutive nodes (two levels of the tree) form one row of a
table of sections, whose tops are the nodes of the next table, until one node per
part is left. Going back down, each section learns the siblings of the nodes above
it. The leaves of a section are then folded in one place. Hash states cannot be
stored, so a task rebuilds those of the few nodes above a section once and copies
them for each of its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

FANOUT = 16
SECTION = FANOUT * FANOUT
_ABOVE = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: ``-`` for each null, else the value's length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``position`` in its part, counted from 0 in ``order``, and the part's ``total``.

    ``order`` begins with the part. Nodes are dealt out by ranges; a small table of
    how many nodes of a part lie in each range gives the positions.
    """
    ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("slice", F.shiftright("row", 33)), "manifest")
    counted = ranged.groupBy("part", "slice").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    part = Window.partitionBy("part")
    before = F.coalesce(F.sum("n").over(part.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = counted.select("part", "slice", (before - F.col("first")).alias("shift"), F.sum("n").over(part).alias("total"))
    placed = ranged.join(counted, ["part", "slice"]).withColumn("position", F.col("row") + F.col("shift"))
    return placed.drop("row", "slice", "shift")


def _parents(run: Column) -> Column:
    """Digests of the parents of an array of digests."""
    firsts = F.sequence(F.lit(1), F.size(run), F.lit(FANOUT))
    return F.transform(firsts, lambda at: F.sha2(F.array_join(F.slice(run, at, F.lit(FANOUT)), ""), 256))


def _sections(nodes: DataFrame) -> list[DataFrame]:
    """The tree above ``nodes`` (part, position, total, digest and more), lowest sections first.

    A section has ``part``, ``position``, ``total`` (nodes of the part at its
    level), ``nodes`` (an array in order) and ``top``, the digest of what they are
    hashed into.
    """
    levels = []
    more = [c for c in nodes.columns if c not in ("part", "position", "total")]
    while True:
        ordered = F.array_sort(F.collect_list(F.struct("position", *more)))
        at = F.floor(F.col("position") / SECTION).alias("at")
        run = F.col("nodes.digest")
        top = F.when(F.col("total") == 1, run[0]).when(F.col("total") <= FANOUT, _parents(run)[0]).otherwise(_parents(_parents(run))[0])
        grouped = nodes.groupBy("part", at, "total").agg(ordered.alias("nodes")).withColumnRenamed("at", "position")
        levels.append(stored(grouped.withColumn("top", top), "manifest"))
        if (levels[-1].agg(F.max("total")).first()[0] or 0) <= SECTION:
            return levels
        total = F.ceil(F.col("total") / SECTION).alias("total")
        nodes, more = levels[-1].select("part", "position", total, F.col("top").alias("digest")), ["digest"]


def _slots(digests: list[str], total: int) -> list[list[tuple[str, str]]]:
    """Per node of a section, the siblings to its left and right at each level inside the section."""
    if total == 1:
        return [[]]
    found, parents = [], []
    for first in range(0, len(digests), FANOUT):
        run = digests[first : first + FANOUT]
        parents.append(hashlib.sha256("".join(run).encode()).hexdigest())
        found += [[("".join(run[:i]), "".join(run[i + 1 :]))] for i in range(len(run))]
    if total > FANOUT:
        above = [("".join(parents[:i]), "".join(parents[i + 1 :])) for i in range(len(parents))]
        for i, slots in enumerate(found):
            slots.append(above[i // FANOUT])
    return found


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows one at a time, as a batch of them would not be small."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _descended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sections with what lies above them to the same for each of their nodes."""
    for batch in batches:
        for section in _rows(batch):
            slots = _slots([n["digest"] for n in section["nodes"]], section["total"])
            above = [(s["left"], s["right"]) for s in section["above"]]
            kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([section["part"]] * len(slots), pa.string()),
                    pa.array([n["position"] for n in section["nodes"]], pa.int64()),
                    pa.array([[{"left": a, "right": b} for a, b in own + above] for own in slots], kind),
                ],
                names=["part", "position", "above"],
            )


def _siblings_above(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """What lies above each section of the lowest of ``levels``; ``above`` has it for whole parts."""
    for level in reversed(levels[1:]):
        joined = level.join(above, ["part", "position"]).select("part", "total", "nodes", "above")
        above = joined.mapInArrow(_descended, f"part string, position long, above {_ABOVE}")
    return above


class _Parent:
    """A node whose children are known: its hash before each child slot, kept to resume from."""

    def __init__(self, children: list[bytes]):
        self.states, state = [], hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.children = children

    def slot(self, i: int) -> tuple:
        """State before child ``i`` and the siblings to its right."""
        return self.states[i], b"".join(self.children[i + 1 :])

    def siblings(self, i: int) -> bytes:
        return b"".join(self.children[:i] + self.children[i + 1 :])


def fold(digest: bytes, slots: list[tuple]) -> bytes:
    """The root that follows from ``digest`` in the given slots, lowest first."""
    for state, right in slots:
        state = state.copy()
        state.update(digest + right)
        digest = state.hexdigest().encode()
    return digest


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold every leaf of sections of leaves."""
    for batch in batches:
        for section in _rows(batch):
            leaves, total = section["nodes"], section["total"]
            outer, outer_siblings = [], b""
            for s in section["above"]:
                state = hashlib.sha256(s["left"].encode())
                outer.append((state, s["right"].encode()))
                outer_siblings += (s["left"] + s["right"]).encode()
            digests = [leaf["digest"].encode() for leaf in leaves]
            parents = [_Parent(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)] if total > 1 else []
            top = _Parent([p.digest for p in parents]) if total > FANOUT else None
            proofs, folded = [], []
            for i, leaf in enumerate(leaves):
                slots, siblings = [], b""
                if parents:
                    slots.append(parents[i // FANOUT].slot(i % FANOUT))
                    siblings += parents[i // FANOUT].siblings(i % FANOUT)
                if top:
                    slots.append(top.slot(i // FANOUT))
                    siblings += top.siblings(i // FANOUT)
                proofs.append(hashlib.sha256(siblings + outer_siblings).hexdigest())
                folded.append(fold(leaf["claimed"].encode(), slots + outer).decode())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([leaf["id"] for leaf in leaves], pa.int64()),
                    pa.array([leaf["digest"] for leaf in leaves], pa.string()),
                    pa.array([section["subroot"]] * len(leaves), pa.string()),
                    pa.array([section["root"]] * len(leaves), pa.string()),
                    pa.array(proofs, pa.string()),
                    pa.array(folded, pa.string()),
                ],
                names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"],
            )


def audit(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and fold each leaf's claimed digest into the root.

    ``leaves`` has ``part`` (string), ``id`` (long), ``digest`` (of the row when the
    manifest is made) and ``claimed`` (of the row as it is found now), both as
    lower-case hex SHA-256. Parts are ordered by the bytes of their names, null
    first, and leaves of a part by ``id``, null first, then by digest.

    Returns one row per leaf: ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (hash of all its siblings up to the root, lowest level first,
    left to right), ``folded_root`` and ``verified``: whether that is the root. An
    empty table gives an empty result.
    """
    # A prefix tells a null part from an empty name, keeps it first and lets it join.
    named = leaves.withColumn("part", F.coalesce(F.concat(F.lit("="), "part"), F.lit("")))
    levels = _sections(_numbered(named.select("part", "id", "digest", "claimed"), ["part", "id", "digest"]))
    parts = levels[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), F.col("top").alias("digest"))
    parts = stored(_numbered(parts, ["part", "name"]), "manifest")
    tree = _sections(parts)

    nothing = tree[-1].select("part", "position", F.array().cast(_ABOVE).alias("above"))
    above = _siblings_above([parts, *tree], nothing).select("position", "above")
    above = parts.join(above, "position").select(F.col("name").alias("part"), F.lit(0).cast("long").alias("position"), "above")
    above = _siblings_above(levels, above)

    top = tree[-1].select("top").first()
    subroots = parts.select(F.col("name").alias("part"), F.col("digest").alias("subroot"), F.lit(top and top[0]).alias("root"))
    sections = levels[0].join(above, ["part", "position"]).join(subroots, "part").select("total", "nodes", "above", "subroot", "root")
    kind = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return sections.mapInArrow(_folded, kind).withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_rows(rows: DataFrame, columns: list[str], found: dict[str, str], part: str = "source", key: str = "doc_id") -> DataFrame:
    """Audit a table whose present values stand beside those it had when its manifest was made.

    The manifest covers ``columns``, with one part per value of ``part`` and leaves
    ordered by the integer ``key``. ``found`` names, for a column, the column that
    holds its present value; all others count as unchanged. Returns the columns of
    :func:`audit`.
    """
    leaves = rows.select(
        F.col(part).cast("string").alias("part"),
        F.col(key).cast("long").alias("id"),
        leaf_digest(*[F.col(c) for c in columns]).alias("digest"),
        leaf_digest(*[F.col(found.get(c, c)) for c in columns]).alias("claimed"),
    )
    return audit(stored(leaves, "manifest"))
