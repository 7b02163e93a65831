"""Near-duplicate documents by the minima of many hash functions.

A document is the set of its five-word shingles (A-Z folded). Two documents are
linked when their sets have a Jaccard similarity of at least ``threshold``
percent, and linked documents form groups.

1. Documents with equal sets collapse into one class, so a text copied a million
   times costs one row from here on.
2. Per class, the minima of universal hash functions over the set are cut into
   bands of ``ROWS``. There are as many bands as the threshold needs: two sets
   exactly as similar as that share no band with a probability of at most 1 in
   80,000, more similar ones with far less.
3. Classes that agree on a whole band are compared by their signatures, one byte of
   each minimum. The share of equal bytes tells how similar two sets are; pairs
   below the threshold by more than chance explains are dropped. So pages that share
   only a template do not reach the next step, however many there are, and no text
   is sent for them.
4. The remaining candidates form clusters, which are cut into blocks of
   bounded size. Every block is compared with itself and with the first block of
   its cluster: signatures rule documents out, and the remaining ones are compared
   on their full sets. A comparison returns a spanning forest of its links.
   This settles most of a large group at a cost in proportion to its size. The
   cluster is then cut again along the groups found so far, and only blocks of
   different groups meet, so that no link between two groups is missed.
5. Groups are the connected components of those links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .components import connected_components, spanning_forest
from .storage import runs_of, stored, with_class

SHINGLE_WORDS = 5
ROWS = 6
MISSED = 1 / 80_000
# Hash functions of the signatures that rule pairs out.
COMPARED = 144
# How far a similarity estimated from a signature may fall below the true one
# before it is trusted to rule a pair out: five standard deviations.
MARGIN = 5 * 0.5 / COMPARED**0.5
# Signatures of one block of a band value, about; two blocks meet in a task.
BLOCK_SIGNATURES = 1024
# Documents and shingles of one block, about; two blocks meet in a task.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 200_000


def bands_for(threshold: int) -> int:
    """How many bands sets of ``threshold`` percent similarity need to share one."""
    shared = min(threshold / 100, 0.99) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-shared))


@cache
def _functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and terms of ``n`` hash functions."""
    draw = np.random.default_rng(2024)
    factors = draw.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, draw.integers(0, 1 << 63, n, dtype=np.uint64)


def signatures(sets: list[np.ndarray], n: int = COMPARED) -> np.ndarray:
    """The minimum of each of ``n`` hash functions over every (non-empty) set: one row per set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = np.concatenate(sets)
    found = np.empty((len(sets), n), np.uint64)
    hashed = np.empty_like(shingles)
    for k, (factor, term) in enumerate(zip(*_functions(n))):
        np.multiply(shingles, factor, out=hashed)
        hashed += term
        found[:, k] = np.minimum.reduceat(hashed, starts)
    return found >> np.uint64(32)


def _described(n_bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                sets = ta.shingle_sets(ta.words(texts, lower=True), SHINGLE_WORDS)
                full = [i for i, s in enumerate(sets) if len(s)]
                digest = np.zeros((2, len(sets)), np.uint64)
                bands: list = [None] * len(sets)
                minima: list = [None] * len(sets)
                if full:
                    keys = signatures([sets[i] for i in full], n_bands * ROWS)
                    for i, own in zip(full, keys.astype(np.uint8)):
                        minima[i] = own.tobytes()
                    keys = keys.reshape(len(full), n_bands, ROWS)
                    keys = ta.combine([keys[:, :, r] for r in range(ROWS)] + [np.arange(n_bands, dtype=np.uint64)[None, :]])
                    for i, own in zip(full, keys.view(np.int64)):
                        digest[:, i] = sets[i].sum(), ta.mix(sets[i]).sum()
                        bands[i] = own
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first, texts.end - texts.first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digest[0].view(np.int64)),
                        pa.array(digest[1].view(np.int64)),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(minima, pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "signature"],
                )

    return run


def links_among(sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of sets whose similarity is at least ``threshold`` percent."""
    chosen = np.arange(len(sets))
    if len(sets) > 2:
        minima = signatures(sets)
        near = np.zeros((len(sets), len(sets)), np.int32)
        for column in minima.T:
            near += column[:, None] == column[None, :]
        np.fill_diagonal(near, 0)
        chosen = np.flatnonzero(near.max(1) >= (threshold / 100 - MARGIN) * minima.shape[1])
        if not len(chosen):
            return []
    sizes = np.array([len(sets[i]) for i in chosen])
    owner = np.repeat(np.arange(len(chosen)), sizes)
    _, shingle, count = np.unique(np.concatenate([sets[i] for i in chosen]), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    column = np.cumsum(count > 1)[shingle[shared]] - 1
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[shared][order]
    common = np.zeros((len(chosen), len(chosen)), np.float32)
    width = 8192
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [left, left + width])
        present = np.zeros((len(chosen), width), np.float32)
        present[owner[a:b], column[a:b] - left] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    linked = 100 * common >= threshold * (sizes[:, None] + sizes[None, :] - common)
    return [(int(chosen[a]), int(chosen[b])) for a, b in spanning_forest(linked)]


def _alike(threshold: int):
    """Candidate links within each run of rows of equal (band, low, high); rows arrive sorted by them."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, sizes = rows.column("id").to_numpy(), rows.column("n_shingles").to_numpy()
        minima = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        t, n = threshold / 100, minima.shape[1]
        if len(ids) <= 64:
            equal = (minima[:, None] == minima[None, :]).sum(2)
        else:
            equal = np.zeros((len(ids), len(ids)), np.uint16)
            for column in np.ascontiguousarray(minima.T):
                equal += column[:, None] == column[None, :]
        # Five standard deviations below the threshold. The smaller set must also be large enough.
        near = equal >= n * (t - 5 * (t * (1 - t) / n) ** 0.5)
        near &= 100 * np.minimum.outer(sizes, sizes) >= threshold * np.maximum.outer(sizes, sizes)
        np.fill_diagonal(near, False)
        return _pairs([(int(ids[a]), int(ids[b])) for a, b in spanning_forest(near)])

    return runs_of(["band", "low", "high"], links)


def _confirmed(threshold: int):
    """Links within each run of rows of equal (cluster, low, high); rows arrive sorted by them."""

    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        texts = pa.chunked_array([pa.array([r[1] for r in rows], pa.large_string())])
        sets = [s for part in ta.slices(texts) for s in ta.shingle_sets(ta.words(part, lower=True), SHINGLE_WORDS)]
        return [(rows[a][0], rows[b][0]) for a, b in links_among(sets, threshold)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("cluster", "low", "high", "id", "text")]
            for cluster, low, high, doc_id, text in zip(*columns):
                if (cluster, low, high) != key:
                    found += links(rows) if len(rows) > 1 else []
                    key, rows = (cluster, low, high), []
                rows.append((doc_id, text))
            yield _pairs(found)
            found = []
        yield _pairs(links(rows) if len(rows) > 1 else [])

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = ([p[0] for p in found], [p[1] for p in found])
    return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], names=["a", "b"])


def _blocks() -> Column:
    """How many blocks the documents of a group need."""
    full = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    return F.ceil(full).cast("int").alias("blocks")


def _block() -> Column:
    return F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")


def _links(placed: DataFrame, threshold: int) -> DataFrame:
    """Links between documents of blocks that meet.

    ``placed`` has ``cluster``, ``id``, ``text``, ``own`` (the document's block)
    and ``others`` (the blocks of the cluster that it meets, its own among them
    if its documents are to be compared with each other).
    """
    met = (
        placed.withColumn("other", F.explode("others"))
        .select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "text")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
    )
    return met.mapInArrow(_confirmed(threshold), "a long, b long")


def _first_meetings(sized: DataFrame) -> DataFrame:
    """Every block meets the first block of its cluster."""
    cut = sized.groupBy("cluster").agg(_blocks())
    others = (
        F.when(F.col("blocks") == 1, F.array(F.lit(0)))
        .when(F.col("own") == 0, F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1))))
        .otherwise(F.array(F.lit(0)))
    )
    return sized.join(cut, "cluster").withColumn("own", _block()).select("cluster", "id", "own", others.alias("others"))


def _later_meetings(sized: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks of different ``groups`` meet, in clusters of more than one block.

    A group that needs several blocks has them to itself; all smaller groups of a
    cluster share blocks (their ``party`` is null), which also meet one another.
    """
    large = sized.groupBy("cluster").agg(_blocks()).where("blocks > 1").select("cluster")
    grouped = (
        sized.join(large, "cluster")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("party", F.coalesce("component", "id"))
    )
    alone = grouped.groupBy("cluster", "party").agg(_blocks()).where("blocks > 1").select("cluster", "party", F.lit(True).alias("alone"))
    grouped = grouped.join(alone, ["cluster", "party"], "left").withColumn("party", F.when(F.col("alone"), F.col("party")))
    grouped = stored(grouped.select("cluster", "party", "id", "n_shingles"), "near-duplicates")

    parties = stored(grouped.groupBy("cluster", "party").agg(_blocks()), "near-duplicates")
    met = parties.select("cluster", F.col("party").alias("other"), F.col("blocks").alias("other_blocks"))
    meetings = parties.join(met, "cluster").where("party is null or not party <=> other")
    meetings = meetings.withColumnsRenamed({"cluster": "in_cluster", "party": "of_party"})
    same = (F.col("cluster") == F.col("in_cluster")) & F.col("party").eqNullSafe(F.col("of_party"))
    others = F.transform(F.sequence(F.lit(0), F.col("other_blocks") - 1), lambda block: F.xxhash64("other", block))
    return grouped.join(meetings, same).select(
        "cluster", "id", F.xxhash64("party", _block()).alias("own"), others.alias("others")
    )


def candidate_links(classes: DataFrame, threshold: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the classes whose signatures allow for the threshold.

    ``classes`` has ``id``, ``n_shingles``, ``bands`` and ``signature``.
    """
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").count().where("count > 1").select("band", F.ceil(F.col("count") / BLOCK_SIGNATURES).cast("int").alias("blocks"))
    placed = members.join(shared, "band").withColumn("own", _block()).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    met = placed.join(classes.select("id", "n_shingles", "signature"), "id").repartition("band", "low", "high")
    return met.sortWithinPartitions("band", "low", "high").mapInArrow(_alike(threshold), "a long, b long")


def near_duplicates(documents: DataFrame, threshold: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``threshold`` percent.

    ``documents`` has ``doc_id`` (integer) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (smallest doc_id of its group) and ``kept`` (it is
    that document).

    A text that is null or has no word has an empty set and is linked with
    nothing; one of fewer than five words is a single shingle. A row without a
    doc_id is kept, with a null component_id, and links nothing. Rows that share
    a doc_id count as one document with all their links. An empty table gives an
    empty result.
    """
    described = stored(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _described(bands_for(threshold)), "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, signature binary"
        ),
        "near-duplicates",
    )
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = stored(
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*digest)
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"), F.count("*").alias("copies")),
        "near-duplicates",
    )
    clusters = connected_components(candidate_links(classes, threshold)).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    sizes = classes.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"))
    sized = stored(clusters.join(sizes, "id"), "near-duplicates")

    # Placements are stored before texts join them: Spark then knows their size and
    # need not shuffle all texts for a few. Later joins read clustered texts only.
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("text is not null")
    first = stored(stored(_first_meetings(sized), "near-duplicates").join(texts, "id"), "near-duplicates")
    groups = stored(connected_components(_links(first, threshold)), "near-duplicates")
    later = stored(_later_meetings(sized, groups), "near-duplicates").join(first.select("id", "text"), "id")
    more = _links(later, threshold)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "least_id", "doc_id"))
    copies = classes.select(*digest, "copies", F.col("id").alias("least_id")).join(groups.withColumnRenamed("node", "least_id"), "least_id", "left")
    return (
        with_class(described.drop("bands", "signature"), copies, digest)
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
