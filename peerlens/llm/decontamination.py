"""Finding benchmark items inside training documents, word substitutions allowed.

Every text is read as a sequence of words (A-Z folded). A spaced seed is a mask
laid over consecutive words: the words under its 1s are hashed, those under its
0s are ignored, so a copied passage is still hit when words under the 0s were
changed. Hashes of the documents are joined with those of the benchmark, and
around each hit the two texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .storage import stored

# Six words under each mask. Together they hit every run of 13 or more words in
# which at least four words in five are equal, wherever the changed ones stand.
MASKS = ("1110111", "11010000111", "110110011")
LEAST_WORDS = 13
# Items of fewer words than this are everyday phrases, which count only where they make up a whole line.
LEAST_INSIDE = 8


def short_masks(words: int) -> list[str]:
    """Masks over a whole item of fewer than 13 words; one fits however one word in five was changed.

    Those between bars fit whole lines only.
    """
    changed = words // 5
    parts = (1, words, 4)[changed]
    masks = [
        "".join("0" if i * parts // words in left_out else "1" for i in range(words))
        for left_out in combinations(range(parts), changed)
    ]
    return [f"|{mask}|" for mask in masks] if words < LEAST_INSIDE else masks


# Bits of the filter that keeps hashes absent from the benchmark out of the join:
# 4 MB whatever the benchmark's size, which is all that is collected or broadcast.
FILTER_BITS = 1 << 25
_SLOTS = (0, 25)  # each hash sets two bits, the ones its 25 bits from here on name
_BITMAP_BITS = 32768  # bits of one of Spark's bitmap rows


def _whole_lines(texts: ta.Texts, found: ta.Words, at: np.ndarray, words: int) -> np.ndarray:
    """Which of the runs of ``words`` words that begin at word ``at`` are all words of a line."""
    line = np.cumsum(texts.data == 10)[found.starts] + np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    begins = np.r_[True, line[1:] != line[:-1], True]
    return begins[at] & begins[at + words] & (line[at] == line[at + words - 1])


def _seeds(found: ta.Words, masks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask: text number, position in the text and hash of every place it fits."""
    text = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    for named in masks:
        mask = named.strip("|")
        n = len(found.hashes) - len(mask) + 1
        if n <= 0:
            continue
        parts = [found.hashes[k : n + k] for k, bit in enumerate(mask) if bit == "1"]
        hashes = ta.combine(parts) + np.uint64(int("1" + mask, 2) + ((mask != named) << 32))
        fits = np.flatnonzero(text[:n] == text[len(mask) - 1 :])
        yield text[fits], fits - found.offsets[text[fits]], hashes[fits]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        item = batch.column("item").to_numpy()
        for texts in ta.slices(batch.column("text")):
            found = ta.words(texts, lower=True)
            sizes = np.diff(found.offsets)
            for size in np.unique(np.minimum(sizes, LEAST_WORDS)).tolist():
                masks = MASKS if size == LEAST_WORDS else short_masks(size) if size else []
                for text, at, hashes in _seeds(found, masks):
                    own = np.minimum(sizes[text], LEAST_WORDS) == size
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(hashes[own].view(np.int64)),
                            pa.array(item[texts.first + text[own]]),
                            pa.array(at[own]),
                            pa.array(np.full(own.sum(), size)),
                        ],
                        names=["hash", "item", "item_at", "size"],
                    )


_NO_SEEDS = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)


def _suspects(bits, masks: list[str]):
    """Documents with hashes that pass the filter, and those hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(bits.value, np.uint8)
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                found, own = [], ta.words(texts, lower=True)
                for mask in masks:
                    text, at, hashes = next(_seeds(own, [mask]), _NO_SEEDS)
                    hit = np.arange(len(hashes))
                    if mask[0] == "|":
                        hit = hit[_whole_lines(texts, own, own.offsets[text] + at, len(mask) - 2)]
                    for shift in _SLOTS:
                        slot = hashes[hit] >> np.uint64(shift) & np.uint64(FILTER_BITS - 1)
                        hit = hit[(known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1) > 0]
                    found.append((text[hit], at[hit], hashes[hit].view(np.int64)))
                if not found or not any(len(f[0]) for f in found):
                    continue
                text, at, hashes = (np.concatenate(part) for part in zip(*found))
                order = np.argsort(text, kind="stable")
                rows, firsts = np.unique(text[order], return_index=True)
                ends = pa.array(np.append(firsts, len(order)).astype(np.int32))
                seeds = pa.StructArray.from_arrays([pa.array(hashes[order]), pa.array(at[order])], names=["hash", "at"])
                taken = batch.take(pa.array(rows + texts.first))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("doc_id"), taken.column("text"), pa.ListArray.from_arrays(ends, seeds)],
                    names=["doc_id", "text", "seeds"],
                )

    return run


def longest_overlap(document: np.ndarray, item: np.ndarray, shift: int, identity: float) -> tuple[int, int, int]:
    """Longest aligned run in which at least ``identity`` of the words are equal.

    ``shift`` is the document position of the item's first word. Returns the
    run's first position in the document, its length and its equal words.
    """
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    equal = item[low:high] == document[low + shift : high + shift]
    # Scores sum to zero or more exactly where enough words are equal.
    sums = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - identity, -identity))]) + 1e-9
    best_after = np.maximum.accumulate(sums[::-1])[::-1]
    ends = np.searchsorted(-best_after, -(sums - 1e-8), "right") - 1
    start = int(np.argmax(ends - np.arange(len(ends))))
    end = int(ends[start])
    return low + shift + start, end - start, int(equal[start:end].sum())


def _verified(least_words: int, identity: float):
    def hashes_of(text: str) -> np.ndarray:
        parts = [ta.words(t, lower=True).hashes for t in ta.slices(pa.array([text], pa.large_string()))]
        return np.concatenate(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                document, item = hashes_of(r["text"]), hashes_of(r["item_text"])
                found = max((longest_overlap(document, item, s, identity) for s in r["shifts"]), key=lambda f: f[1:])
                if found[1] >= min(least_words, len(item)):
                    rows.append({"doc_id": r["doc_id"], "item_id": r["item_id"], "text_hash": r["text_hash"]})
                    rows[-1] |= dict(zip(("first_word", "n_words", "n_equal"), found))
            yield pa.RecordBatch.from_pylist(rows, schema=_OVERLAP)

    return run


_OVERLAP = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "item_id", "first_word", "n_words", "n_equal", "text_hash")]
)


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, least_words: int = 13, identity: float = 0.8
) -> DataFrame:
    """Passages that documents share with benchmark items.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document and item
    that share a run of at least ``least_words`` words (or the whole item, if it
    is shorter; as a whole line if it has fewer than eight words) in which at least
    ``identity`` of the words are equal: ``doc_id``,
    ``item_id``, ``first_word`` (word position of the longest such run in the
    document), ``n_words``, ``n_equal`` and ``text_hash`` (``xxhash64`` of the
    document's text, to tell rows that share a doc_id apart).

    Texts that are null or have no word match nothing. With the default limits no
    such run is missed; a lower ``identity`` or ``least_words`` may miss some. Repeated
    rows are found as often as they occur; ids may be null and stay null. Equal
    runs of one pair are reported once, the one with most equal words. If either
    table is empty the result is empty.
    """
    spark = documents.sparkSession
    items = stored(
        benchmark.select(F.col("item_id").cast("long"), "text", F.monotonically_increasing_id().alias("item")), "benchmark"
    )
    seeds = stored(items.select("item", "text").mapInArrow(_item_seeds, "hash long, item long, item_at long, size long"), "benchmark")
    short = [r["size"] for r in seeds.where(F.col("size") < LEAST_WORDS).select("size").distinct().collect()]
    masks = [*MASKS, *(mask for size in sorted(short) for mask in short_masks(size))]
    slots = [F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(FILTER_BITS - 1)) for shift in _SLOTS]
    slot = F.col("slot")
    bitmaps = (
        seeds.select(F.explode(F.array(*slots)).alias("slot"))
        .select(F.floor(slot / _BITMAP_BITS).alias("part"), (slot % _BITMAP_BITS).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    bits = bytearray(FILTER_BITS // 8)
    for part, own in bitmaps:
        bits[part * _BITMAP_BITS // 8 : (part + 1) * _BITMAP_BITS // 8] = own
    suspects = stored(
        documents.select(F.col("doc_id").cast("long"), F.col("text"))
        .mapInArrow(
            _suspects(spark.sparkContext.broadcast(bytes(bits)), masks),
            "doc_id long, text string, seeds array<struct<hash: long, at: long>>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "benchmark",
    )
    hits = (
        suspects.select("row", F.inline("seeds"))
        .join(seeds, "hash")
        .groupBy("row", "item")
        .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    )
    return (
        hits.join(suspects.select("row", "doc_id", "text", F.xxhash64("text").alias("text_hash")), "row")
        .join(items.select("item", "item_id", F.col("text").alias("item_text")), "item")
        .mapInArrow(
            _verified(least_words, identity),
            "doc_id long, item_id long, first_word long, n_words long, n_equal long, text_hash long",
        )
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns unchanged."""
    found = benchmark_overlaps(documents, benchmark).select(F.col("doc_id").alias("id"), "text_hash").distinct()
    same = documents["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(documents["text"]) == found["text_hash"])
    return documents.join(found, same, "left_anti")
