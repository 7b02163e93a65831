"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier on
character n-grams is trained to tell the languages that have it set from the
others. A text goes to the language whose codeword is nearest to the classifiers'
answers, each weighted by its loss, so a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import logistic
from . import text_arrays as ta

BUCKETS = 4096  # hashed byte n-grams
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
# Digits, punctuation and white space say nothing about a language; they all become one separator.
_FOLD = np.where((_LOWER >= 97) & (_LOWER <= 122) | (_LOWER >= 128), _LOWER, 32).astype(np.uint32)


def text_features(texts: ta.Texts) -> np.ndarray:
    """Square roots of the shares of hashed 2- and 3-grams of each text, and a constant."""
    data = _FOLD[texts.data]
    two = data[:-1] * np.uint32(_FACTORS[0]) + data[1:] * np.uint32(_FACTORS[1])
    three = two[:-1] * np.uint32(_FACTORS[2]) + data[2:] * np.uint32(_FACTORS[0])
    two, three = two >> np.uint32(21), (three >> np.uint32(21)) + np.uint32(BUCKETS // 2)
    found = np.zeros((len(texts.offsets) - 1, BUCKETS + 1), np.float32)
    for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
        if b - a > 1:
            found[i, :-1] = np.bincount(two[a : b - 1], minlength=BUCKETS)
            found[i, :-1] += np.bincount(three[a : max(a, b - 2)], minlength=BUCKETS)
    found /= np.maximum(found.sum(1, keepdims=True), 1)
    np.sqrt(found, out=found)
    found[:, -1] = 1
    return found


def codewords(languages: int) -> np.ndarray:
    """One row of -1/+1 per language, rows and columns far apart.

    Up to five languages use every possible split of them (each language differs
    from any other in over half of the bits); more use the best of many random codes.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        rows = [np.ones(len(splits))] + [1 - 2.0 * (splits >> k & 1) for k in range(languages - 1)]
        return np.stack(rows)
    draw = np.random.default_rng(languages)
    bits = int(np.ceil(10 * np.log2(languages)))
    codes = (np.sign(draw.random((languages, bits)) - 0.5) for _ in range(200))
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(languages)))


@dataclass(frozen=True)
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliance: np.ndarray  # how much each bit's classifier counts

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row: the nearest language, its score, and the runner-up's score."""
        margins = features @ self.weights
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.reliance
        scores = np.exp(losses.min(1, keepdims=True) - losses)
        scores /= scores.sum(1, keepdims=True)
        order = np.argsort(-scores, axis=1, kind="stable")
        rows = np.arange(len(scores))
        second = scores[rows, order[:, 1]] if scores.shape[1] > 1 else np.zeros(len(scores))
        return order[:, 0], scores[rows, order[:, 0]], second


def train(labelled: DataFrame, most_documents: int = 3000) -> Model:
    """Fit the classifiers on about ``most_documents`` different texts with their ``lang``.

    The sample holds as many texts of each language, taken by a hash of the text,
    and copies of a text count once; its features, not its texts, are collected. Rows without a language or
    without a text are left out.
    """
    labelled = labelled.where("text is not null and lang is not null")
    labelled = labelled.select("text", "lang", F.xxhash64("text", F.lit(7)).alias("hash"))
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return Model([], codewords(0), np.zeros((BUCKETS + 1, 1)), np.ones(1))
    each = most_documents / len(sizes)
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, each / n))).otherwise(share)
    drawn = F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                rows = pa.array([row.tobytes() for row in text_features(texts)], pa.binary())
                langs = batch.column("lang").slice(texts.first, texts.end - texts.first)
                yield pa.RecordBatch.from_arrays([langs, rows], names=["lang", "features"])

    sample = labelled.where(drawn | (share >= 1)).dropDuplicates(["lang", "hash"]).select("text", "lang")
    rows = sample.mapInArrow(features, "lang string, features binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["features"])))
    languages = sorted({r["lang"] for r in rows})
    codes = codewords(len(languages))
    known = np.stack([np.frombuffer(r["features"], np.float32) for r in rows]).astype(np.float64)
    own = codes[[languages.index(r["lang"]) for r in rows]]
    weights = logistic.fit(known, (own + 1) / 2, penalty=1e-5, steps=400)
    loss = np.logaddexp(0, -(known @ weights) * own).mean(0)
    return Model(languages, codes, weights, 1 / (loss + 0.05) / np.mean(1 / (loss + 0.05)))


def is_held_out(doc_id: Column) -> Column:
    """Documents never learned from: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame, least_margin: float = 0.2) -> DataFrame:
    """The language of every whole text.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; other columns are
    ignored. The classifiers learn from texts with a ``lang`` that are not held
    out. Returns one row per input row: ``doc_id``, ``held_out``, ``lang_pred``,
    ``score`` (0 to 1) and ``ambiguous`` (the second language's score comes within
    ``least_margin`` of the first).

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there is nothing to learn from. Repeated rows each get a row; an empty
    table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", "lang", is_held_out(documents["doc_id"]).alias("held_out"))
    model = train(rows.where("not held_out"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(False)
            for texts in ta.slices(batch.column("text")):
                n = texts.end - texts.first
                known = letters[texts.first : texts.end] & (len(model.languages) > 0)
                first, score, second = np.full(n, -1), np.zeros(n), np.zeros(n)
                if known.any():
                    first[known], score[known], second[known] = model.predict(text_features(texts)[known])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first, n),
                        batch.column("held_out").slice(texts.first, n),
                        pa.array(names[first], pa.string()),
                        pa.array(score, pa.float64()),
                        pa.array(score - second < least_margin),
                    ],
                    names=["doc_id", "held_out", "lang_pred", "score", "ambiguous"],
                )

    schema = "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean"
    return rows.drop("lang").mapInArrow(predicted, schema)
