"""Quality rules for documents: measures of each text, and lines that recur across a host.

Menus, notices and licence lines recur in many documents of one host. Lines are
normalised and hashed, and per host the documents that hold a line are counted.
Lines above the limit are removed, and a document left with little of its own is
rejected. Everything is built from Spark's SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

SPACE = " \t\n\x0b\x0c\r"
_NOT_SPACE = "[^ \\t-\\r]"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(places: Column) -> Column:
        # places: sorted starts of repeated windows; each adds the words up to the next start, three at most.
        return F.aggregate(
            places,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"],
        )

    def repeated(windows: Column) -> Column:
        # windows: (hash, start) sorted, so equal windows are neighbours.
        marked = F.filter(
            windows,
            lambda w, i: (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"]),
        )
        return covered(F.array_sort(F.transform(marked, lambda w: w["i"])))

    def of(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
        )
        return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(F.sort_array(windows), repeated))

    return let(words, of)


def _line_hash(line: Column) -> Column:
    """Hash of a line in lower case, with every run of digits as 0 and white space as one space."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), "[ \\t-\\r]+", " ")
    return F.xxhash64(F.trim(plain))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_NOT_SPACE))


def _word_count(text: Column) -> Column:
    return F.size(F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""))


def text_measures(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, host, the measures of its text, and its distinct lines with their words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    counted = F.transform(_lines(text), lambda x: F.struct(_line_hash(x).alias("line"), _word_count(x).alias("words")))
    return documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.xxhash64("text").alias("text_hash"),
        _word_count(text).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        counted.alias("lines"),
    )


def frequent_lines(measured: DataFrame, most_documents: int) -> DataFrame:
    """(host, line) pairs held by more than ``most_documents`` different documents of the host.

    Copies of one text must not make its lines look like boilerplate, so each
    text counts once per host. Texts that differ anywhere are different documents.
    """
    texts = measured.select("host", "text_hash", F.array_distinct("lines.line").alias("own")).dropDuplicates(["host", "text_hash"])
    held = texts.select("host", F.explode("own").alias("line")).groupBy("host", "line").count()
    return held.where(F.col("count") > most_documents).select("host", "line")


def _judged(documents: DataFrame, most_documents: int, least_left: float) -> DataFrame:
    measured = stored(text_measures(documents).withColumn("row", F.monotonically_increasing_id()), "quality")
    removed = (
        measured.select("row", "host", F.inline("lines"))
        .join(frequent_lines(measured, most_documents), ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("n_removed_words"), F.collect_set("line").alias("removed_lines"))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return (
        measured.drop("lines")
        .join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= least_left * F.col("n_words")))
        .drop("row")
    )


def document_quality(documents: DataFrame, most_documents: int = 10, least_left: float = 0.3) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``documents`` has ``doc_id``, ``text`` and ``source`` (its host); other
    columns are ignored. Returns one row per input row: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_removed_words`` (words in lines that more than ``most_documents``
    different documents of the host hold), ``base_failed`` (fewer than 50 words,
    or over half of them in repeated three-word windows) and ``kept``: false if
    ``base_failed`` or if less than ``least_left`` of the words are left without
    those lines.

    A null text counts as empty and fails. Documents without a source form one
    host. Repeated rows each get a row and count as copies of one document. An
    empty table gives an empty result.
    """
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_removed_words base_failed kept"
    return _judged(documents, most_documents, least_left).select(*columns.split())


def quality_filtered(documents: DataFrame, most_documents: int = 10, least_left: float = 0.3) -> DataFrame:
    """The kept documents without their frequent lines; columns as in ``documents``.

    ``n_chars``, if there is such a column, follows the changed text.
    """
    judged = _judged(documents, most_documents, least_left).where("kept")
    judged = judged.select(F.col("doc_id").alias("kept_id"), "text_hash", "removed_lines").dropDuplicates(["kept_id", "text_hash"])
    same = documents["doc_id"].cast("long").eqNullSafe(judged["kept_id"]) & (F.xxhash64(documents["text"]) == judged["text_hash"])
    text, removed = documents["text"], judged["removed_lines"]
    rest = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(removed, _line_hash(line)))
    changed = {"text": F.when(removed.isNull(), text).otherwise(F.array_join(rest, "\n"))}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(removed.isNull(), documents["n_chars"]).otherwise(F.length(changed["text"]))
        changed["n_chars"] = changed["n_chars"].cast(documents.schema["n_chars"].dataType)
    return documents.join(judged, same).select(*[changed.get(c, documents[c]).alias(c) for c in documents.columns])
