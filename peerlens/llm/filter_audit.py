"""How text filters interact: what each removes in every order of applying them.

1. Every document gets a mask with one bit per filter that it fails. Documents of
   equal masks are counted per part (a source), so all later work is on at most 32
   cells a part, however many documents there are.
2. A recursive query starts each part with no filter and extends every prefix of
   filters by each letter not used yet. A prefix carries the bits of the filters it
   has applied. Joined with the part's cells, they give what the added filter
   removes, finds removed before it, and leaves; each level of the recursion adds
   the figures of its step.
3. Prefixes of full length are the orders, with their figures step by step.

All work on texts and rows uses Spark's SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

# Filter number i fails a document if bit i of its mask is set.
LETTERS = "ABCDE"

# What a filter f added to a prefix p does to a cell x: the count to sum, and over which cells.
_REMOVED = "x.mask & p.applied = 0 and x.mask & f.bit > 0"
STEP = {
    "kept": ("n", "x.mask & (p.applied | f.bit) = 0"),
    "removed": ("n", _REMOVED),
    "redundant": ("n", "x.mask & p.applied > 0 and x.mask & f.bit > 0"),
    "unique_fails": ("n", "x.mask = f.bit"),
    "good_lost": ("good", _REMOVED),
    "toxic_lost": ("toxic", _REMOVED),
}
_figures = [f"aggregate(filter(c.cells, x -> {cells}), 0L, (total, x) -> total + x.{n}) AS {name}" for name, (n, cells) in STEP.items()]
_filters = [f"struct('{letter}' AS letter, {1 << i} AS bit)" for i, letter in enumerate(LETTERS)]
# LIMIT ALL lifts Spark's limit of a million rows: the recursion makes 326 rows a part.
ORDERS = f"""
WITH RECURSIVE prefixes(part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<letter: string, {", ".join(f"{name}: bigint" for name in STEP)}>>)
  FROM {{cells}}
  UNION ALL
  SELECT p.part, concat(p.filter_order, f.letter), p.applied | f.bit,
    concat(p.steps, array(struct(f.letter AS letter, {", ".join(_figures)})))
  FROM prefixes p JOIN {{cells}} c ON c.part = p.part
  LATERAL VIEW explode(filter(array({", ".join(_filters)}), one -> one.bit & p.applied = 0)) AS f
)
SELECT part, filter_order, steps FROM (SELECT * FROM prefixes LIMIT ALL) WHERE length(filter_order) = {len(LETTERS)}
"""


def failed_by_text(text: Column) -> Column:
    """Mask of the filters A to D that a text fails: short, repetitive, in capitals, with symbols.

    A: under 50 words. B: under 65 percent of its words are distinct. C: over 5
    percent of its characters are A-Z. D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n < 50, 100 * distinct < 65 * n, 100 * capitals.cast("long") > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def _masks(documents: DataFrame) -> DataFrame:
    """Per document: id, part, mask of the filters A to D, and two hashes that stand for the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        failed_by_text(text).alias("mask"),
        F.xxhash64(text).alias("hash_a"),
        F.xxhash64(F.length(text), text).alias("hash_b"),
    )


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part and mask: ``n``, and how many of them are labelled ``good`` and ``toxic``.

    Bit E marks a text that a document with a smaller id has too. Only the smallest
    id of each text and the documents' own ids are joined, never copies with copies.
    """
    documents = stored(_masks(documents), "filter-audit")
    same = ["hash_a", "hash_b"]
    firsts = documents.groupBy(*same).agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    copy = F.col("first").isNull() & F.col("id").isNotNull()
    return (
        documents.join(firsts, ["id", *same], "left")
        .join(labelled, "id", "left")
        .groupBy("part", F.col("mask").bitwiseOR(F.when(copy, 1 << LETTERS.index("E")).otherwise(0)).alias("mask"))
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part of ``documents`` in each of their 120 orders.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Filters A to D are those of :func:`failed_by_text`; E
    removes a document if another one with a smaller id has the same text, whether
    or not that one was removed.

    Returns one row per part, ``filter_order`` and ``step`` (1 to 5, whose filter is
    that letter of the order), with counts of documents of the part: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (the filter fails them, but they were
    gone), ``unique_fails`` (only this filter fails them), ``good_lost`` and
    ``toxic_lost`` (removed by the step and labelled so), and ``shapley``: what the
    filter removes in all orders together.

    A null text counts as empty and a null source as the part ``""``. A document
    without a doc_id never counts as a copy. Rows repeated in ``labels`` count once.
    An empty table gives an empty result.
    """
    cells = failure_cells(documents, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    orders = documents.sparkSession.sql(ORDERS, cells=stored(cells, "filter-audit"))
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("before", "figures"))
    figures = steps.select("part", "filter_order", (F.col("before") + 1).alias("step"), "figures.*")
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return figures.withColumn("shapley", shapley).drop("letter")
