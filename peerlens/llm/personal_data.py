"""Finding personal data in documents: known formats, and identifiers known by their context.

E-mail addresses, IP addresses, card and phone numbers have formats of their own.
Other identifiers (customer or staff numbers, say) do not, but they appear after
the same words. So the formatted entities are seeds: the two words before them are
patterns, and patterns and the values they precede form a graph. Scores travel
along it: a pattern is as good as the values it precedes, a value as good as its
best pattern. Values after confident patterns are reported as well. Everything is
built from Spark's SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_quality import let
from .spans import Rule, count, listed, masked, no_spans, spans
from .storage import stored

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))


# A match may begin inside a run of its characters only where the last match ended
# (\G); this and the possessive quantifiers keep long runs linear.
RULES = (
    Rule("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"),
    ),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
BASE_KINDS = tuple(r.kind for r in RULES)
# Any word with a digit may be an identifier, together with the words of digits and
# phone punctuation that continue it: "(555) 010-0199". It has at least four characters.
_MORE_DIGITS = (
    r"(?:(?<![,;:.!?])(?:\x20[()/.+-]++(?=\x20))?+\x20[()/+-]*+[0-9](?:[()/+-]|[0-9]|\.(?=[0-9]))*+"
    r"(?=[,;:.!?]*+(?:[\x20\t-\r]|$)))*+"
)
_WITH_DIGITS = Rule(
    "context", r"(?<![^\x20\t-\r])[^\x20\t-\r0-9]*+[0-9][^\x20\t-\r]*+" + _MORE_DIGITS, lambda m: F.length(m) >= 4
)
# The two words before a mention are looked for in so many characters, and in all of them if those do not hold both.
_REACH = (64, 4096)


def _without(text: Column, base: Column) -> Column:
    """``text`` with a letter for every character of the spans, so that no identifier runs into them."""

    def step(state: Column, s: Column) -> Column:
        begin = F.greatest(state["at"], s["start"])
        before = F.substr(text, (state["at"] + 1).cast("int"), (begin - state["at"]).cast("int"))
        letters = F.repeat(F.lit("x"), F.greatest(s["end"] - begin, F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], before, letters).alias("out"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int")))
    return F.when(F.size(base) > 0, F.aggregate(base, begin, step, rest)).otherwise(text)


def _mentions(text: Column, base: Column) -> Column:
    """Seeds and possible identifiers: their places, values and the two words before them."""
    others = let(_without(text, base), lambda rest: spans(rest, _WITH_DIGITS, len(RULES)))
    free = F.filter(others, lambda w: ~F.exists(base, lambda b: (w["start"] < b["end"]) & (b["start"] < w["end"])))

    def words_before(start: Column, reach: int) -> Column:
        # A space stands for the beginning of the text, so that a word cut by the reach does not count.
        left = F.substr(F.concat(F.lit(" "), text), F.greatest(start + 2 - reach, F.lit(1)).cast("int"), F.least(start + 1, F.lit(reach)).cast("int"))
        return F.regexp_extract(F.lower(left), r"[\x20\t-\r]([^\x20\t-\r]+[\x20\t-\r]+[^\x20\t-\r]+)[\x20\t-\r]+$", 1)

    def described(s: Column) -> Column:
        value = F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
        before = words_before(s["start"], (1 << 31) - 1)
        for reach in reversed(_REACH):
            near = words_before(s["start"], reach)
            before = F.when((near != "") | (s["start"] < reach), near).otherwise(before)
        return F.struct(s.alias("span"), value.alias("value"), F.regexp_replace(before, r"[\x20\t-\r]+", " ").alias("pattern"))

    return F.filter(F.transform(F.concat(base, free), described), lambda m: m["pattern"] != "")


def _scanned(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of every row as ``document``, with the spans of the known formats and the mentions."""
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*[spans(text, rule, rank) for rank, rule in enumerate(RULES)]))
    rows = documents.select(F.struct(*[documents[c] for c in columns]).alias("document"), documents["text"].alias("text"))
    found = rows.select("*", base.alias("base"))
    mentions = _mentions(text, F.col("base"))
    found = found.select("document", "base", mentions.alias("mentions"))
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")


def confident_patterns(mentions: DataFrame, least_seeds: int, least_score: float, rounds: int) -> DataFrame:
    """Patterns that nearly always precede personal data.

    ``mentions`` has ``pattern``, ``value`` and ``seed`` (whether the value has a
    known format). Repeated mentions of a value after a pattern count once, so
    copies of a document prove nothing.
    """
    graph = stored(
        mentions.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")), "personal-data"
    )
    scored = graph.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.sum("seed").alias("seeds"), (F.sum("score") / F.count("*")).alias("weight"))
        good = patterns.where(F.col("seeds") >= least_seeds)
        values = graph.join(good, "pattern").groupBy("value").agg(F.max("weight").alias("reached"))
        scored = stored(
            graph.join(values, "value", "left").select(
                "pattern", "value", "seed", F.greatest("seed", F.coalesce("reached", F.lit(0.0))).alias("score")
            ),
            "personal-data",
        )
    return (
        scored.groupBy("pattern")
        .agg(F.sum("seed").alias("seeds"), (F.sum("score") / F.count("*")).alias("weight"))
        .where((F.col("seeds") >= least_seeds) & (F.col("weight") >= least_score))
        .select("pattern")
    )


def _with_all_spans(documents: DataFrame, columns: list[str], least_seeds: int, least_score: float, rounds: int) -> DataFrame:
    scanned = _scanned(documents, columns)
    mentions = scanned.select("row", F.inline("mentions")).withColumn("seed", F.col("span.kind") != "context")
    patterns = confident_patterns(mentions, least_seeds, least_score, rounds)
    more = mentions.where("not seed").join(patterns, "pattern").groupBy("row").agg(F.collect_list("span").alias("more"))
    every = F.array_sort(F.concat("base", F.coalesce("more", no_spans())))
    return scanned.drop("mentions").join(more, "row", "left").select("document", "base", every.alias("found"))


def find_personal_data(
    documents: DataFrame, least_seeds: int = 5, least_score: float = 0.6, rounds: int = 3
) -> DataFrame:
    """Personal data in every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``n_context`` (identifiers found by their context),
    ``base_sha256`` (digest of the spans of the first four kinds) and ``spans``:
    all spans as ``kind:start:end``, by start and then in this order of kinds,
    joined by commas. Positions count code points; ends are exclusive.

    A pattern is trusted if it precedes at least ``least_seeds`` different values
    of known format and its values score ``least_score`` on average after
    ``rounds`` rounds. A null text counts as empty and has no span. Repeated rows
    each get a row. An empty table gives an empty result.
    """
    found = _with_all_spans(documents, ["doc_id"], least_seeds, least_score, rounds)
    return found.select(
        "document.doc_id",
        *[count(F.col("found"), kind).alias(f"n_{kind}") for kind in (*BASE_KINDS, "context")],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def personal_data_masked(
    documents: DataFrame, least_seeds: int = 5, least_score: float = 0.6, rounds: int = 3
) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets, like ``[EMAIL]``; columns unchanged.

    Texts without personal data stay as they are. ``n_chars``, if there is such a
    column, follows the changed text.
    """
    found = _with_all_spans(documents, documents.columns, least_seeds, least_score, rounds)
    text = masked(F.col("document.text"), F.col("found"))
    columns = {c: F.col("document")[c] for c in documents.columns} | {"text": text}
    if "n_chars" in columns:
        length = F.when(F.size("found") > 0, F.length(text)).otherwise(columns["n_chars"])
        columns["n_chars"] = length.cast(documents.schema["n_chars"].dataType)
    return found.select(*[column.alias(name) for name, column in columns.items()])
