"""Finding credentials in documents through a trigram index.

From each rule's regular expression follow the trigrams that a matching text must
hold, as a Boolean query. The index tells for each document which of these queries
it satisfies; only then is it searched with the rule. It is kept beside the text, so
no text is shuffled to meet its postings. Rules without any mandatory trigram are
searched for in every text. Everything is built from Spark's SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_quality import let
from .spans import Rule, count, listed, no_spans, spans
from .trigrams import trigram_query

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    # A named value of at least 12 characters, an access key of 18, a run of 16 hexadecimal digits.
    Rule("assign", _ASSIGN, lambda m: F.length(F.regexp_extract(m, _ASSIGN, 2)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}+"),
    Rule("hex", r"[0-9a-f]{16,}+"),
    # Token formats published by their issuers, and the head of a private key.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}+"),
    Rule("chat_token", r"(?:xoxa|xoxb|xoxp|xoxr|xoxs)-[A-Za-z0-9-]{10,}+"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35,}+"),
)
BASE_KINDS = ("assign", "access", "hex")


def demands_met(text: Column, rules: tuple[Rule, ...]) -> Column:
    """The kinds of ``rules`` whose trigram query the text satisfies; those without a query are left out.

    This is the index read by document: of each set of trigrams that a rule demands
    together, the next one is looked up only if the text holds those before it.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}

    def kinds(lower: Column) -> Column:
        def held(query: list[frozenset[str]]) -> Column:
            return reduce(or_, [reduce(and_, [lower.contains(t) for t in sorted(part)]) for part in query])

        return F.array_compact(F.array(*[F.when(held(query), F.lit(kind)) for kind, query in queries.items() if query]))

    return let(F.lower(text), kinds)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Credentials in every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (digest of the spans of these three kinds) and ``spans``: all
    spans as ``kind:start:end``, by start and then in the order of ``rules``,
    joined by commas. Positions count code points; ends are exclusive.

    A null text counts as empty and has no span. Spans of different kinds may
    overlap. Repeated rows each get a row. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    indexed = documents.select("doc_id", "text", demands_met(text, rules).alias("rules"))
    parts = []
    for rank, rule in enumerate(rules):
        own = spans(text, rule, rank)
        searched = F.array_contains("rules", rule.kind)
        parts.append(F.when(searched, own).otherwise(no_spans()) if trigram_query(rule.pattern) else own)
    every = indexed.select("doc_id", F.array_sort(F.concat(*parts)).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return every.select(
        "doc_id",
        *[count(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
