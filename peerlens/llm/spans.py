"""Places of regular-expression matches in texts, with Spark's SQL functions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .line_quality import let

SPAN = "struct<start: bigint, rank: int, end: bigint, kind: string>"


@dataclass(frozen=True)
class Rule:
    """A kind of match: a Java regular expression and a test that its matches must pass."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """The valid matches of ``rule`` in ``text``: leftmost first, not overlapping, none tried again.

    Positions count code points, the end is exclusive. Spark returns matches and
    the pieces between them but no positions, so these are summed from lengths.
    """
    pattern = F.lit(rule.pattern)

    def placed(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def step(state: Column, i: Column) -> Column:
            match = F.get(matches, i)
            start = state["at"] + F.length(F.get(gaps, i))
            end = start + F.length(match)
            own = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            found = F.when(rule.valid(match), F.concat(state["found"], F.array(own))).otherwise(state["found"])
            return F.struct(end.alias("at"), found.alias("found"))

        begin = F.struct(F.lit(0).cast("long").alias("at"), no_spans().alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), begin, step, lambda s: s["found"])

    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"), F.split(text, rule.pattern, -1).alias("gaps")
    )
    return F.when(text.rlike(rule.pattern), let(parts, placed)).otherwise(no_spans())


def count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def listed(found: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, found: Column) -> Column:
    """``text`` with every span (sorted by start) replaced by its kind in square brackets.

    Of spans that overlap, the first gives its name and all are covered.
    """

    def step(state: Column, s: Column) -> Column:
        before = F.substr(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        name = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], before, name)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int")))
    return F.when(F.size(found) > 0, F.aggregate(found, begin, step, rest)).otherwise(text)
