"""Which trigrams a text must hold for a regular expression to match it.

Covers literals, escapes, classes, groups, alternation and quantifiers. A piece
that may vary is a gap, over which no trigram reaches. Everything is in lower
case, so the result also holds for patterns that ignore case.
"""

from __future__ import annotations

import re

_GAP = "\0"
_MOST = 256  # alternatives beyond this become a gap: a weaker demand, never a wrong one
_TOKEN = re.compile(
    r"(?P<group>\((?:\?[:i]*:|\?i\))?)|(?P<close>\))|(?P<bar>\|)|(?P<set>\[\^?\]?(?:\\.|[^\]\\])*\])"
    r"|(?P<hex>\\x[0-9a-fA-F]{2})|(?P<class>\\[dDwWsSbB]|\.)|(?P<literal>\\.|[^\\])",
    re.S,
)
_REPEAT = re.compile(r"(?:(?P<maybe>[?*]|\{0,\d*\})|(?P<more>\+|\{\d+(?:,\d*)?\}))[+?]?")


def _alternatives(pattern: str, at: int) -> tuple[set[str], int]:
    """What the pattern can match from ``at`` to the end of its group, gaps marked; and where it ends."""
    done: set[str] = set()
    run = {""}
    while at < len(pattern):
        token = _TOKEN.match(pattern, at)
        at = token.end()
        if token["close"]:
            break
        if token["bar"]:
            done, run = done | run, {""}
            continue
        if token["group"] == "(?i)":
            continue
        if token["group"]:
            piece, at = _alternatives(pattern, at)
        elif token["set"] or token["class"]:
            piece = {_GAP}
        else:
            piece = {chr(int(token["hex"][2:], 16)) if token["hex"] else token["literal"][-1].lower()}
        if repeat := _REPEAT.match(pattern, at):
            at = repeat.end()
            once = repeat["maybe"] == "?"
            piece = piece | {""} if once else {_GAP} if repeat["maybe"] else {p + _GAP for p in piece}
        run = {a + b for a in run for b in piece}
        if len(run) > _MOST:
            run = {_GAP}
    return done | run, at


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which at least one must be in any matching text as a whole.

    An empty list means that the pattern demands no trigram, so every text has
    to be searched.
    """
    found = set()
    for alternative in _alternatives(pattern, 0)[0]:
        parts = alternative.split(_GAP)
        found.add(frozenset(p[i : i + 3] for p in parts for i in range(len(p) - 2)))
    if frozenset() in found:
        return []
    return sorted((f for f in found if not any(g < f for g in found)), key=sorted)
