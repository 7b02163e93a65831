"""Measures, spans and address rules against plain Python, and the URL filter on unseen hosts.

All texts, credentials, numbers and addresses are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from peerlens.llm import line_quality, logistic, personal_data, secret_scan, url_filter

SCHEMA = "doc_id long, text string, source string, document string, rules int"


def texts(seed: int, pieces: list[str], n: int = 150) -> list[str | None]:
    draw = random.Random(seed)
    found: list[str | None] = [None, "", " \t\x0b\r\n", "é" * 50_000, pieces[0] * 3_000]
    for _ in range(n):
        parts = draw.choices(pieces, k=draw.randint(1, 12)) + draw.choices(["word", "a", "Ä漢😀", "12", ",", "x1"], k=draw.randint(0, 60))
        draw.shuffle(parts)
        found.append(draw.choice(["", " ", "  ", "\n", "\t"]).join(parts))
    return found + found[:9]


def table(spark, rows: list[str | None]):
    return spark.createDataFrame([(i, t, "h", "x", 1) for i, t in enumerate(rows)], SCHEMA)


def digest(spans: list[tuple], kinds: list[str]) -> str:
    spans = sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def compared(found, rows: list[str | None], kinds: list[str], spans_of) -> None:
    """Counts and digest of the basic kinds; the list of all spans holds them too."""
    for r in found:
        spans = spans_of(rows[r.doc_id] or "")
        assert r.base_sha256 == digest(spans, kinds)
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        listed = r.spans.split(",") if r.spans else []
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(listed)


def test_secrets(spark):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

    def spans_of(text: str) -> list[tuple]:
        found = [("assign", *m.span()) for m in re.finditer(pattern, text, re.I | re.A) if len(m[2]) >= 12]
        found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]

    pieces = [
        "password=", "PassWd : '", "secret", "Api_Key\"=\"", "apikey:", "token = ", "abcdef0123456789", "Zz9+/_.=-aaaa", "short",
        "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef0", "deadbeef", "ghp_", "'", "= ", ":",
    ]
    rows = texts(1, pieces)
    compared(secret_scan.find_secrets(table(spark, rows)).collect(), rows, ["assign", "access", "hex"], spans_of)


def is_card(match: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", match)]
    doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def test_personal_data(spark):
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }

    def spans_of(text: str) -> list[tuple]:
        return [(kind, *m.span()) for kind, (pattern, valid) in tests.items() for m in re.finditer(pattern, text) if valid(m[0])]

    pieces = [
        "a.b@example.org", "x@y", "@", "me@host.example.", "10.0.0.255", "1.2.3.256", "1.2.3", ".4", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+49 (30) 1234-5678", "+1", "(555)", "0000 0000 0000", "9" * 13, "-",
    ]
    rows = texts(2, pieces)
    compared(personal_data.find_personal_data(table(spark, rows)).collect(), rows, list(tests), spans_of)


def test_long_words_before_an_identifier_still_name_it(spark):
    long = "verylongword" * 30
    rows = [f"{long} number: user{i}@example.org" for i in range(8)] + [f"so the {long} number: AB-{i}77" for i in range(20, 23)] + [f"{'x' * 9000} number: Q-77123"]
    found = {r.doc_id: r.n_context for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert [found[i] for i in range(len(rows))] == [0] * 8 + [1] * 3 + [0]


def test_document_measures(spark):
    pieces = ["one two three", "#*$", "%&|<>", "the end\nthe end", "\n\n", "one two three one two three", "Ünï\x0bcode", "a a a a"]
    rows = texts(3, pieces)
    for r in line_quality.document_quality(table(spark, rows)).collect():
        text = rows[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_url_rules(spark):
    draw = random.Random(4)
    hosts = ["example.org", "A.Example.ORG", "notexample.org", "org", "shop.com", "com", "x.net", "", "org.net", "ÄB.com"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x", "/en/2#y", "/fr/a", "/de/", "/de/?://", "?q", "#f://x"]
    urls = [draw.choice(["http", "https", "", "a:b"]) + draw.choice(["://", "://", ":/"]) + h + p for h in hosts for p in paths] + [None, "", "://"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r in url_filter.judge_urls(pages).collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_three_in_four_unseen_hosts_are_judged_rightly():
    unwanted = """wagering.com sportsbook24.com casinos-paradise.com pokerstars-bonus.net adult-videos.net sex-shop-live.com viagra-kaufen.de
        pills4cheap.com loanshark-cash.com torrents-crack.org replicas-rolex.com spam-links.biz free-prizes.win betting-odds.io hookup-dating.com
        pornhd.xyz jackpots-slots.eu ads-clicks.net miracle-diet.biz cryptoprofits-double.com""".split()
    wanted = """hiking-club.com gazette.net evening-post.com oak-furniture.com public-schools.org villagehall.net cats-and-dogs.com
        orchestra-hall.org ferries.com gardening-tips.net medieval-history.com statistics-course.edu java-docs.dev dentist-smith.com
        cooking-with-tom.com weathermap.net northern-railways.com language-courses.org winter-sports.com local-council.gov""".split()
    weights = url_filter.train()
    scores = logistic.probability(url_filter.features(unwanted + wanted, ["/"] * 40) @ weights)
    blocked = scores >= 0.6
    assert np.mean(blocked[:20]) >= 0.65 and np.mean(~blocked[20:]) >= 0.9
