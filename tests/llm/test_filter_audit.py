"""Figures of all orders of filters against applying the filters one by one; the texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from peerlens.llm.filter_audit import filter_interactions

DOCUMENTS = "doc_id long, text string, source string, part string, n int, mask int"
LABELS = "doc_id long, quality int, toxic int, n int"


def failed(text: str, is_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": is_copy,
    }
    return "".join(letter for letter in fails if fails[letter])


def expected(documents: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    parts: dict[str, list] = {}
    for i, text, source, *_ in documents:
        is_copy = any((t or "") == (text or "") and j < i for j, t, *_ in documents)
        parts.setdefault(source or "", []).append((failed(text or "", is_copy), *labels.get(i, (0, 0))))
    found = []
    for part, rows in parts.items():
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                earlier = sum(letter in r[0] for r in rows) - len(gone)
                only = sum(r[0] == letter for r in rows)
                lost = (sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone))
                steps.append((part, "".join(order), step, len(left), len(gone), earlier, only, *lost))
                shapley[letter] += len(gone)
        found += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(found)


def test_equals_filters_applied_one_by_one(spark):
    draw = random.Random(8)
    texts = [None, "", " \t\n", "a b " * 20_000, "x" * 100_000, "Ä ß 漢字 " * 30]
    for _ in range(60):
        words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(draw.choice([10, 60, 90]))]
        words *= draw.choice([1, 1, 2])
        texts.append(draw.choice([" ", "\x0b", "\n"]).join(words).title() if draw.random() < 0.3 else " ".join(words) + draw.choice(["", "", " #", "|"]))
    texts += draw.choices(texts, k=40)
    documents = [(i, t, draw.choice(["a", "b", None, ""]), "x", 1, 1) for i, t in enumerate(texts)]
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, len(texts), 2)}
    label_rows = [(i, *q, 1) for i, q in labels.items()] * 2 + [(None, 1, 1, 1), (9999, 1, 1, 1)]
    table = spark.createDataFrame(documents, DOCUMENTS)
    got = filter_interactions(table, spark.createDataFrame(label_rows, LABELS))
    assert sorted(tuple(r) for r in got.collect()) == expected(documents, labels)


def test_no_documents_and_rows_without_ids(spark):
    labels = spark.createDataFrame([], LABELS)
    nulls = spark.createDataFrame([(None,) * 6] * 3, DOCUMENTS)
    rows = filter_interactions(nulls, labels).where("step = 1").collect()
    assert {(r.filter_order[0], r.removed) for r in rows} == {("A", 3), ("B", 0), ("C", 0), ("D", 0), ("E", 0)}
    assert filter_interactions(nulls.limit(0), labels).count() == 0
