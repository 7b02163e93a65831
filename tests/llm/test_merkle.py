"""The dataset manifest against a plain tree over the same rows, all made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from peerlens.llm import merkle

SCHEMA = "doc_id long, text string, now string, source string, leaf string, part int"


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for level in tree[:-1]:
        first = i - i % 16
        found.append((level[first:i], level[i + 1 : first + 16]))
        i //= 16
    return found


def expected(rows: list[tuple]) -> dict[int, tuple]:
    names = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[3] == name), key=lambda r: r[0]) for name in names]
    trees = [levels([leaf(r[0], r[1]) for r in part]) for part in parts]
    top = levels([tree[-1][0] for tree in trees])
    found = {}
    for k, (part, tree) in enumerate(zip(parts, trees)):
        for i, r in enumerate(part):
            path = siblings(tree, i) + siblings(top, k)
            folded = leaf(r[0], r[2])
            for left, right in path:
                folded = digest([*left, folded, *right])
            proof = digest([s for left, right in path for s in left + right])
            found[r[0]] = (tree[0][i], tree[-1][0], top[-1][0], proof, folded, folded == top[-1][0])
    return found


@pytest.mark.parametrize("sizes", [[1], [16, 1, 17], [700, 256, 257, 3], [1] * 20])
def test_equals_a_plain_tree(spark, sizes):
    rows, names = [], [None, "", "é", "b", *[f"s{i}" for i in range(20)]]
    for name, size in zip(names, sizes):
        for _ in range(size):
            i = len(rows)
            text = [None, "", "Ein ß 漢字", f"Text {i}"][i % 4]
            rows.append((i, text, text.lower() if text and i % 3 == 0 else text, name, "x", 1))
    got = merkle.audit_rows(spark.createDataFrame(rows[::-1], SCHEMA), ["doc_id", "text"], {"text": "now"}).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, None, None, None, None, None)] * 3 + [(5, "x" * 200_000, "y", "a", "l", 1)] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    got = merkle.audit_rows(table, ["doc_id", "text"], {"text": "now"}).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True)] * 3 + [(5, False)] * 2
    assert merkle.audit_rows(table.limit(0), ["doc_id", "text"], {}).count() == 0
