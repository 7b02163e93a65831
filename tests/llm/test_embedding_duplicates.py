"""Links between embeddings against all pairs; the vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from peerlens.llm import embedding_duplicates
from peerlens.llm.embedding_duplicates import lattice_points, near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cells int"


def expected(rows: list[tuple], threshold: float) -> dict[int, tuple]:
    links = {r[0]: set() for r in rows}
    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[2] == b[2]:
                x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[a[0]].add(b[0])
    found = {}
    for i in links:
        reached, front = {i}, [i]
        while front:
            new = links[front.pop()] - reached
            reached |= new
            front += new
        found[i] = (len(links[i]), min(reached), min(reached) == i)
    return found


@pytest.mark.parametrize("block", [512, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    draw = np.random.default_rng(3)
    rows = []
    for group in range(8):
        base = draw.normal(size=32)
        for _ in range(30):
            noise = draw.normal(size=32) * draw.choice([0, 0.08, 0.12, 0.16])
            rows.append((len(rows), ((base + noise) * draw.choice([1, 3])).tolist(), group % 3, "x", 1))
    got = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    want = expected(rows, 0.98)
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert len({w[1] for w in want.values()}) > 8 and sum(w[0] for w in want.values()) > 200


def test_unusable_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows = [(i, v, 1, "x", 1) for i, v in enumerate(odd + odd)]
    rows += [(100, [1.0, 2.0], None, "x", 1), (101, [1.0, 2.0], None, "x", 1), (None, [1.0, 2.0], 1, "x", 1)]
    rows += [(102, [1.0, 2.0], 1, "x", 1), (103, [1.0, 2.0], 1, "x", 1), (104, [1.0, 2.0], 2, "x", 1), (105, [1.0, 2.0, 0.0], 1, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_embeddings(table).collect()}
    assert len(got) == len(rows)
    assert got.pop(102) == (1, 102, True) and got.pop(103) == (1, 102, False)
    assert all(links == 0 and component == i and kept for i, (links, component, kept) in got.items())
    assert near_duplicate_embeddings(table.limit(0)).count() == 0


def test_lattice_points_are_the_nearest_ones():
    draw = np.random.default_rng(5)
    x = draw.uniform(-2, 2, (200, 8))
    near = lattice_points(x)
    assert (np.isclose(near % 1, 0).all(1) | np.isclose(near % 1, 0.5).all(1)).all() and np.isclose(near.sum(1) % 2, 0).all()
    steps = embedding_duplicates._shortest()
    others = ((near[:, None] + steps[None] - x[:, None]) ** 2).sum(2).min(1)
    assert len(steps) == 240 and (((near - x) ** 2).sum(1) <= others + 1e-9).all()
