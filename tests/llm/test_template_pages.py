"""Pages that share a template but are no near copies. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from peerlens.llm import near_duplicates


def test_no_text_is_sent_for_pages_that_share_a_template(spark, monkeypatch):
    draw = random.Random(12)
    template = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(140)]
    texts = []
    for i in range(1500):
        own = template + ["".join(draw.choices("abcdefgh", k=6)) for _ in range(65)]
        texts.append(own)
        if i % 50 == 0:
            texts.append([*own[:-2], "changed", "words"])
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    assert 0.45 < len(sets[5] & sets[6]) / len(sets[5] | sets[6]) < 0.55

    sent = []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda placed, t: sent.append(placed.select(F.explode("others")).count()) or links(placed, t))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()

    copies = {i for i, t in enumerate(texts) if t[-2:] == ["changed", "words"]}
    assert {r.doc_id: r.component_id for r in found} == {i: i - (i in copies) for i in range(len(texts))}
    assert sum(sent) <= 3 * len(copies)
