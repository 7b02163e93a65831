"""Cleaning up versions of tables: what is needed stays as it was, the rest leaves the disk."""

from __future__ import annotations

import os
import tempfile

import pytest

from peerlens.sinks.versions import VersionedTables


def test_only_unneeded_versions_go(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    tables = VersionedTables(spark, root)
    for n in (3, 4, 5):
        tables.write("a", spark.range(n))
        tables.write("b", spark.range(n * 2))
    tables.hold("a", 1)
    tables.hold("a", 1)
    reader = tables.read("a", 1)
    assert sorted(tables.clean_up()) == [("a", 2), ("b", 1), ("b", 2)]
    assert [tuple(r) for r in tables.census().collect()] == [("a", 1, 3), ("a", 3, 5), ("b", 3, 10)]
    assert len(os.listdir(f"{root}/a")) == 2 and len(os.listdir(f"{root}/b")) == 1
    assert tables.clean_up() == [] and reader.count() == 3
    tables.release("a", 1)
    assert tables.clean_up() == []
    tables.release("a", 1)
    assert tables.clean_up() == [("a", 1)] and tables.read("a").count() == 5
    with pytest.raises(KeyError):
        tables.hold("a", 1)
