"""Bucketed tables with change files: what a change writes, what it leaves alone, and what is read back."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from peerlens.sinks.keyed_table import KeyedTable

SCHEMA = "id long, part int, name string"


def files(folder: str) -> set[tuple]:
    return {(f"{d}/{n}", os.stat(f"{d}/{n}").st_mtime_ns, os.stat(f"{d}/{n}").st_size) for d, _, names in os.walk(folder) for n in names}


def rows(spark, table: KeyedTable) -> list[tuple]:
    return sorted((tuple(r) for r in table.read(spark).collect()), key=str)


def test_changes_replace_all_rows_of_their_keys(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    first = [(i, k, f"row {i}") for i in range(200) for k in range(i % 3)]
    table = KeyedTable.create(spark.createDataFrame(first, SCHEMA), root, ["id"], buckets=8)
    assert rows(spark, table) == sorted(first, key=str)

    before = files(root)
    new = [(5, 9, None), (1000, 1, "new")]
    changed = table.changed(spark.createDataFrame([(5,), (8,), (1000,)], "id long"), spark.createDataFrame(new, SCHEMA))
    again = changed.changed(spark.createDataFrame([(1000,), (7,)], "id long"), spark.createDataFrame([(1000, 2, "newer")], SCHEMA))
    assert before <= files(root)
    expected = sorted([r for r in first if r[0] not in (5, 7, 8)] + [(5, 9, None), (1000, 2, "newer")], key=str)
    assert rows(spark, again) == expected
    assert rows(spark, table) == sorted(first, key=str)  # earlier versions stay readable

    small = sum(size for path, _, size in files(root) - before)
    assert small < sum(size for _, _, size in before)
    folded = KeyedTable.from_json(again.compacted(spark).to_json())
    assert not folded.changes and rows(spark, folded) == expected


def test_folding_changes_in_writes_touched_buckets_only(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable.create(spark.range(1000).selectExpr("id", "1 AS part", "'x' AS name"), root, ["id"], buckets=16)
    (first,) = table.base
    changed = table.changed(spark.createDataFrame([(3,)], "id long"), spark.createDataFrame([(3, 2, "y")], SCHEMA))
    folded = changed.compacted(spark)
    (written,) = set(folded.base) - {first}
    assert len(folded.base[written]) == 1 and len(folded.base[first]) == 15
    assert len([d for d in os.listdir(written) if d.startswith("key_bucket=")]) == 1
    assert folded.read(spark).count() == 1000 and folded.read(spark).where("part = 2").count() == 1


def test_a_table_may_be_empty(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable.create(spark.createDataFrame([], SCHEMA), root, ["id", "part"])
    assert table.read(spark).count() == 0
    one = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    assert table.changed(one, one).compacted(spark).read(spark).count() == 1


def test_new_tables_are_written_without_moving_rows(spark, tmp_path):
    rows = spark.range(1000).repartition(2)
    table = KeyedTable.create(rows, str(tmp_path / "table"), ["id"], buckets=4)
    assert len(list(tmp_path.rglob("*.parquet"))) == 2 * 4
    assert sorted(r.id for r in table.read(spark).collect()) == list(range(1000))


def test_chosen_columns_are_read_with_changes_merged_in(spark, tmp_path):
    table = KeyedTable.create(spark.createDataFrame([(1, 1, "one"), (2, 1, "two")], SCHEMA), str(tmp_path), ["id"], buckets=4)
    changed = table.changed(spark.createDataFrame([(2,), (3,)], "id long"), spark.createDataFrame([(3, 1, "three")], SCHEMA))
    found = changed.read(spark, "id", F.length("name").alias("size"))
    assert found.columns == ["id", "size"] and sorted(tuple(r) for r in found.collect()) == [(1, 3), (3, 5)]
    assert [tuple(r) for r in changed.last_change(spark).collect()] == [(3, 1, "three")]
