"""Results do not depend on how the input is partitioned or on the shuffle width."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from peerlens import jobs
from peerlens.tables import RawTables, read_raw_tables


def _scrambled(t: RawTables, parts: int) -> RawTables:
    return RawTables(**{name: df.repartition(parts) for name, df in t.as_dict().items()})


@pytest.mark.parametrize("mart", ["network_mart", "ix_mart_linked", "geo_mart_linked", "facility_mart"])
def test_marts_independent_of_partitioning(spark, mart):
    t = read_raw_tables(spark, f"{data_dir()}/odd")
    expected = getattr(jobs, mart)(t).toPandas()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, width in [(1, 3), (13, 29)]:
            spark.conf.set("spark.sql.shuffle.partitions", str(width))
            assert_same_rows(getattr(jobs, mart)(_scrambled(t, parts)), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
