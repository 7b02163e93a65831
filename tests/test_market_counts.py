"""The incremental market mart equals a full rebuild, also after ports close and networks move or leave."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from peerlens import jobs
from peerlens.plans import load_reports, models
from peerlens.sinks.tables import TableStore
from peerlens.tables import RawTables, read_raw_tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_after_a_refresh(spark, name):
    folder = f"{data_dir()}/{name}"
    loaded, _, _ = jobs._refresh_run(spark, folder)
    connections = loaded.tables["network_ixlan_connections"]
    closed = load_reports.ports_reported_down(connections, loaded.records)
    new = RawTables(**loaded.tables).with_tables(network_ixlan_connections=load_reports.with_ports_closed(connections, closed))
    assert_same_rows(jobs.incremental_market_mart(spark, folder), jobs.geo_mart_linked(new).toPandas())


def test_what_networks_take_away_is_gone(spark):
    old = read_raw_tables(spark, f"{data_dir()}/sf0.001")
    leaving, moving = F.col("network_id") % 5 == 0, F.col("network_id") % 7 == 0
    new = old.with_tables(
        networks=old.networks.where(~leaving).withColumn("country", F.when(moving, "ZZ").otherwise(F.col("country"))),
        network_ixlan_connections=old.network_ixlan_connections.withColumn("operational", F.expr("operational and net_id % 3 > 0")),
        facility_network_map=old.facility_network_map.where("network_id % 2 = 0"),
    )
    store = TableStore(spark, tempfile.mkdtemp(prefix="market-"))
    updated = models.incremental_market_mart(store, old, new, old.networks.select("network_id"))
    assert_same_rows(updated, jobs.geo_mart_linked(new).toPandas())
    back = models.incremental_market_mart(store, new, old, old.networks.select("network_id"))
    assert_same_rows(back, jobs.geo_mart_linked(old).toPandas())
