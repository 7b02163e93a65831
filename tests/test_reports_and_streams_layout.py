"""Reports over hand-made rows, and streams over a fetch log stored as a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows
from peerlens import jobs, schemas
from peerlens.operators import reports
from peerlens.plans.load_reports import parse_iso_utc
from peerlens.tables import read_api_log, read_table


def test_operator_concentration(spark):
    facilities = spark.createDataFrame([(1, "DE"), (2, "DE"), (3, "DE"), (4, "FR")], "facility_id long, clean_country string")
    operators = spark.createDataFrame([(1, "A"), (2, "B"), (3, ""), (9, "A")], "facility_id long, operator string")
    tenants = [(1, 1), (1, 2), (1, 2), (1, 3), (2, 1), (9, 1)]
    facility_map = spark.createDataFrame(tenants, "facility_id long, network_id long")
    found = reports.facility_operator_concentration(facilities, facility_map, operators).collect()
    assert sorted(tuple(r) for r in found) == [
        ("DE", "A", 1, 3, 0.75, 0.625),
        ("DE", "B", 1, 1, 0.25, 0.625),
        ("DE", "Unknown", 1, 0, 0.0, 0.625),
        ("FR", "Unknown", 1, 0, 0.0, 0.0),
    ]


def test_market_sizes_add_up(spark, sf001):
    tiers = jobs.market_size_distribution(spark, sf001).collect()
    mart = jobs.mart_geographic_analytics(spark, sf001).collect()
    assert sum(t.market_count for t in tiers) == len(mart)
    assert abs(sum(t.share_of_networks for t in tiers) - 1) < 1e-9
    for tier in tiers:
        own = [m for m in mart if m.market_size_tier == tier.market_size_tier]
        assert tier.total_networks == sum(m.total_networks for m in own)


def test_update_times_do_not_depend_on_the_session_zone(spark):
    texts = ["2024-03-10T02:30:00Z", "2024-03-10T12:30:00+02:00", "2024-03-10T12:30:00.5-0330", "2024-03-10", "soon", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_utc(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    day = lambda *clock: dt.datetime(2024, 3, 10, *clock)
    assert [r[0] for r in rows] == [day(2, 30), day(10, 30), day(16, 0, 0, 500000), day(), None, None]


def test_stream_reads_a_log_stored_as_a_folder(spark, sf001, tmp_path):
    for name in schemas.RAW_SCHEMAS:
        read_table(spark, sf001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    read_api_log(spark, sf001).repartition(3).write.parquet(f"{tmp_path}/api_pages.parquet")
    streamed = jobs.stream_connection_load(spark, str(tmp_path))
    stored = read_table(spark, sf001, "network_ixlan_connections").count()
    expected = jobs.load_connections(spark, sf001).toPandas()
    assert len(expected) > stored
    assert_same_rows(streamed, expected)


def test_stored_links_in_the_batch_are_unchanged(spark, sf001):
    report = {r.table_name: r for r in jobs.upsert_change_report(spark, sf001).collect()}["facility_network_map"]
    pairs = {(r.facility_id, r.network_id) for r in read_table(spark, sf001, "facility_network_map").collect()}
    assert report.unchanged + report.untouched == len(pairs)
