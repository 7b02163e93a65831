"""Publishing the models: staging views, stored marts, the full refresh and the incremental network mart.

The models live in a catalog namespace: raw tables and marts are tables, staging
models are views whose text is the staging SQL over the raw tables. A mart is
replaced by writing a new committed version and pointing the catalog table at
it, so readers see the old mart or the new one, never a part.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import market_counts, marts, quality
from ..operators.staging import STAGING_SOURCES, staging_view_sql
from ..sinks.tables import TableStore
from ..tables import RawTables
from .refresh import LOAD_ORDER, LoadedTables, load_tables, write_concurrently

MART_NAMES = (
    "mart_network_peering_summary",
    "mart_ix_traffic_summary",
    "mart_geographic_analytics",
    "mart_facility_analytics",
)


def build_marts(t: RawTables) -> dict[str, DataFrame]:
    """The four stored marts over a set of raw tables."""
    return {
        "mart_network_peering_summary": marts.mart_network_peering_summary(
            t.networks, t.organizations, t.network_ixlan_connections
        ),
        "mart_ix_traffic_summary": marts.mart_ix_traffic_summary(t.internet_exchanges, t.network_ixlan_connections),
        "mart_geographic_analytics": marts.mart_geographic_analytics(
            t.networks, t.organizations, t.network_ixlan_connections, t.internet_exchanges, t.asset_facilities
        ),
        "mart_facility_analytics": marts.mart_facility_analytics(
            t.asset_facilities, t.facility_network_map, t.networks, t.network_ixlan_connections
        ),
    }


def _quote(path: str) -> str:
    return "'" + path.replace("'", "\\'") + "'"


def _point_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the catalog table ``name`` over ``location``, or move it there if it exists."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(location)}")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_quote(location)}")


def register_raw_tables(spark: SparkSession, namespace: str, locations: dict[str, str]) -> None:
    """Register the raw tables of ``locations`` (name to Parquet path) in the namespace."""
    for name in schemas.RAW_SCHEMAS:
        _point_table(spark, f"{namespace}.{name}", locations[name])


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote(location)}")


def rebuild_models(spark: SparkSession, namespace: str, store: TableStore) -> DataFrame:
    """Publish the five staging views and write the four marts from the raw tables of the namespace.

    Returns one row per model: model_name, kind ('view' or 'table') and row_count.
    The counts are lazy aggregates over the published objects.
    """
    for model, source in STAGING_SOURCES.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{model} AS {staging_view_sql(model, f'{namespace}.{source}')}")
    raw = RawTables(**{name: spark.table(f"{namespace}.{name}") for name in schemas.RAW_SCHEMAS})
    for name, df in build_marts(raw).items():
        store.write(name, df)
        _point_table(spark, f"{namespace}.{name}", store.location(name))
    parts = [
        spark.table(f"{namespace}.{m}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(m).alias("model_name"), F.lit("view").alias("kind"), "row_count"
        )
        for m in STAGING_SOURCES
    ] + [
        spark.table(f"{namespace}.{m}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(m).alias("model_name"), F.lit("table").alias("kind"), "row_count"
        )
        for m in MART_NAMES
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("row_count", F.col("row_count").cast("bigint"))


def publish_refresh(spark: SparkSession, namespace: str, store: TableStore) -> None:
    """Point the namespace at a refresh's tables: raw tables, staging views over them, marts."""
    register_raw_tables(spark, namespace, {name: store.location(name) for name in schemas.RAW_SCHEMAS})
    for model, source in STAGING_SOURCES.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{model} AS {staging_view_sql(model, f'{namespace}.{source}')}")
    for name in MART_NAMES:
        _point_table(spark, f"{namespace}.{name}", store.location(name))


def census_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """Every table and view of the namespace with its row count."""
    parts = []
    for tbl in spark.catalog.listTables(namespace):
        if tbl.isTemporary:
            continue
        kind = "view" if tbl.tableType == "VIEW" else "table"
        parts.append(
            spark.table(f"{namespace}.{tbl.name}")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(tbl.name).alias("table_name"), F.lit(kind).alias("table_type"), "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def refresh_all(
    store: TableStore,
    api_pages: DataFrame,
    stored: RawTables,
    load_ts: dt.datetime,
) -> tuple[LoadedTables, DataFrame]:
    """Load all seven tables, rebuild the four marts over them, run the data tests.

    Every output is published in ``store``: the new tables, rejected records (as
    ``quarantine``), the marts and the data-test report. Published steps are reused
    when the same store is refreshed again, so a stopped refresh resumes. Returns
    the loaded tables and the per-table row counts.
    """
    loaded = load_tables(store, api_pages, stored, load_ts)
    new = RawTables(**loaded.tables)
    outputs = {
        "quarantine": reduce(DataFrame.unionByName, [loaded.rejects[n] for n in LOAD_ORDER]),
        **build_marts(new),
        "data_tests": quality.run_data_tests(new.as_dict()),
    }
    write_concurrently(store, [(name, df) for name, df in outputs.items() if not store.has(name)])
    counts = [
        store.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in (*LOAD_ORDER, *MART_NAMES)
    ]
    return loaded, reduce(DataFrame.unionByName, counts)


def affected_networks(stored: RawTables, loaded: LoadedTables) -> DataFrame:
    """Network ids whose mart row may change after a load.

    Networks with an applied record; networks owned by an organization with an
    applied record; and the old and new network of every applied connection.
    Recomputing a network that did not change is harmless, so no row-by-row
    comparison with the stored tables is needed.
    """
    nets = loaded.winners["networks"].select(F.col("network_id").alias("affected_id"))
    orgs = loaded.winners["organizations"].select("org_id")
    owned = loaded.tables["networks"].join(orgs, "org_id", "left_semi").select(F.col("network_id").alias("affected_id"))
    conn_keys = loaded.winners["network_ixlan_connections"].select("netixlan_id", F.col("net_id").alias("affected_id"))
    old_conn = stored.network_ixlan_connections.join(conn_keys.select("netixlan_id"), "netixlan_id", "left_semi").select(
        F.col("net_id").alias("affected_id")
    )
    return nets.unionByName(owned).unionByName(conn_keys.select("affected_id")).unionByName(old_conn).distinct()


def incremental_network_mart(previous: DataFrame, stored: RawTables, loaded: LoadedTables) -> DataFrame:
    """The network mart after a load, recomputing only networks the load touched.

    Rows of other networks are taken from ``previous`` unchanged; the affected
    networks are recomputed from the new tables and take their place.
    """
    affected = affected_networks(stored, loaded)
    new_networks = loaded.tables["networks"].join(
        affected, F.col("network_id") == F.col("affected_id"), "left_semi"
    )
    new_connections = loaded.tables["network_ixlan_connections"].join(
        affected, F.col("net_id") == F.col("affected_id"), "left_semi"
    )
    recomputed = marts.mart_network_peering_summary(new_networks, loaded.tables["organizations"], new_connections)
    kept = previous.join(affected, F.col("network_id") == F.col("affected_id"), "left_anti")
    return kept.unionByName(recomputed.select(*marts.NETWORK_MART_COLUMNS))


def moved_networks(old: RawTables, new: RawTables, loaded: LoadedTables, closed_ports: DataFrame) -> DataFrame:
    """Networks whose part in the market mart may differ between two states of the tables.

    They have an applied record, an owner with one, a changed or closed port, a port on a
    LAN that changed or whose exchange is new, or a new link to a facility or to one that
    is new.
    """
    lans = new.ix_lans.join(loaded.winners["internet_exchanges"].select("ix_id"), "ix_id", "left_semi").select("ixlan_id")
    lans = lans.unionByName(loaded.winners["ix_lans"].select("ixlan_id"))
    on_lans = [t.network_ixlan_connections.join(lans, "ixlan_id", "left_semi").select("net_id") for t in (old, new)]
    new_facilities = loaded.winners["asset_facilities"].select("facility_id")
    parts = [
        affected_networks(old, loaded),
        closed_ports.select("net_id"),
        *on_lans,
        loaded.winners["facility_network_map"].select("network_id"),
        new.facility_network_map.join(new_facilities, "facility_id", "left_semi").select("network_id"),
    ]
    return reduce(DataFrame.union, parts).toDF("network_id").distinct()


def incremental_market_mart(store: TableStore, old: RawTables, new: RawTables, moved: DataFrame) -> DataFrame:
    """Bring the corrected market mart in ``store`` from the tables ``old`` to ``new``.

    The mart is kept with its counted keys. What the ``moved`` networks brought to their
    markets is taken back and what they bring now is added; markets without such a
    network keep their rows. Both are replaced by new versions of their tables.
    """
    keys = store.ensure("market_keys", lambda: market_counts.market_keys(old))
    previous = store.ensure("mart_geographic_linked", lambda: market_counts.market_mart(keys))
    moved = store.write("moved_networks", moved)
    lost = store.write("market_keys_lost", market_counts.market_keys(old, moved))
    gained = store.write("market_keys_gained", market_counts.market_keys(new, moved))
    keys = store.write("market_keys", market_counts.changed_keys(keys, lost, gained))
    market = ["country", "region"]
    touched = lost.select(*market).unionByName(gained.select(*market)).distinct()
    redone = market_counts.market_mart(keys.join(touched, market, "left_semi"))
    return store.write("mart_geographic_linked", previous.join(touched, market, "left_anti").unionByName(redone))
