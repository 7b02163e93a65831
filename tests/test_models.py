"""What the model rebuild publishes, and the previews of the marts."""

from __future__ import annotations

import json

from conftest import data_dir
from peerlens import jobs, schemas
from peerlens.operators.staging import STAGING_SOURCES
from peerlens.plans.models import MART_NAMES
from peerlens.tables import read_table


def test_rebuilt_models_and_catalog_hold_the_right_rows(spark):
    folder = f"{data_dir()}/sf0.001"
    raw = {name: read_table(spark, folder, name).count() for name in schemas.RAW_SCHEMAS}
    marts = {name: getattr(jobs, name)(spark, folder) for name in MART_NAMES}
    views = {name: raw[source] for name, source in STAGING_SOURCES.items()}
    tables = {name: mart.count() for name, mart in marts.items()}

    rebuilt = {(r.model_name, r.kind, r.row_count) for r in jobs.rebuild_models(spark, folder, "rebuilt").collect()}
    assert rebuilt == {(n, "view", c) for n, c in views.items()} | {(n, "table", c) for n, c in tables.items()}
    for name, mart in marts.items():
        stored = spark.table(f"rebuilt.{name}")
        assert stored.exceptAll(mart).isEmpty() and mart.exceptAll(stored).isEmpty()

    census = {(r.table_name, r.table_type, r.row_count) for r in jobs.census_catalog(spark, folder, "census").collect()}
    assert census == {(n, "view", c) for n, c in views.items()} | {(n, "table", c) for n, c in (tables | raw).items()}


def test_previews_show_the_first_rows_of_the_marts(spark):
    folder = f"{data_dir()}/sf0.001"
    shown: dict[str, list] = {}
    for r in jobs.preview_marts(spark, folder).collect():
        shown.setdefault(r.table_name, []).append(json.loads(r.sample_row))
    networks = jobs.mart_network_peering_summary(spark, folder).orderBy("network_id").limit(5).collect()
    columns = ("network_name", "total_peering_connections", "peering_tier")
    assert [tuple(row.get(c) for c in columns) for row in shown.pop("network_columns")] == [tuple(r[c] for c in columns) for r in networks]
    assert {name: len(rows) for name, rows in shown.items()} == {name: min(3, getattr(jobs, name)(spark, folder).count()) for name in MART_NAMES}
    facilities = jobs.mart_facility_analytics(spark, folder).orderBy("facility_id").limit(3).collect()
    assert [row["facility_name"] for row in shown["mart_facility_analytics"]] == [r.facility_name for r in facilities]
