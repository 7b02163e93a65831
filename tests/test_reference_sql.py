"""Every job that has reference SQL returns exactly what the SQL returns, on two table sets."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from peerlens import jobs
from peerlens.operators.reference_sql import available, models_read, reference_sql

# Reports whose row order is part of the result.
ORDERED = {
    "dashboard_networks", "dashboard_exchanges", "dashboard_geography", "dashboard_facilities",
    "brief_networks", "brief_exchanges", "brief_geography", "top_networks", "top_exchanges",
    "top_markets", "top_facilities", "kpi_peering_tiers", "kpi_exchange_sizes", "kpi_regions",
    "kpi_facility_sizes",
}
NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, table_set):
    folder = f"{data_dir()}/{table_set}"
    con = duck(folder)
    for model in models_read(name):
        con.register(model, getattr(jobs, model)(spark, folder).toArrow())
    expected = con.execute(reference_sql(name)).fetchdf()
    assert_same_rows(getattr(jobs, name)(spark, folder), expected, ordered=name in ORDERED)
