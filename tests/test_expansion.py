"""Jobs that compare every network with all others, against plain sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from peerlens.operators import expansion


def test_tenants_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr(expansion, "_WORDS", 1)
    block = expansion._Largest(1, np.array([1, 2, 2]), np.array([7, 7, 8]))
    tenants = np.arange(100, 300)
    at = np.where(tenants < 180, 7, np.where(tenants < 250, 8, 9))
    block.add(np.ones(200, int), at, np.full(200, 5), tenants)
    assert block.new[0].tolist() == [120, 50]


def test_no_links(spark):
    links = spark.createDataFrame([], "network_id long, facility_id long")
    assert expansion.facility_expansion_candidates(links).count() == 0
