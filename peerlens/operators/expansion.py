"""Where networks should go next: facilities with many networks that they do not meet yet."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import work_root
from .blocks import Places, compare_with_all, count_members, network_starts

# Facilities that are tried for every network before any others.
LARGEST = 64
_BLOCK_NETWORKS = 65_536
# Words of 64 members that a task holds at once for the facilities of its networks.
_WORDS = 4_000_000
_SCHEMA = "network_id long, rank int, facility_id long, new_networks long"


def _best(k: int, networks: np.ndarray, facilities: np.ndarray, new: np.ndarray) -> pa.RecordBatch:
    """The ``k`` best facilities of each network; ``new`` has a row per network and a column per facility."""
    order = np.argsort(facilities)
    new, facilities = new[:, order], facilities[order]
    ranked = np.argsort(-new, axis=1, kind="stable")[:, :k]
    new = np.take_along_axis(new, ranked, 1)
    network, rank = np.nonzero(new > 0)
    columns = [networks[network], rank.astype(np.int32) + 1, facilities[ranked[network, rank]], new[network, rank]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["network_id", "rank", "facility_id", "new_networks"])


class _Largest:
    """For a block of networks, whom they would newly meet at the largest facilities.

    Facilities come by size, then id. None brings more new networks than it has tenants,
    so a network is settled once ``k`` facilities rank before all that could still come.
    """

    def __init__(self, k: int, networks: np.ndarray, facilities: np.ndarray, *_: np.ndarray):
        self.k = k
        order = np.argsort(networks, kind="stable")
        self.networks, self.own = np.unique(networks[order], return_inverse=True)
        self.facilities, self.at = np.unique(facilities[order], return_inverse=True)
        self.open = np.ones(len(self.networks), bool)
        self.tried: list[int] = []
        self.new: list[np.ndarray] = []

    def add(self, turns: np.ndarray, facilities: np.ndarray, candidates: np.ndarray, tenants: np.ndarray) -> None:
        """Take in rows of each candidate in turn: its tenants with every facility where they are."""
        for a, b in pairwise([*network_starts(turns), len(turns)]):
            if self.open.any():
                self._try(candidates[a], facilities[a:b], tenants[a:b])

    def _try(self, candidate: int, facilities: np.ndarray, tenants: np.ndarray) -> None:
        ids, tenant = np.unique(tenants, return_inverse=True)
        new = np.where(self.open, len(ids) - self._met(facilities, tenant, len(ids)), 0)
        new[self.own[self.facilities[self.at] == candidate]] = 0
        self.tried.append(candidate)
        self.new.append(new)
        before = sum((n > len(ids)) | ((n == len(ids)) & (f <= candidate)) for f, n in zip(self.tried, self.new))
        self.open &= before < self.k

    def _met(self, facilities: np.ndarray, tenant: np.ndarray, tenants: int) -> np.ndarray:
        """How many of the numbered tenants each open network meets already."""
        met = np.zeros(len(self.networks), np.int64)
        links = self.open[self.own] & np.isin(self.facilities, facilities)[self.at]
        own, (places, at) = self.own[links], np.unique(self.at[links], return_inverse=True)
        shared = np.isin(facilities, self.facilities[places])
        place, tenant = np.searchsorted(self.facilities[places], facilities[shared]), tenant[shared]
        width = 64 * max(_WORDS // max(len(places), 1), 1)
        for begin in range(0, tenants if len(own) else 0, width):
            here = (tenant >= begin) & (tenant < begin + width)
            row, column = place[here], tenant[here] - begin
            bits = np.zeros((len(places), -(-min(width, tenants - begin) // 64) * 8), np.uint8)
            np.bitwise_or.at(bits, (row, column // 8), (1 << (column % 8)).astype(np.uint8))
            met[own[network_starts(own)]] += count_members(bits.view(np.uint64), at, own)
        return met

    def result(self) -> pa.RecordBatch:
        settled = ~self.open
        return _best(self.k, self.networks[settled], np.array(self.tried), np.stack(self.new, 1)[settled])


class _Newcomers:
    """For a block of networks, how many tenants of each facility they already meet."""

    def __init__(self, k: int, networks: np.ndarray, facilities: np.ndarray):
        self.k = k
        self.networks, own = np.unique(networks, return_inverse=True)
        empty = (0, len(self.networks))
        self.places = Places(present=np.zeros(empty, bool), met=np.zeros(empty, np.int32), tenants=np.zeros(0, np.int64))
        at = self.places.rows(facilities)
        self.places.tables["present"][at, own] = True

    def add(self, networks: np.ndarray, facilities: np.ndarray) -> None:
        at = self.places.rows(facilities)
        tables, firsts = self.places.tables, network_starts(networks)
        meets = np.logical_or.reduceat(tables["present"][at], firsts)
        meets = np.repeat(meets, np.diff(np.r_[firsts, len(networks)]), axis=0)
        order = np.argsort(at, kind="stable")
        places, starts, counts = np.unique(at[order], return_index=True, return_counts=True)
        tables["met"][places] += np.add.reduceat(meets[order], starts, dtype=np.int32)
        tables["tenants"][places] += counts

    def result(self) -> pa.RecordBatch:
        tables = self.places.tables
        new = np.where(tables["present"], 0, tables["tenants"][:, None] - tables["met"]).T
        return _best(self.k, self.networks, self.places.ids, new)


def facility_expansion_candidates(links: DataFrame, k: int = 5) -> DataFrame:
    """For each network, the ``k`` facilities where it would meet the most networks it meets nowhere yet.

    ``links`` has distinct pairs of ``network_id`` and ``facility_id``. Ranked by new
    networks descending, then facility id ascending; facilities without any are left
    out. The largest facilities settle most networks; only networks that already meet
    most tenants there are compared with all others.
    """
    pairs = links.select("network_id", "facility_id")
    by_size = [F.desc("count"), F.col("candidate")]
    largest = pairs.groupBy(F.col("facility_id").alias("candidate")).count().orderBy(*by_size).limit(LARGEST)
    turns = largest.select("candidate", F.row_number().over(Window.orderBy(*by_size)).cast("long").alias("turn"))
    tenants = pairs.join(F.broadcast(turns), F.col("facility_id") == F.col("candidate")).drop("facility_id")
    seen = tenants.join(pairs, "network_id").select(F.col("turn").alias("network_id"), "facility_id", "candidate", F.col("network_id").alias("tenant"))
    own = pairs.select("*", F.lit(0).cast("long").alias("candidate"), F.lit(0).cast("long").alias("tenant"))
    work_root(links.sparkSession)  # names the checkpoint folder if need be
    settled = compare_with_all(own, partial(_Largest, k), _SCHEMA, others=seen, block_networks=_BLOCK_NETWORKS).checkpoint()
    rest = pairs.join(settled, "network_id", "left_anti")
    return settled.unionByName(compare_with_all(rest, partial(_Newcomers, k), _SCHEMA, others=pairs))
