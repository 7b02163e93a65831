"""Structured Streaming over the fetch log: connections, the exchange mart and refusal counts.

Fetch-log rows arrive in any order, repeated, and pages are fetched again later.
Each micro-batch (``foreachBatch``) keeps, per page, the latest usable fetch seen
so far; when a batch brings a newer fetch of a page, the records of the old
fetch are taken back and those of the new one applied. Only the keys those
records touch are recomputed. The streams keep their tables in key buckets
with change files on top (:mod:`peerlens.sinks.keyed_table`), so a batch writes what
it changes and no more; every ``COMPACT_AFTER`` batches the changes are folded in.

State is a set of tables versioned by batch id in a shared folder: batch ``b``
reads the last committed batch before it and publishes its own tables, then a
commit marker. A batch that is replayed after a failure finds its marker and is
skipped, or recomputes from the same earlier state, so nothing is applied twice
and the final tables do not depend on how the stream was cut into batches.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import json_fields as J
from ..operators import marts
from ..plans import loads
from ..plans.refresh import ENDPOINT_OF, LOAD_ORDER, PARENTS, ntz_literal, run_load, write_concurrently
from ..sinks.keyed_table import KeyedTable
from ..sinks.tables import TableStore, exists, read_text, write_text
from ..sources.api_pages import _parsed
from ..tables import RawTables

_COMMITTED = "_COMMITTED"
_TABLES, _OUTCOMES = "tables.json", "outcomes.json"
COMPACT_AFTER = 20


def api_page_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The fetch log of ``folder`` read as a stream of rows with the declared schema.

    Every file ``api_pages*.parquet`` that appears in the folder is a new part of
    the log, and so is every file in a folder of such a name.
    """
    reader = spark.readStream.schema(schemas.API_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/api_pages*.parquet")


def _best_in_batch(rows: DataFrame, endpoints: list[str] | None) -> DataFrame:
    usable = _parsed(rows).filter("usable")
    if endpoints:
        usable = usable.filter(F.col("endpoint").isin(*endpoints))
    best = usable.groupBy("endpoint", "skip").agg(
        F.max_by(F.struct("fetched_at", "fetch_id", "body"), F.struct("fetched_at", "fetch_id")).alias("w")
    )
    return best.select("endpoint", "skip", "w.fetched_at", "w.fetch_id", "w.body")


def _records_of(pages: DataFrame) -> DataFrame:
    """API records (with their page) of fetched pages that carry a raw JSON ``body``."""
    body = F.try_parse_json(F.col("body"))
    exploded = pages.select(
        "endpoint", "skip", "fetch_id",
        F.posexplode(F.try_variant_get(body, "$.data", "array<variant>")).alias("pos", "rec"),
    )
    return exploded.select(
        "endpoint",
        "skip",
        (F.col("skip") + F.col("pos")).cast("bigint").alias("seq"),
        "fetch_id",
        J.as_integer(F.col("rec"), "id").alias("record_id"),
        "rec",
    )


def changed_pages(batch_rows: DataFrame, pages: DataFrame, endpoints: list[str] | None) -> DataFrame:
    """Pages for which a batch of fetch-log rows has a later fetch (or an equally late one with a larger id).

    ``pages`` holds the winning fetch (endpoint, skip, fetched_at, fetch_id) of every
    page seen so far. The new winners come with their ``body``.
    """
    incoming = _best_in_batch(batch_rows, endpoints)
    current = pages.select("endpoint", "skip", F.col("fetched_at").alias("c_at"), F.col("fetch_id").alias("c_id"))
    compared = incoming.join(current, ["endpoint", "skip"], "left")
    newer = F.col("c_at").isNull() | (F.struct("fetched_at", "fetch_id") > F.struct("c_at", "c_id"))
    return compared.filter(newer).select("endpoint", "skip", "fetched_at", "fetch_id", "body")


def _empty_pages(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "endpoint string, skip bigint, fetched_at timestamp_ntz, fetch_id bigint"
    )


def _empty_rejects(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "endpoint string, skip bigint, seq bigint, record_id bigint, reason string, record string"
    )


def _connection_rejects(records: DataFrame, networks: DataFrame, lans: DataFrame) -> DataFrame:
    checked = loads.connection_checks(records, networks, lans)
    return checked.filter(F.col("reason").isNotNull()).select(
        "endpoint", "skip", "seq", "record_id", "reason", F.to_json("rec").alias("record")
    )


def _empty_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "endpoint string, skip bigint, seq bigint, fetch_id bigint, record_id bigint, rec variant"
    )


class BatchState:
    """State tables versioned by batch id under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batch_root(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self._batch_root(batch_id)}/{_COMMITTED}")

    def last_committed_before(self, batch_id: int) -> int | None:
        earlier = [b for b in self.committed_ids() if b < batch_id]
        return max(earlier) if earlier else None

    def store(self, batch_id: int) -> TableStore:
        return TableStore(self.spark, self._batch_root(batch_id))

    def commit(self, batch_id: int) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self._batch_root(batch_id)}/{_COMMITTED}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.create(path, True).close()

    def save_tables(self, batch_id: int, tables: dict[str, KeyedTable]) -> None:
        text = json.dumps({name: table.to_json() for name, table in tables.items()})
        write_text(self.spark, f"{self._batch_root(batch_id)}/{_TABLES}", text)

    def tables(self, batch_id: int) -> dict[str, KeyedTable]:
        """The keyed tables as of a committed batch."""
        text = read_text(self.spark, f"{self._batch_root(batch_id)}/{_TABLES}")
        return {name: KeyedTable.from_json(table) for name, table in json.loads(text).items()}

    def tables_before(self, batch_id: int, create: Callable[[str], dict[str, KeyedTable]]) -> dict[str, KeyedTable]:
        """The keyed tables before ``batch_id``; ``create`` makes the first ones under a folder."""
        before = self.last_committed_before(batch_id)
        if before is not None:
            return self.tables(before)
        seed = BatchState(self.spark, f"{self.root}/seed")
        if not seed.committed(0):
            seed.save_tables(0, create(f"{self.root}/tables"))
            seed.commit(0)
        return seed.tables(0)

    def committed_ids(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _COMMITTED)):
                ids.append(int(name.split("=", 1)[1]))
        return ids

    def latest(self) -> int | None:
        ids = self.committed_ids()
        return max(ids) if ids else None


# --- connections --------------------------------------------------------------------------


def _connection_winners(records: DataFrame, networks: DataFrame, lans: DataFrame) -> DataFrame:
    """The record that counts for each connection: the admitted one with the highest ``seq``."""
    checked = loads.connection_checks(records, networks, lans)
    mapped = checked.filter(F.col("reason").isNull()).select("seq", *[c.alias(n) for n, c in loads.connection_columns()])
    w = Window.partitionBy("netixlan_id").orderBy(F.col("seq").desc())
    return mapped.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def _mart_columns() -> list[Column | str]:
    """The columns of a connection that the exchange mart needs. It asks only whether a port has an address, not for its text."""
    present = [F.when(F.col(name).isNotNull(), F.lit("")).alias(name) for name in ("ipaddr4", "ipaddr6")]
    return ["netixlan_id", "net_id", "ixlan_id", "speed", "is_rs_peer", "operational", "created_at", *present]


@dataclass
class ConnectionStreamConfig:
    """Inputs of the connection stream.

    ``networks`` and ``ix_lans`` are the parent tables that admission checks
    against (the outputs of the network and LAN loads); ``internet_exchanges`` and
    ``mart_lans`` are the tables the exchange mart is built over.
    """

    stored_connections: DataFrame
    networks: DataFrame
    ix_lans: DataFrame
    load_ts: dt.datetime
    internet_exchanges: DataFrame | None = None
    mart_lans: DataFrame | None = None


def connection_batch_function(state: BatchState, cfg: ConnectionStreamConfig, with_mart: bool = False) -> Callable:
    """The ``foreachBatch`` function that keeps the connection table (and optionally the exchange mart) current.

    The stored table can be far larger than a batch, so whole rows of it are read again only
    for connections that lost their last admitted record. The first batch makes the mart, later
    ones recompute the exchanges whose connections they change.
    """
    spark = state.spark
    ts = ntz_literal(cfg.load_ts)
    page = ["endpoint", "skip"]

    def create(folder: str) -> dict[str, KeyedTable]:
        return {
            "pages": KeyedTable.create(_empty_pages(spark), f"{folder}/pages", page),
            "records": KeyedTable.create(_empty_records(spark), f"{folder}/records", page),
            "rejects": KeyedTable.create(_empty_rejects(spark), f"{folder}/rejects", page),
            "connections": KeyedTable.create(cfg.stored_connections, f"{folder}/connections", ["netixlan_id"]),
        }

    def new_mart(old: KeyedTable, connections: KeyedTable, keys: DataFrame, mart: KeyedTable | None) -> KeyedTable:
        ports = connections.read(spark, *_mart_columns())
        if mart is None:
            whole = marts.mart_ix_traffic_linked(cfg.internet_exchanges, cfg.mart_lans, ports)
            return KeyedTable.create(whole.select(*marts.IX_MART_COLUMNS), f"{state.root}/tables/mart", ["ix_id"])
        left = old.read(spark, "netixlan_id", "ixlan_id").join(keys, "netixlan_id", "left_semi")
        lans = left.select("ixlan_id").unionByName(connections.last_change(spark).select("ixlan_id")).distinct()
        moved = cfg.mart_lans.join(lans, "ixlan_id", "left_semi").select("ix_id").distinct()
        own_lans = cfg.mart_lans.join(moved, "ix_id", "left_semi")
        exchanges = cfg.internet_exchanges.join(moved, "ix_id", "left_semi")
        return mart.changed(moved, marts.mart_ix_traffic_linked(exchanges, own_lans, ports))

    def process(batch_rows: DataFrame, batch_id: int) -> None:
        if state.committed(batch_id):
            return
        tables = state.tables_before(batch_id, create)
        if len(tables["pages"].changes) >= COMPACT_AFTER:
            tables = {name: table.compacted(spark) for name, table in tables.items()}
        work = state.store(batch_id)
        seen, connections = tables["records"].read(spark), tables["connections"]

        changed = work.write("changed", changed_pages(batch_rows, tables["pages"].read(spark), ["netixlan"]))
        tables["pages"] = tables["pages"].changed(changed, changed)
        tables["records"] = tables["records"].changed(changed, _records_of(changed))
        added = tables["records"].last_change(spark)
        tables["rejects"] = tables["rejects"].changed(changed, _connection_rejects(added, cfg.networks, cfg.ix_lans))

        removed = seen.join(changed.select(page), page, "left_semi").select("record_id").where("record_id is not null")
        touched = removed.unionByName(added.select("record_id")).distinct()
        others = seen.join(changed.select(page), page, "left_anti").join(touched, "record_id", "left_semi")
        winners = work.write("winners", _connection_winners(added.unionByName(others), cfg.networks, cfg.ix_lans))
        gone = removed.select(F.col("record_id").alias("netixlan_id")).distinct()
        gone = work.write("gone", gone.join(winners, "netixlan_id", "left_anti"))
        restored = cfg.stored_connections.join(gone, "netixlan_id", "left_semi")
        fresh = loads.with_audit_times(cfg.stored_connections, winners, "netixlan_id", ts)
        keys = winners.select("netixlan_id").unionByName(gone)
        tables["connections"] = connections.changed(keys, loads.with_rows(restored, fresh, schemas.NETWORK_IXLAN_CONNECTIONS))

        if with_mart:
            tables["mart"] = new_mart(connections, tables["connections"], keys, tables.get("mart"))
        state.save_tables(batch_id, tables)
        state.commit(batch_id)

    return process


def run_stream(stream: DataFrame, process: Callable, checkpoint: str) -> None:
    """Run a stream to the end of its available input with ``process`` on each batch."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def final_table(state: BatchState, name: str, fallback: DataFrame) -> DataFrame:
    """The table ``name`` of the last committed batch (``fallback`` before any batch)."""
    last = state.latest()
    if last is None:
        return fallback
    tables = state.tables(last)
    return tables[name].read(state.spark) if name in tables else state.store(last).read(name)


# --- refusal counts --------------------------------------------------------------------------


def reject_counts_batch_function(state: BatchState, stored: RawTables, load_ts: dt.datetime) -> Callable:
    """The ``foreachBatch`` function that keeps refusal counts per endpoint and reason current.

    A refusal can depend on other records of the same refresh: parents loaded with it,
    ASNs taken by earlier winners. So the load rules decide over all current records of
    an endpoint, but only for endpoints of which the batch changes a page, and for those
    whose parents were loaded anew. The outcome of all others stays as it was.
    """
    spark = state.spark
    ts = ntz_literal(load_ts)
    page = ["endpoint", "skip"]

    def create(folder: str) -> dict[str, KeyedTable]:
        return {
            "pages": KeyedTable.create(_empty_pages(spark), f"{folder}/pages", page),
            "records": KeyedTable.create(_empty_records(spark), f"{folder}/records", page),
        }

    def process(batch_rows: DataFrame, batch_id: int) -> None:
        if state.committed(batch_id):
            return
        before = state.last_committed_before(batch_id)
        # Where the new table and the refusal counts of each load are.
        outcomes = {} if before is None else json.loads(read_text(spark, state.store(before).path(_OUTCOMES)))
        tables = state.tables_before(batch_id, create)
        if len(tables["pages"].changes) >= COMPACT_AFTER:
            tables = {name: table.compacted(spark) for name, table in tables.items()}
        work = state.store(batch_id)
        changed = work.write("changed", changed_pages(batch_rows, tables["pages"].read(spark), None))
        tables["pages"] = tables["pages"].changed(changed, changed)
        tables["records"] = tables["records"].changed(changed, _records_of(changed))

        records = tables["records"].read(spark)
        due = {r["endpoint"] for r in changed.select("endpoint").distinct().collect()}
        new: dict[str, DataFrame] = {}
        redone: set[str] = set()
        for name in LOAD_ORDER:
            if name not in outcomes or ENDPOINT_OF[name] in due or redone & set(PARENTS[name]):
                result = run_load(name, records, stored, new, ts)
                counts = result.rejects.groupBy("endpoint", "reason").agg(F.count("*").alias("records"))
                write_concurrently(work, [(f"new_{name}", result.table), (f"refused_{name}", counts)])
                outcomes[name] = [work.location(f"new_{name}"), work.location(f"refused_{name}")]
                redone.add(name)
            new[name] = spark.read.parquet(outcomes[name][0])
        work.write("reject_counts", spark.read.parquet(*[refused for _, refused in outcomes.values()]))
        write_text(spark, work.path(_OUTCOMES), json.dumps(outcomes))
        state.save_tables(batch_id, tables)
        state.commit(batch_id)

    return process
