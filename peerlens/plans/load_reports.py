"""Reports about a refresh: refused records, per-table changes, stale updates, version history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import json_fields as J
from . import loads
from .refresh import ENDPOINT_OF, LOAD_ORDER


def quarantine_bad_records(rejects: dict[str, DataFrame]) -> DataFrame:
    """Every refused record of the seven endpoints with its first reason and its text."""
    parts = [rejects[name] for name in LOAD_ORDER if name in rejects]
    return reduce(DataFrame.unionByName, parts).select("endpoint", "seq", "record_id", "reason", "record")


def _null_safe_differs(columns: list[str]) -> Column:
    tests = [~F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")) for c in columns]
    return reduce(lambda a, b: a | b, tests)


def upsert_change_report(
    stored: dict[str, DataFrame],
    new: dict[str, DataFrame],
    winners: dict[str, DataFrame],
    rejects: dict[str, DataFrame],
) -> DataFrame:
    """Per raw table: keys inserted, updated, unchanged, untouched, and records refused.

    ``updated`` keys have an applied record whose columns (audit times aside) differ
    from the stored row; ``unchanged`` keys have one that changes nothing;
    ``untouched`` keys had no applied record. The facility map counts
    (facility, network) pairs.
    """
    parts = []
    for name in LOAD_ORDER:
        rejected = rejects[name].agg(F.count(F.lit(1)).alias("rejected"))
        if name == "facility_network_map":
            counts = _link_counts(stored[name], new[name], winners[name])
        else:
            counts = _key_counts(name, stored[name], new[name], winners[name])
        parts.append(_attach(counts, rejected, name))
    return reduce(DataFrame.unionByName, parts)


def _key_counts(name: str, stored: DataFrame, new: DataFrame, applied: DataFrame) -> DataFrame:
    key = schemas.PRIMARY_KEYS[name]
    payload = [c for c in schemas.RAW_SCHEMAS[name].fieldNames() if c not in (key, "created_at", "updated_at")]
    s = stored.alias("s")
    n = new.alias("n")
    w = applied.select(F.col(key).alias("w_key")).distinct()
    joined = n.join(s, F.col(f"n.{key}") == F.col(f"s.{key}"), "left").join(w, F.col(f"n.{key}") == F.col("w_key"), "left")
    in_stored = F.col(f"s.{key}").isNotNull()
    has_winner = F.col("w_key").isNotNull()
    differs = _null_safe_differs(payload)
    return joined.agg(
        F.count_if(~in_stored).alias("inserted"),
        F.count_if(in_stored & has_winner & differs).alias("updated"),
        F.count_if(in_stored & has_winner & ~differs).alias("unchanged"),
        F.count_if(in_stored & ~has_winner).alias("untouched"),
    )


def _attach(counts: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    joined = counts.withColumn("rejected", rejected.select("rejected").scalar())
    return joined.select(
        F.lit(name).alias("table_name"),
        *[F.col(c).cast("bigint").alias(c) for c in ("inserted", "updated", "unchanged", "untouched", "rejected")],
    )


def _link_counts(stored: DataFrame, new: DataFrame, applied: DataFrame) -> DataFrame:
    """Pair counts of the facility map: new pairs, batch pairs already stored, stored pairs not in the batch."""
    s_pairs = stored.select("facility_id", "network_id").distinct().withColumn("in_stored", F.lit(True))
    n_pairs = new.select("facility_id", "network_id").distinct()
    joined = n_pairs.join(s_pairs, ["facility_id", "network_id"], "left").join(
        applied.select("facility_id", "network_id", F.lit(True).alias("in_batch")), ["facility_id", "network_id"], "left"
    )
    in_stored = F.coalesce(F.col("in_stored"), F.lit(False))
    in_batch = F.coalesce(F.col("in_batch"), F.lit(False))
    return joined.agg(
        F.count_if(~in_stored).alias("inserted"),
        F.lit(0).alias("updated"),
        F.count_if(in_stored & in_batch).alias("unchanged"),
        F.count_if(in_stored & ~in_batch).alias("untouched"),
    )


def parse_iso_utc(text: Column) -> Column:
    """An ISO-8601 time as a UTC wall-clock TIMESTAMP_NTZ (``Z``, an offset, or neither for UTC).

    The clock part is read without a zone and the offset subtracted, so the
    session's time zone takes no part.
    """
    parts = r"^(.*?T?[0-9:.]+?)(?:Z|([+-])([0-9]{2}):?([0-9]{2}))?$"
    part = lambda i: F.regexp_extract(text, parts, i)
    minutes = 60 * F.coalesce(part(3).try_cast("int"), F.lit(0)) + F.coalesce(part(4).try_cast("int"), F.lit(0))
    east = F.when(part(2) == "-", -minutes).otherwise(minutes)
    return part(1).try_cast("timestamp_ntz") - F.make_dt_interval(mins=east)


def stale_update_report(
    stored: dict[str, DataFrame], winners: dict[str, DataFrame], records: DataFrame
) -> DataFrame:
    """Applied records that overwrite a stored row with data older than the stored row.

    Only keys that were stored before the refresh are considered; a record whose
    ``updated`` member is missing or unreadable is not reported.
    """
    parts = []
    for name in ("organizations", "networks", "internet_exchanges", "ix_lans", "network_ixlan_connections"):
        endpoint = ENDPOINT_OF[name]
        key = schemas.PRIMARY_KEYS[name]
        recs = records.filter(F.col("endpoint") == endpoint).select(
            "seq", parse_iso_utc(J.as_string(F.col("rec"), "updated")).alias("record_updated")
        )
        applied = winners[name].select(F.col(key).alias("record_id"), "seq")
        old = stored[name].select(F.col(key).alias("s_key"), F.col("updated_at").alias("stored_updated_at"))
        parts.append(
            applied.join(recs, "seq")
            .join(old, F.col("record_id") == F.col("s_key"))
            .filter(F.col("record_updated") < F.col("stored_updated_at"))
            .select(
                F.lit(endpoint).alias("endpoint"),
                F.col("record_id").cast("bigint").alias("record_id"),
                "seq",
                "record_updated",
                "stored_updated_at",
            )
        )
    return reduce(DataFrame.unionByName, parts)


HISTORY_COLUMNS = loads.CONNECTION_PAYLOAD


def connection_change_history(
    stored: DataFrame, records: DataFrame, networks: DataFrame, lans: DataFrame
) -> DataFrame:
    """Versions of each connection across the stored row and the admitted records, in ``seq`` order.

    A candidate state starts a new version when any payload column differs from
    the state before it (NULL equals NULL). The last version is the current one.
    """
    checked = loads.connection_checks(records, networks, lans)
    admitted = checked.filter(F.col("reason").isNull()).select(
        "seq", *[c.alias(n) for n, c in loads.connection_columns()]
    )
    stored_states = stored.select(F.lit(None).cast("bigint").alias("seq"), "netixlan_id", *HISTORY_COLUMNS)
    states = stored_states.unionByName(admitted.select("seq", "netixlan_id", *HISTORY_COLUMNS))
    w = Window.partitionBy("netixlan_id").orderBy(F.col("seq").asc_nulls_first())
    changed = reduce(
        lambda a, b: a | b,
        [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in HISTORY_COLUMNS],
    )
    first = F.row_number().over(w) == 1
    starts = states.withColumn("starts", first | changed).filter("starts")
    wv = Window.partitionBy("netixlan_id").orderBy(F.col("seq").asc_nulls_first())
    versions = starts.withColumn("version", (F.row_number().over(wv) - 1).cast("int")).withColumn(
        "last_version", F.max("version").over(Window.partitionBy("netixlan_id"))
    )
    return versions.select(
        "netixlan_id",
        "version",
        "seq",
        "net_id",
        "ixlan_id",
        "speed",
        "operational",
        (F.col("version") == F.col("last_version")).alias("is_current"),
    )


_TIERS = ["peering_tier", "bandwidth_tier", "ix_presence_tier"]


def refresh_network_changes(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Networks that entered or left the network mart, or moved to another tier, with both states."""
    shown = [*_TIERS, "total_peering_connections", "total_bandwidth_mbps"]
    old, new = [
        mart.select(F.col("network_id").alias(f"{side}_id"), *[F.col(c).alias(f"{side}_{c}") for c in shown])
        for side, mart in (("old", old_mart), ("new", new_mart))
    ]
    change = (
        F.when(F.col("old_id").isNull(), "entered")
        .when(F.col("new_id").isNull(), "left")
        .when(reduce(Column.__or__, [F.col(f"old_{t}") != F.col(f"new_{t}") for t in _TIERS]), "moved")
    )
    return (
        old.join(new, F.col("old_id") == F.col("new_id"), "full")
        .withColumn("change", change)
        .where("change is not null")
        .select(
            F.coalesce("old_id", "new_id").alias("network_id"), "change", *[f"{side}_{c}" for c in shown for side in ("old", "new")]
        )
    )


def ports_reported_down(connections: DataFrame, records: DataFrame) -> DataFrame:
    """Live ports whose newest API record says that they are down, with that record's ``seq``.

    The connection load refuses such records, which leaves the ports live. A null,
    absent or malformed state does not close a port.
    """
    down = F.coalesce(~J.as_boolean(F.col("rec"), "operational"), F.lit(False))
    newest = (
        records.where((F.col("endpoint") == "netixlan") & F.col("record_id").isNotNull())
        .groupBy(F.col("record_id").alias("netixlan_id"))
        .agg(F.max_by(down, "seq").alias("down"), F.max("seq").alias("seq"))
        .where("down")
    )
    live = connections.where("operational").select("netixlan_id", "net_id", "ixlan_id", "speed")
    return live.join(newest, "netixlan_id").select("netixlan_id", "net_id", "ixlan_id", "speed", "seq")


def with_ports_closed(connections: DataFrame, closed: DataFrame) -> DataFrame:
    """``connections`` with ``operational`` false for the ports of ``closed``."""
    ids = closed.select(F.col("netixlan_id").alias("closed_id"))
    marked = connections.join(ids, connections["netixlan_id"] == ids["closed_id"], "left")
    state = F.when(F.col("closed_id").isNotNull(), F.lit(False)).otherwise(F.col("operational"))
    return marked.withColumn("operational", state).drop("closed_id")
