"""Loading API records into the seven registry tables.

Every load follows the same steps on the records of one endpoint:

1. **check**: the record's id and fields are tested in a fixed order and the first
   failing rule becomes the record's reason (``no_id``, ``not_admitted``,
   ``no_parent``, ``bad_address``); refused records go to the quarantine;
2. **map**: members become typed columns; a default fills an *absent* member only,
   a JSON null stays NULL;
3. **pick**: per key the admitted record with the highest ``seq`` wins (lowest for
   facilities, which are never updated);
4. **merge**: the winners take the place of the stored rows with their keys. Updated
   keys keep their audit times, new keys get ``load_ts``; nothing is deleted.

All steps are DataFrame operations. The winners can be stored before they are merged,
so that records are checked once for both; the result is the whole new table, ready to
be written all-or-nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import json_fields as J
from ..functions.addresses import is_valid_ipv4, is_valid_ipv6

@dataclass
class LoadResult:
    """Outcome of one load.

    ``winners`` are the mapped winning records that are applied (key, columns and
    ``seq``), ``rejects`` the refused records (endpoint, seq, record_id, reason,
    record). ``merge`` makes the whole new table from the winners.
    """

    winners: DataFrame
    rejects: DataFrame
    merge: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> DataFrame:
        return self.merge(self.winners)


def _rec() -> Column:
    return F.col("rec")


def _text_longer_than(name: str, n: int) -> Column:
    return J.is_string(_rec(), name) & (F.length(J.as_string(_rec(), name)) > n)


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _has_key(parent_keys: DataFrame, key_col: str, value: Column, flag: str, records: DataFrame) -> DataFrame:
    """Add a boolean column ``flag``: whether ``value`` is a key of ``parent_keys``.

    A left join against the distinct parent keys; the parent side is one column
    of distinct keys.
    """
    keys = parent_keys.select(F.col(key_col).alias(f"__{flag}_key")).filter(F.col(f"__{flag}_key").isNotNull()).distinct()
    joined = records.withColumn(f"__{flag}_probe", value).join(
        keys, F.col(f"__{flag}_probe") == F.col(f"__{flag}_key"), "left"
    )
    return joined.withColumn(flag, F.col(f"__{flag}_key").isNotNull()).drop(f"__{flag}_probe", f"__{flag}_key")


def _rejects(checked: DataFrame, endpoint: str) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(
        F.lit(endpoint).alias("endpoint"),
        "seq",
        "record_id",
        "reason",
        F.to_json(_rec()).alias("record"),
    )


def _pick(mapped: DataFrame, key: str, highest: bool = True) -> DataFrame:
    """One record per key: the highest ``seq`` (or the lowest)."""
    order = F.col("seq").desc() if highest else F.col("seq").asc()
    w = Window.partitionBy(key).orderBy(order)
    return mapped.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def with_rows(stored: DataFrame, new: DataFrame, schema) -> DataFrame:
    """``stored`` and the ``new`` rows, with the columns of ``schema``."""
    typed = new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return stored.select(*schema.fieldNames()).unionByName(typed)


def with_audit_times(stored: DataFrame, winners: DataFrame, key: str, load_ts: Column) -> DataFrame:
    """The winners with the audit times of the stored rows with their keys; new keys get ``load_ts`` for both."""
    keys = winners.select(key)
    times = stored.join(keys, key, "left_semi").select(key, "created_at", "updated_at", F.lit(True).alias("was_stored"))
    changed = winners.drop("created_at", "updated_at").join(times, key, "left")
    for name in ("created_at", "updated_at"):
        changed = changed.withColumn(name, F.when(F.col("was_stored"), F.col(name)).otherwise(load_ts))
    return changed


def merge_upsert(stored: DataFrame, winners: DataFrame, schema, load_ts: Column) -> DataFrame:
    """Stored rows with the winners applied: insert new keys, overwrite every payload column of old ones.

    A winner takes the place of the whole stored row, so an update to NULL sticks.
    Audit times of updated keys stay; new keys get ``load_ts`` for both. The stored
    table only meets the winners' keys: while these are few, Spark sends them to its
    files and moves none of its rows.
    """
    key = schema.fieldNames()[0]
    changed = with_audit_times(stored, winners, key, load_ts)
    return with_rows(stored.join(winners.select(key), key, "left_anti"), changed, schema)


def _mapped(checked: DataFrame, columns: list[tuple[str, Column]]) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select("seq", "record_id", *[c.alias(n) for n, c in columns])


def _endpoint(records: DataFrame, endpoint: str) -> DataFrame:
    return records.filter(F.col("endpoint") == endpoint)


def _value(name: str, kind: str, default=None) -> Column:
    return J.with_default(_rec(), name, kind, default)


def _countries_ok(name: str = "country") -> Column:
    return J.is_string(_rec(), name) & J.as_string(_rec(), name).isin(*schemas.TARGET_COUNTRIES)


def _no_id_check() -> tuple[str, Column]:
    return ("no_id", J.is_integer(_rec(), "id"))


# --- organizations ------------------------------------------------------------------

ORG_TEXT = ["website", "city", "country", "region_continent", "address1", "address2", "zipcode", "state", "phone", "email"]


def load_organizations(records: DataFrame, stored: DataFrame, load_ts: Column) -> LoadResult:
    """Upsert ``org`` records: names longer than 2 characters, optional text '' when absent."""
    recs = _endpoint(records, "org")
    checked = recs.withColumn(
        "reason", _first_reason([_no_id_check(), ("not_admitted", _text_longer_than("name", 2))])
    )
    mapped = _mapped(
        checked,
        [("org_id", F.col("record_id")), ("name", J.as_string(_rec(), "name"))]
        + [(c, _value(c, "string", "")) for c in ORG_TEXT],
    )
    winners = _pick(mapped, "org_id")
    return LoadResult(winners, _rejects(checked, "org"), lambda w: merge_upsert(stored, w, schemas.ORGANIZATIONS, load_ts))


# --- exchanges ---------------------------------------------------------------------


def load_exchanges(records: DataFrame, stored: DataFrame, load_ts: Column) -> LoadResult:
    """Upsert ``ix`` records in the target countries with a website and a name longer than 3."""
    recs = _endpoint(records, "ix")
    admitted = (
        J.is_string(_rec(), "website")
        & (J.as_string(_rec(), "website") != "")
        & _countries_ok()
        & _text_longer_than("name", 3)
    )
    checked = recs.withColumn("reason", _first_reason([_no_id_check(), ("not_admitted", admitted)]))
    mapped = _mapped(
        checked,
        [
            ("ix_id", F.col("record_id")),
            ("name", J.as_string(_rec(), "name")),
            ("city", _value("city", "string", "")),
            ("country", J.as_string(_rec(), "country")),
            ("region_continent", _value("region_continent", "string", "")),
            ("website", J.as_string(_rec(), "website")),
            ("tech_email", _value("tech_email", "string", "")),
            ("policy_email", _value("policy_email", "string", "")),
        ],
    )
    winners = _pick(mapped, "ix_id")
    return LoadResult(winners, _rejects(checked, "ix"), lambda w: merge_upsert(stored, w, schemas.INTERNET_EXCHANGES, load_ts))


# --- facilities ----------------------------------------------------------------------


def load_facilities(records: DataFrame, stored: DataFrame, load_ts: Column) -> LoadResult:
    """Insert ``fac`` records not yet stored; stored facilities are never updated.

    Admission needs a target country, a name longer than 3 and a ``city`` member
    (JSON null allowed). Among new ids the lowest ``seq`` wins.
    """
    recs = _endpoint(records, "fac")
    admitted = _countries_ok() & _text_longer_than("name", 3) & ~J.is_absent(_rec(), "city")
    checked = recs.withColumn("reason", _first_reason([_no_id_check(), ("not_admitted", admitted)]))
    mapped = _mapped(
        checked,
        [
            ("facility_id", F.col("record_id")),
            ("name", J.as_string(_rec(), "name")),
            ("city", J.typed_value(_rec(), "city", "string")),
            ("country", J.as_string(_rec(), "country")),
            ("website", _value("website", "string", "")),
        ],
    )
    stored_ids = stored.select(F.col("facility_id").alias("__sid"))
    fresh = mapped.join(stored_ids, mapped.facility_id == stored_ids.__sid, "left_anti")
    winners = _pick(fresh, "facility_id", highest=False)

    def merge(new: DataFrame) -> DataFrame:
        new = new.withColumns({"created_at": load_ts, "updated_at": load_ts})
        return with_rows(stored, new, schemas.ASSET_FACILITIES)

    return LoadResult(winners, _rejects(checked, "fac"), merge)


# --- networks --------------------------------------------------------------------------


def load_networks(
    records: DataFrame, stored: DataFrame, organizations: DataFrame, load_ts: Column
) -> LoadResult:
    """Upsert ``net`` records; unknown owners become NULL; an ASN held by another network is refused.

    A winner is refused (``asn_taken``) when its ASN is held in the stored table by
    other networks but not by itself, or by the winner of another new network with
    a lower ``seq``.
    """
    recs = _endpoint(records, "net")
    admitted = (
        J.is_integer(_rec(), "asn")
        & (J.as_integer(_rec(), "asn") != 0)
        & J.is_string(_rec(), "name")
        & (J.as_string(_rec(), "name") != "")
    )
    checked = recs.withColumn("reason", _first_reason([_no_id_check(), ("not_admitted", admitted)]))
    checked = _has_key(organizations, "org_id", J.as_integer(_rec(), "org_id"), "owner_known", checked)
    mapped = _mapped(
        checked,
        [
            ("network_id", F.col("record_id")),
            ("name", J.as_string(_rec(), "name")),
            ("asn", J.as_integer(_rec(), "asn")),
            ("country", _value("country", "string", "")),
            ("website", _value("website", "string", "")),
            ("org_id", F.when(F.col("owner_known"), J.as_integer(_rec(), "org_id"))),
        ],
    )
    winners = _pick(mapped, "network_id")

    stored_ids = stored.select(F.col("network_id").alias("__sid")).distinct()
    tagged = winners.join(stored_ids, winners.network_id == stored_ids.__sid, "left").withColumn(
        "is_new", F.col("__sid").isNull()
    ).drop("__sid")
    holders = (
        stored.filter(F.col("asn").isNotNull())
        .groupBy(F.col("asn").alias("h_asn"))
        .agg(F.count(F.lit(1)).alias("holders"))
    )
    # Whether the winner itself is one of the stored holders of its ASN.
    self_holds = stored.select(F.col("network_id").alias("s_id"), F.col("asn").alias("s_asn"))
    first_new = (
        tagged.filter("is_new")
        .groupBy(F.col("asn").alias("n_asn"))
        .agg(F.min("seq").alias("first_new_seq"))
    )
    judged = (
        tagged.join(holders.select("h_asn", "holders"), tagged.asn == F.col("h_asn"), "left")
        .join(
            self_holds,
            (tagged.network_id == self_holds.s_id) & (tagged.asn == self_holds.s_asn),
            "left",
        )
        .join(first_new, tagged.asn == first_new.n_asn, "left")
    )
    held_by_other_stored = (F.coalesce(F.col("holders"), F.lit(0)) > 0) & F.col("s_id").isNull()
    held_by_earlier_new = F.col("first_new_seq").isNotNull() & (F.col("first_new_seq") < F.col("seq"))
    judged = judged.withColumn("asn_taken", held_by_other_stored | held_by_earlier_new)
    accepted = judged.filter(~F.col("asn_taken")).select(winners.columns)
    refused = judged.filter("asn_taken").select("seq", "record_id")

    asn_rejects = refused.join(
        checked.select("seq", "rec"), "seq"
    ).select(F.lit("net").alias("endpoint"), "seq", "record_id", F.lit("asn_taken").alias("reason"), F.to_json("rec").alias("record"))
    rejects = _rejects(checked, "net").unionByName(asn_rejects)
    return LoadResult(accepted, rejects, lambda w: merge_upsert(stored, w, schemas.NETWORKS, load_ts))


# --- LANs ------------------------------------------------------------------------------


def load_lans(
    records: DataFrame, stored: DataFrame, exchanges: DataFrame, load_ts: Column
) -> LoadResult:
    """Upsert ``ixlan`` records whose exchange exists; absent fields take their defaults."""
    recs = _endpoint(records, "ixlan")
    admitted = J.is_integer(_rec(), "ix_id") & (J.as_integer(_rec(), "ix_id") != 0) & _text_longer_than("name", 2)
    recs = _has_key(exchanges, "ix_id", J.as_integer(_rec(), "ix_id"), "parent_ok", recs)
    checked = recs.withColumn(
        "reason", _first_reason([_no_id_check(), ("not_admitted", admitted), ("no_parent", F.col("parent_ok"))])
    )
    mapped = _mapped(
        checked,
        [
            ("ixlan_id", F.col("record_id")),
            ("ix_id", J.as_integer(_rec(), "ix_id")),
            ("name", J.as_string(_rec(), "name")),
            ("descr", _value("descr", "string", "")),
            ("mtu", _value("mtu", "int32", 0)),
            ("vlan", _value("vlan", "int32", 0)),
            ("dot1q_support", _value("dot1q_support", "boolean", False)),
            ("rs_asn", _value("rs_asn", "integer", 0)),
            ("arp_sponge", _value("arp_sponge", "boolean", False)),
        ],
    )
    winners = _pick(mapped, "ixlan_id")
    return LoadResult(winners, _rejects(checked, "ixlan"), lambda w: merge_upsert(stored, w, schemas.IX_LANS, load_ts))


# --- facility links ---------------------------------------------------------------------


def with_link_ids(pairs: DataFrame, stored: DataFrame, groups: int = 1024) -> DataFrame:
    """New facility-map rows with an ``id`` each, above all ids of the ``stored`` rows.

    ``pairs`` holds each (facility, network) once. Pairs are numbered within groups by
    hash and the groups take turns, so ids are unique and the same in every run, however
    large the ids of facilities and networks are, and no task numbers all pairs.
    """
    last = stored.agg(F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(0)).alias("last")).scalar()
    numbered = pairs.withColumn("__group", F.pmod(F.xxhash64("facility_id", "network_id"), F.lit(groups)))
    order = Window.partitionBy("__group").orderBy("facility_id", "network_id")
    turn = (F.row_number().over(order) - 1).cast("bigint")
    return numbered.withColumn("id", last + turn * groups + F.col("__group") + 1).drop("__group")


def load_facility_links(
    records: DataFrame,
    stored: DataFrame,
    facilities: DataFrame,
    networks: DataFrame,
    load_ts: Column,
) -> LoadResult:
    """Add new (facility, network) pairs whose facility and network both exist.

    Stored rows, repeated pairs included, are kept; each new pair adds exactly one
    row however often it repeats in the batch. The record's own id is ignored.
    The winners are all admitted pairs, stored ones included.
    """
    recs = _endpoint(records, "netfac")
    admitted = (
        J.is_integer(_rec(), "fac_id")
        & (J.as_integer(_rec(), "fac_id") > 0)
        & J.is_integer(_rec(), "net_id")
        & (J.as_integer(_rec(), "net_id") > 0)
    )
    recs = _has_key(facilities, "facility_id", J.as_integer(_rec(), "fac_id"), "fac_ok", recs)
    recs = _has_key(networks, "network_id", J.as_integer(_rec(), "net_id"), "net_ok", recs)
    checked = recs.withColumn(
        "reason",
        _first_reason([("not_admitted", admitted), ("no_parent", F.col("fac_ok") & F.col("net_ok"))]),
    )
    pairs = _mapped(
        checked,
        [("facility_id", J.as_integer(_rec(), "fac_id")), ("network_id", J.as_integer(_rec(), "net_id"))],
    )
    first = pairs.groupBy("facility_id", "network_id").agg(F.min("seq").alias("seq"))

    def merge(pairs: DataFrame) -> DataFrame:
        known = stored.join(pairs.select("facility_id", "network_id"), ["facility_id", "network_id"], "left_semi")
        fresh = pairs.join(known.select("facility_id", "network_id"), ["facility_id", "network_id"], "left_anti")
        fresh = with_link_ids(fresh, stored).withColumn("created_at", load_ts)
        return with_rows(stored, fresh, schemas.FACILITY_NETWORK_MAP)

    return LoadResult(first.select("facility_id", "network_id", "seq"), _rejects(checked, "netfac"), merge)


# --- connections --------------------------------------------------------------------------

CONNECTION_PAYLOAD = ["net_id", "ixlan_id", "ipaddr4", "ipaddr6", "speed", "asn", "is_rs_peer", "notes", "operational"]


def _address(name: str) -> Column:
    """Address text: absent, JSON null and '' all give NULL."""
    return F.nullif(J.as_string(_rec(), name), F.lit(""))


def _address_ok(name: str, valid) -> Column:
    text = _address(name)
    return text.isNull() | valid(text)


def connection_checks(records: DataFrame, networks: DataFrame, lans: DataFrame) -> DataFrame:
    """``netixlan`` records with their first failing rule in ``reason`` (NULL when admitted)."""
    rec = _rec()
    operational_ok = J.is_absent(rec, "operational") | (
        J.is_boolean(rec, "operational") & (J.as_boolean(rec, "operational") == F.lit(True))
    )
    speed_ok = J.is_integer(rec, "speed") & J.as_integer(rec, "speed").between(1000, 2147483647)
    types_ok = (
        J.is_integer(rec, "net_id")
        & J.is_integer(rec, "ixlan_id")
        & J.type_ok(rec, "asn", "integer")
        & J.type_ok(rec, "is_rs_peer", "boolean")
        & J.type_ok(rec, "notes", "string")
        & J.type_ok(rec, "ipaddr4", "string")
        & J.type_ok(rec, "ipaddr6", "string")
    )
    recs = _endpoint(records, "netixlan")
    recs = _has_key(networks, "network_id", J.as_integer(rec, "net_id"), "net_ok", recs)
    recs = _has_key(lans, "ixlan_id", J.as_integer(rec, "ixlan_id"), "lan_ok", recs)
    return recs.withColumn(
        "reason",
        _first_reason(
            [
                _no_id_check(),
                ("not_admitted", types_ok & operational_ok & speed_ok),
                ("no_parent", F.col("net_ok") & F.col("lan_ok")),
                ("bad_address", _address_ok("ipaddr4", is_valid_ipv4) & _address_ok("ipaddr6", is_valid_ipv6)),
            ]
        ),
    )


def connection_columns() -> list[tuple[str, Column]]:
    return [
        ("netixlan_id", F.col("record_id")),
        ("net_id", J.as_integer(_rec(), "net_id")),
        ("ixlan_id", J.as_integer(_rec(), "ixlan_id")),
        ("ipaddr4", _address("ipaddr4")),
        ("ipaddr6", _address("ipaddr6")),
        ("speed", J.as_int32(_rec(), "speed")),
        ("asn", _value("asn", "integer", 0)),
        ("is_rs_peer", _value("is_rs_peer", "boolean", False)),
        ("notes", _value("notes", "string", "")),
        ("operational", _value("operational", "boolean", True)),
    ]


def load_connections(
    records: DataFrame,
    stored: DataFrame,
    networks: DataFrame,
    lans: DataFrame,
    load_ts: Column,
) -> LoadResult:
    """Upsert live ports of at least 1 Gbps whose network and LAN exist, with valid addresses."""
    checked = connection_checks(records, networks, lans)
    mapped = _mapped(checked, connection_columns())
    winners = _pick(mapped, "netixlan_id")
    return LoadResult(winners, _rejects(checked, "netixlan"), lambda w: merge_upsert(stored, w, schemas.NETWORK_IXLAN_CONNECTIONS, load_ts))
