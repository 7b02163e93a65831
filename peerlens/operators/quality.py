"""Data-quality jobs over the raw tables: column tests, orphans, blanks and bad addresses.

Each job reads a table once: the per-column checks of one table are aggregates in a
single pass, and results of different tables are unioned into one report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.addresses import full_ipv6, is_valid_ipv4, is_valid_ipv6

# Columns tested unique and not null, and the two tested not null only.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("organizations", "org_id"),
    ("networks", "network_id"),
    ("networks", "asn"),
    ("internet_exchanges", "ix_id"),
    ("ix_lans", "ixlan_id"),
    ("network_ixlan_connections", "netixlan_id"),
    ("asset_facilities", "facility_id"),
    ("facility_network_map", "id"),
)
NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = UNIQUE_COLUMNS + (
    ("facility_network_map", "facility_id"),
    ("facility_network_map", "network_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL value of a tested key column that occurs in two or more rows."""
    parts = []
    for table, column in UNIQUE_COLUMNS:
        dup = (
            tables[table]
            .filter(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("bigint").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )
        parts.append(
            dup.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table row and tested column holding NULL, with the row's key.

    Each table is read once: rows with a NULL in any tested column are kept, and
    the names of their NULL columns are exploded into rows.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in NOT_NULL_COLUMNS:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        key = schemas.PRIMARY_KEYS[table]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
        null_names = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
        )
        parts.append(
            tables[table]
            .filter(any_null)
            .select(F.col(key).cast("bigint").alias("row_id"), F.explode(null_names).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "column_name", "row_id")
        )
    return _union(parts)


def run_data_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """The eighteen column tests, one row each, whatever fails.

    ``unique`` counts distinct non-NULL values seen twice or more; ``not_null`` counts
    NULL rows. Not-null counts of one table come from one scan.
    """
    rows = []
    by_table: dict[str, list[str]] = {}
    for table, column in NOT_NULL_COLUMNS:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
            ).alias("t")
        ).select(
            F.lit(table).alias("table_name"),
            F.col("t.column_name").alias("column_name"),
            F.lit("not_null").alias("test"),
            F.col("t.failures").cast("bigint").alias("failures"),
        )
        rows.append(stacked)
    for table, column in UNIQUE_COLUMNS:
        dup_values = (
            tables[table]
            .filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("failures"))
        )
        rows.append(
            dup_values.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit("unique").alias("test"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    return _union(rows).withColumn("passed", F.col("failures") == 0)


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows whose foreign key names a parent that does not exist, for all six links."""
    parts = []
    for child, column, parent, parent_key in schemas.LINKS:
        key = schemas.PRIMARY_KEYS[child]
        parents = tables[parent].select(F.col(parent_key).alias("__parent")).filter(F.col("__parent").isNotNull())
        orphans = (
            tables[child]
            .filter(F.col(column).isNotNull())
            .join(parents, F.col(column) == F.col("__parent"), "left_anti")
        )
        parts.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col(key).cast("bigint").alias("child_key"),
                F.col(column).cast("bigint").alias("missing_id"),
            )
        )
    return _union(parts)


# Whitespace characters of the blank profile: space, tab, carriage return, newline.
_WS = "[ \\t\\r\\n]"


def blank_value_profile(tables: dict[str, DataFrame], table_names: list[str] | None = None) -> DataFrame:
    """Per text column: NULL, empty, whitespace-only and whitespace-padded value counts."""
    names = table_names or [
        "organizations", "networks", "internet_exchanges", "ix_lans", "asset_facilities", "network_ixlan_connections",
    ]
    parts = []
    for table in names:
        df = tables[table]
        text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_columns:
            continue
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in text_columns:
            v = F.col(c)
            blank_only = v.rlike(f"\\A{_WS}+\\z")
            padded = v.rlike(f"\\A{_WS}") | v.rlike(f"{_WS}\\z")
            aggs += [
                F.count_if(v.isNull()).alias(f"{c}__null"),
                F.count_if(v == "").alias(f"{c}__empty"),
                F.count_if((v != "") & blank_only).alias(f"{c}__ws"),
                F.count_if((v != "") & ~blank_only & padded).alias(f"{c}__pad"),
            ]
        counts = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__empty").alias("empty_count"),
                F.col(f"{c}__ws").alias("whitespace_only_count"),
                F.col(f"{c}__pad").alias("padded_count"),
            )
            for c in text_columns
        ]
        parts.append(
            counts.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("e")).select(
                F.lit(table).alias("table_name"),
                F.col("e.column_name").alias("column_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("e.null_count").cast("bigint").alias("null_count"),
                F.col("e.empty_count").cast("bigint").alias("empty_count"),
                F.col("e.whitespace_only_count").cast("bigint").alias("whitespace_only_count"),
                F.col("e.padded_count").cast("bigint").alias("padded_count"),
            )
        )
    return _union(parts)


def invalid_port_addresses(connections: DataFrame) -> DataFrame:
    """Stored ports whose non-empty IPv4 or IPv6 address text is not a valid address."""
    checks = [("ipaddr4", is_valid_ipv4), ("ipaddr6", is_valid_ipv6)]
    wrong = [
        F.when((F.col(c) != "") & ~valid(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, valid in checks
    ]
    return connections.select("netixlan_id", F.inline(F.array_compact(F.array(*wrong))))


def port_address_conflicts(connections: DataFrame) -> DataFrame:
    """Addresses that two or more live ports of one LAN claim, with their ports and networks.

    Text that is no valid address is ignored. IPv6 addresses are compared and
    shown in their full form. Ports are counted per network first, so a placeholder
    address held by many ports is combined before the shuffle.
    """
    v4, v6 = F.col("ipaddr4"), F.col("ipaddr6")
    claimed = F.array_compact(F.array(F.when(is_valid_ipv4(v4), v4), F.when(is_valid_ipv6(v6), full_ipv6(v6))))
    return (
        connections.where("operational")
        .select("ixlan_id", "net_id", F.explode(claimed).alias("address"))
        .groupBy("ixlan_id", "address", "net_id")
        .agg(F.count(F.lit(1)).alias("ports"))
        .groupBy("ixlan_id", "address")
        .agg(F.sum("ports").alias("ports"), F.count(F.lit(1)).alias("networks"))
        .where(F.col("ports") > 1)
    )
