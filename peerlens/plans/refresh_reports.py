"""What a refresh did, for copies elsewhere and for monitoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..sources.api_pages import api_records, with_records
from .refresh import LOAD_ORDER

_TIMES = ("created_at", "updated_at")


def _changes(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    first = schemas.PRIMARY_KEYS[name]
    key = ["facility_id", "network_id"] if name == "facility_network_map" else [first]
    fields = [c for c in schemas.RAW_SCHEMAS[name].fieldNames() if c != first and c not in _TIMES]
    if len(key) > 1:  # a pair may be stored more than once
        old, new = old.dropDuplicates(key), new.dropDuplicates(key)
    record_key = F.concat_ws(":", *[F.col(c).cast("string") for c in key])
    sides = [side.select(record_key.alias("record_key"), F.struct(*fields).alias(which)) for side, which in ((old, "old"), (new, "new"))]

    def value(field: str) -> Column:
        before, after = [F.col(f"{which}.{field}").cast("string") for which in ("old", "new")]
        return F.struct(F.lit(field).alias("column_name"), before.alias("old_value"), after.alias("new_value"))

    differs = F.filter(F.array(*map(value, fields)), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return (
        sides[1]
        .join(sides[0], "record_key", "left")
        .select(
            F.lit(name).alias("table_name"),
            "record_key",
            F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change"),
            F.inline(differs),
        )
        .select("table_name", "record_key", "column_name", "change", "old_value", "new_value")
    )


def change_feed(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every value that differs between two states of the raw tables, as text.

    A record that is new counts as having had only nulls. Keys, audit times and values
    that stay are left out, so applying the feed to the old tables gives the new ones.
    Facility links are known by facility and network. Refreshes delete nothing.
    """
    return reduce(DataFrame.unionByName, [_changes(name, old[name], new[name]) for name in LOAD_ORDER])


def refresh_health(api_pages: DataFrame, refused: DataFrame) -> DataFrame:
    """Requests per endpoint and hour by how they ended, and the records they delivered.

    ``refused`` has ``endpoint`` and ``seq`` of the records that the loads refuse. A
    page that was fetched well twice delivers its records in the hour of the fetch that
    counts. Copies of a log row count once.
    """
    requests = with_records(api_pages.dropDuplicates(["fetch_id"]))
    status, usable = F.col("http_status"), F.col("records").isNotNull()
    narrow = requests.select("fetch_id", "endpoint", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour"), status, usable.alias("usable"))
    judged = refused.select("endpoint", "seq", F.lit(1).alias("refused"))
    delivered = (
        api_records(api_pages)
        .select("endpoint", "seq", "fetch_id")
        .join(judged, ["endpoint", "seq"], "left")
        .groupBy("fetch_id")
        .agg(F.count("*").alias("records"), F.count("refused").alias("refused"))
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("records", "refused")]
    return narrow.join(delivered, "fetch_id", "left").groupBy("endpoint", "hour").agg(
        F.count("*").alias("requests"),
        F.count_if(status == 429).alias("throttled"),
        F.count_if(~status.isin(200, 429)).alias("failed"),
        F.count_if((status == 200) & ~F.col("usable")).alias("broken"),
        F.count_if("usable").alias("good"),
        *sums,
    )
