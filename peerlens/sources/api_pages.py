"""Turning the fetch log of paged API responses into API records.

The log has one row per HTTP request: throttled and failed requests, cut-off
bodies, pages fetched twice and rows appended twice all occur. For each page
(endpoint and record offset) only the last usable fetch counts; its ``data`` array
is exploded into one row per record with ``seq`` = offset + position, which keeps
the API order that first-wins and last-wins rules need.

Records stay VARIANT so that an absent member and a JSON null remain different
until a loader maps them to table columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J


def _parsed(api_pages: DataFrame) -> DataFrame:
    body = F.try_parse_json(F.col("body"))
    # A body that parses and begins with a brace is an object.
    is_object = F.col("body").rlike(r"\A[ \t\r\n]*\{")
    has_data = F.try_variant_get(body, "$.data", "variant").isNotNull()
    data_ok = ~has_data | F.try_variant_get(body, "$.data", "array<variant>").isNotNull()
    usable = (F.col("http_status") == 200) & body.isNotNull() & is_object & data_ok
    return api_pages.withColumn("__body", body).withColumn("usable", F.coalesce(usable, F.lit(False)))


def with_records(api_pages: DataFrame) -> DataFrame:
    """Add ``records``: how many a usable fetch holds (0 without ``data``), or null for any other fetch."""
    size = F.coalesce(F.array_size(F.try_variant_get("__body", "$.data", "array<variant>")), F.lit(0))
    return _parsed(api_pages).withColumn("records", F.when(F.col("usable"), size)).drop("__body", "usable")


def latest_usable_fetches(api_pages: DataFrame) -> DataFrame:
    """One row per page with a usable fetch: the latest one, ties to the larger ``fetch_id``.

    A usable fetch has status 200 and a body that is a JSON object whose ``data`` is
    an array or absent. Most pages were answered with status 200 once only. Those are
    told by narrow columns, and their bodies stay where they are read; bodies of the
    other pages are compared.
    """
    answered = api_pages.where("http_status = 200")
    page = ["endpoint", "skip"]
    contested = answered.groupBy(*page).count().where("count > 1").select(*page)
    single = _parsed(answered.join(contested, page, "left_anti")).where("usable")
    best = (
        _parsed(answered.join(contested, page, "left_semi"))
        .where("usable")
        .groupBy(*page)
        .agg(F.max_by(F.struct("fetch_id", "__body"), F.struct("fetched_at", "fetch_id")).alias("w"))
    )
    return single.select(*page, "fetch_id", F.col("__body").alias("body")).unionByName(
        best.select(*page, "w.fetch_id", F.col("w.__body").alias("body"))
    )


def pages_without_usable_fetch(api_pages: DataFrame) -> DataFrame:
    """Every (endpoint, skip) of the log that has no usable fetch, with its number of attempts."""
    parsed = _parsed(api_pages)
    return (
        parsed.groupBy("endpoint", "skip")
        .agg(F.count(F.lit(1)).alias("fetches"), F.count_if("usable").alias("usable_fetches"))
        .filter(F.col("usable_fetches") == 0)
        .select("endpoint", "skip", F.col("fetches").cast("bigint").alias("fetches"))
    )


def api_records(api_pages: DataFrame) -> DataFrame:
    """One row per record of the counted fetches: endpoint, seq, fetch_id, record_id, rec (VARIANT)."""
    pages = latest_usable_fetches(api_pages)
    elements = pages.select(
        "endpoint",
        "skip",
        "fetch_id",
        F.posexplode(F.try_variant_get("body", "$.data", "array<variant>")).alias("pos", "rec"),
    )
    return elements.select(
        "endpoint",
        (F.col("skip") + F.col("pos")).cast("bigint").alias("seq"),
        "fetch_id",
        J.as_integer(F.col("rec"), "id").alias("record_id"),
        "rec",
    )


def read_api_pages(api_pages: DataFrame) -> DataFrame:
    """The records of the fetch log as JSON text: endpoint, seq, fetch_id, record_id, record."""
    return api_records(api_pages).select(
        "endpoint", "seq", "fetch_id", "record_id", F.to_json(F.col("rec")).alias("record")
    )
