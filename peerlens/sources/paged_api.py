"""Fetching all pages of a paged JSON API into a fetch log.

The registry API pages with ``limit`` and ``skip``. :func:`fetch_pages` works in
rounds: each asks once, on the executors, for every page that has no good answer
yet. All answers are stored before they are looked at, as rows of a fetch log, so
nothing is asked twice for a lost executor or after a stop, and
:mod:`peerlens.sources.api_pages` turns the log into records. What counts as good is
decided there too. A throttled, failed or cut-off answer delays only its own page;
one that never gets a good answer is reported, and all others are fetched.

The API is anything with a method ``ask(pages, attempt)`` that returns a DataFrame of
fetch-log rows, at most one per page. :class:`HttpApi` asks a server.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from typing import Protocol
from urllib import error, request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..sinks.tables import TableStore
from .api_pages import with_records

ATTEMPTS_PER_PAGE = 1_000_000  # spacing of the fetch ids of two pages


class Api(Protocol):
    def ask(self, pages: DataFrame, attempt: int) -> DataFrame: ...


def http_fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """GET ``url``; the status and the body text (None when the request failed outright)."""
    try:
        with request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")
    except (error.URLError, TimeoutError, OSError):
        return 0, None


class HttpApi:
    """An API at ``url``, asked by ``connections`` tasks at a time with ``pause`` seconds between their requests.

    ``query`` is added to every address. ``fetch`` takes (url, timeout) and returns
    (status, body text).
    """

    def __init__(
        self,
        url: str,
        query: str = "",
        connections: int = 4,
        pause: float = 0.5,
        timeout: float = 30,
        fetch: Callable[[str, float], tuple[int, str | None]] = http_fetch,
    ):
        self.url, self.query, self.connections = url.rstrip("/"), query, connections
        self.pause, self.timeout, self.fetch = pause, timeout, fetch

    def _address(self, endpoint: str, limit: int, skip: int) -> str:
        return f"{self.url}/{endpoint}?limit={limit}&skip={skip}" + (f"&{self.query}" if self.query else "")

    def ask(self, pages: DataFrame, attempt: int) -> DataFrame:
        def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for page in batch.itertuples():
                    status, body = self.fetch(self._address(page.endpoint, page.page_limit, page.skip), self.timeout)
                    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    fetch_id = page.skip // page.page_limit * ATTEMPTS_PER_PAGE + attempt
                    row = (fetch_id, page.endpoint, page.skip, page.page_limit, now, status, body)
                    yield pd.DataFrame([row], columns=schemas.API_PAGES.fieldNames())
                    time.sleep(self.pause)

        wanted = pages.select("endpoint", "skip", "page_limit").repartition(self.connections)
        return wanted.mapInPandas(answers, schemas.API_PAGES)


def fetch_pages(
    store: TableStore, name: str, pages: DataFrame, api: Api, wait: float = 5, most_requests: int | None = None
) -> DataFrame:
    """Ask ``api`` for every page until it answers well; return the fetch log.

    ``pages`` has ``endpoint``, ``skip`` and ``page_limit``. Between rounds of requests
    ``wait`` seconds pass. A page is given up when the API has no more answers for
    it, or after ``most_requests`` (by default never). The rounds are kept in
    ``store`` under ``name``; a stopped fetch goes on with the round it was in.
    """
    rounds = []
    for attempt in count():
        asked = pages
        table = f"{name}_round_{attempt:06d}"
        answers = store.ensure(table, lambda: api.ask(asked, attempt).select(*schemas.API_PAGES.fieldNames()))
        rounds.append(store.location(table))
        bad = with_records(answers).where("records is null").select("endpoint", "skip")
        if bad.isEmpty() or attempt + 1 == most_requests:
            return store.spark.read.schema(schemas.API_PAGES).parquet(*rounds)
        pages = pages.join(bad, ["endpoint", "skip"], "left_semi")
        time.sleep(wait)


def page_ledger(pages: DataFrame, log: DataFrame) -> DataFrame:
    """What became of each page: requests, how many were throttled, and the good answer with its records.

    ``fetch_id`` and ``records`` are null for a page without a good answer.
    """
    asked = with_records(log).groupBy("endpoint", "skip").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("http_status") == 429).alias("throttled"),
        F.max(F.when(F.col("records").isNotNull(), F.col("fetch_id"))).alias("fetch_id"),
        F.max("records").cast("long").alias("records"),
    )
    return (
        pages.select("endpoint", "skip")
        .join(asked, ["endpoint", "skip"], "left")
        .select("endpoint", "skip", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "throttled")], "fetch_id", "records")
    )


def fetch_endpoint(
    store: TableStore, endpoint: str, page_size: int, api: Api, block_pages: int = 32, wait: float = 5, most_requests: int | None = None
) -> DataFrame:
    """Fetch an endpoint of unknown length, ``block_pages`` pages at a time; return its fetch log.

    It ends with the first block that has a page without records, or in which no
    page got a good answer.
    """
    logs = []
    for block in count():
        first = block * block_pages
        pages = store.spark.range(first, first + block_pages).select(
            F.lit(endpoint).alias("endpoint"), (F.col("id") * page_size).alias("skip"), F.lit(page_size).alias("page_limit")
        )
        logs.append(fetch_pages(store, f"fetch_{endpoint}_{first:09d}", pages, api, wait, most_requests))
        if page_ledger(pages, logs[-1]).agg(F.coalesce(F.min("records"), F.lit(0))).first()[0] == 0:
            return reduce(DataFrame.unionByName, logs)
