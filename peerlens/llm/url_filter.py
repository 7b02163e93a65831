"""Filtering web addresses: written rules, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled table.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import logistic
from .labelled_urls import LABELLED_URLS

BUCKETS = 1 << 12
_SIZES = (3, 4, 5)
_DIGITS = re.compile("[0-9]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def features(hosts: list[str], paths: list[str]) -> np.ndarray:
    """Presence of hashed 3- to 5-grams, host and path apart, scaled to length one, and a constant.

    Runs of digits all read as 0: page numbers say nothing about a page.
    """
    found = np.zeros((len(hosts), BUCKETS + 1), np.float32)
    for row, pair in enumerate(zip(hosts, paths)):
        grams = {
            zlib.crc32(part[i : i + n].encode(), side) % BUCKETS
            for side, part in enumerate(_DIGITS.sub("0", f"^{p}$") for p in pair)
            for n in _SIZES
            for i in range(len(part) - n + 1)
        }
        if grams:
            found[row, list(grams)] = len(grams) ** -0.5
    found[:, -1] = 1
    return found


def train(labelled: list[tuple[str, int]] = LABELLED_URLS) -> np.ndarray:
    """Weights of the classifier from (host and path, 1 if unwanted) pairs."""
    parts = [url.partition("/") for url, _ in labelled]
    known = features([p[0] for p in parts], [p[1] + p[2] for p in parts]).astype(np.float64)
    return logistic.fit(known, np.array([[float(y)] for _, y in labelled]), penalty=1e-4, steps=600)[:, 0]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _fitting(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.text)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = RULES,
    labelled: list[tuple[str, int]] = LABELLED_URLS,
    threshold: float = 0.6,
) -> DataFrame:
    """Allow or block every address.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. Returns one
    row per input row: ``page_id``, ``host``, ``path``, ``rule`` (text of the
    longest fitting rule, or null), ``unwanted`` (the classifier's probability) and
    ``verdict``: the rule's, or else ``block`` where ``unwanted`` reaches
    ``threshold``.

    A null address, or one without ``://``, has an empty host and path, fits no
    rule and is allowed: nothing speaks against it. Repeated rows each get a row;
    an empty table gives an empty result.
    """
    weights = train(labelled)

    @F.pandas_udf("double")
    def unwanted(host: pd.Series, path: pd.Series) -> pd.Series:
        parts = [
            features(host[i : i + 2048].tolist(), path[i : i + 2048].tolist()) @ weights for i in range(0, len(host), 2048)
        ]
        return pd.Series(logistic.probability(np.concatenate(parts)) if parts else [], dtype="float64")

    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    text, verdict = _fitting(F.col("host"), F.col("path"), rules)
    named = F.length("host") + F.length("path") > 0
    scored = split.withColumn("unwanted", F.when(named, unwanted("host", "path")).otherwise(0.0))
    learned = F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", text.alias("rule"), "unwanted", F.coalesce(verdict, learned).alias("verdict")
    )
