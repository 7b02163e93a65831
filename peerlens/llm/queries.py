"""The operators of this subpackage applied to a folder of tables.

A folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding, label).
Every function reads the whole table and returns the operator's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..tables import read_table
from . import (
    decontamination,
    embedding_duplicates,
    filter_audit,
    languages,
    line_quality,
    main_text,
    near_duplicates,
    personal_data,
    piece_codec,
    secret_scan,
    token_counts,
    url_filter,
)


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return line_quality.document_quality(read_table(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return piece_codec.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), piece_model())


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.count_tokens(read_table(spark, folder, "documents"), piece_model())


def scan_for_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    return languages.identify_languages(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def group_near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_duplicates.near_duplicate_embeddings(read_table(spark, folder, "embeddings"))


def audit_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    return filter_audit.filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
