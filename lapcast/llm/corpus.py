"""Corpus table schemas and the column expressions shared by all document operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a public vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def row_key() -> Column:
    """Return a null-safe join key of id and text hash, since ids may be null or duplicated."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
