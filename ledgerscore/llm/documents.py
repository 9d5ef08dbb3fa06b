"""Shared helpers for operators on document tables, meaning any table with `doc_id` and `text` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only (doc_id, text), so other columns are pruned and cannot collide with an operator's columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even when ids are duplicated or null."""
    # Match the exact type the key has when read from Parquet, so joins need no cast and can reuse partitioning.
    return struct("doc_id", xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document as (key, row), nesting its columns in `row` to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))
