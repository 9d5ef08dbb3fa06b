"""Consolidate the typed export, export files, export lines and change feed into a single ledger."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, isnull, lit, nullif, struct, when
from pyspark.sql.types import StructType

from ledgerscore.functions.text import MISSING
from ledgerscore.ledger.changes import effective_changes
from ledgerscore.ledger.cleaning import CORE_COLUMNS, clean, with_store_keys
from ledgerscore.ledger.records import OK
from ledgerscore.operators.latest import get_latest_per_key

# Ordered from lowest to highest precedence.
SOURCES = ("table", "files", "lines", "changes")

# A file record's `id` may be derived from its position, so the original `_id` is loaded as an extra field.
OWN_ID_FIELD = StructType().add("_id", "string")


def consolidate(
    table_df: DataFrame, files_df: DataFrame, lines_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the latest version of each record, with lineage columns `source`, `source_key` and `position`.

    Records are deduplicated by id, ordered by source precedence, key and position, and dropped if the
    latest version is a delete. Records without an id are all kept; changes without an id are ignored.
    """

    def normalize_source(
        source: str, df: DataFrame, id_col: str, key_col: str, **overrides: Column
    ) -> DataFrame:
        columns = {"position": lit(0), "deleted": lit(False), **overrides}
        return df.withColumns(columns).select(
            lit(source).alias("source"),
            col(key_col).alias("source_key"),
            *columns,
            nullif(id_col, lit(MISSING)).alias("id"),
            *(name for name in CORE_COLUMNS if name != "id"),
        )

    source_dfs = [
        normalize_source("table", clean(with_store_keys(table_df)), "store_id", "seq"),
        normalize_source(
            "files", files_df, files_df.columns[-1], "file_id", position=col("position")
        ),
        normalize_source(
            "lines", lines_df.filter(col("status") == OK), "id", "line_id"
        ),
        normalize_source(
            "changes",
            clean(effective_changes(changes_df)),
            "store_id",
            "seq",
            deleted=col("deleted"),
        ),
    ]
    union_df = reduce(DataFrame.unionByName, source_dfs).filter(
        col("id").isNotNull() | (col("source") != "changes")
    )
    sort_key = struct(
        array_position(lit(list(SOURCES)), col("source")), "source_key", "position"
    )
    keyed_df = union_df.withColumn("_own_place", when(isnull("id"), sort_key))
    return (
        get_latest_per_key(keyed_df, ["id", "_own_place"], sort_key)
        .filter(~col("deleted"))
        .drop("_own_place", "deleted")
    )
