"""Persist the ledger with one row per record, and merge the source store's change feed (CDC) into it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerscore.ledger.cleaning import STANDARD_COLUMNS, clean, with_store_keys
from ledgerscore.operators.latest import get_latest_per_key
from ledgerscore.operators.skew import get_shuffle_partitions
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import KeyedTable

EFFECTIVE_OPS = ("insert", "update", "delete")

MIN_BUCKETS = 64

_KEY = "record_key"
_BUCKET = "bucket"


def record_key() -> Column:
    """Build the record key from `store_id`, falling back to the export sequence number."""
    seq_key = concat(lit("seq:"), col("seq").cast("string"))
    return coalesce(concat(lit("id:"), "store_id"), seq_key).alias(_KEY)


def latest_records(export_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per record key in an export, with the given ledger columns."""
    keyed_df = clean(with_store_keys(export_df)).select(record_key(), "seq", *columns)
    return get_latest_per_key(keyed_df, [_KEY], "seq")


def effective_changes(changes_df: DataFrame) -> DataFrame:
    """Filter to inserts, updates and deletes that have a record id, adding `seq` and a `deleted` flag."""
    valid_df = with_store_keys(changes_df).filter(
        col("op").isin(*EFFECTIVE_OPS) & col("store_id").isNotNull()
    )
    return valid_df.withColumns(
        {"seq": col("change_seq"), "deleted": col("op") == "delete"}
    )


class StoredLedger:
    """A ledger table initialized from an export (version 0) and updated from a change feed.

    Each row stores the sequence number of the change that wrote it, and deletes are kept as tombstones.
    Duplicate and stale changes are therefore ignored, which makes merges idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [_KEY])

    def start_from(self, export_df: DataFrame) -> None:
        """Initialize the table from an export, unless version 0 already exists."""
        if not self.table.has_version(0):
            self.table.replace(
                self._as_stored(export_df.withColumn("deleted", lit(False)), "export")
            )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert the changed records, if any, as a new table version."""
        updates_df = materialize(
            _drop_stale_changes(
                self._as_stored(effective_changes(changes_df), "change"),
                self.table.read(),
            )
        )
        if not updates_df.isEmpty():
            self.table.upsert(updates_df)

    def records(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted records at the given version, defaulting to the latest."""
        return (
            self.table.read(version)
            .filter(~col("deleted"))
            .drop(_KEY, "deleted", "written_in")
        )

    def _as_stored(self, raw_df: DataFrame, origin: str) -> DataFrame:
        latest_df = latest_records(
            raw_df, "deleted", *(name for name in STANDARD_COLUMNS if name != "seq")
        )
        audit_columns = {
            "origin": lit(origin),
            "written_in": lit(self.table.next_number()),
        }
        return latest_df.withColumnRenamed("seq", "source_seq").withColumns(
            audit_columns
        )


class BucketedLedger(StoredLedger):
    """A stored ledger that uses partition pruning to limit reads for small batches of changes.

    The ledger is hash-partitioned by wallet. Changes identify only a record, so a narrow `owners` index,
    hash-partitioned by record key, maps each record to its wallet. The bucket count is fixed at
    initialization to the number of shuffle partitions, with a minimum of `MIN_BUCKETS`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [_BUCKET, _KEY], partition_by=[_BUCKET])
        self.owners = KeyedTable(
            spark, f"{path}/_owners", [_BUCKET, _KEY], partition_by=[_BUCKET]
        )
        if self.table.has_version(0):
            self._buckets = StructType.fromJson(self.table.version(0).schema)[
                _BUCKET
            ].metadata["buckets"]
        else:
            self._buckets = max(MIN_BUCKETS, get_shuffle_partitions(spark))

    def merge(self, changes_df: DataFrame) -> None:
        self._update_owners()
        incoming_df = materialize(
            self._as_stored(effective_changes(changes_df), "change").drop(
                "previous_user"
            )
        )
        owners_df = materialize(self._matching(self.owners.read(), incoming_df, _KEY))
        previous_users_df = owners_df.select(_KEY, col("user").alias("previous_user"))
        updates_df = materialize(
            _drop_stale_changes(incoming_df, owners_df).join(
                previous_users_df, _KEY, "left"
            )
        )
        if not updates_df.isEmpty():
            self.table.upsert(
                updates_df,
                remove=updates_df.select(_KEY, self._bucket_of("previous_user")),
            )
            self._update_owners()

    def wallets_touched_by(self, version: int) -> DataFrame:
        """Return the wallets that had a record added, removed or updated in the given version."""
        wallets = explode(array("user", "previous_user")).alias("user")
        return self._written_in(version).select(wallets).dropna().distinct()

    def records_of(
        self, wallets_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Return the non-deleted records for each `user` in `wallets_df`, which should be materialized."""
        return self._matching(self.records(version), wallets_df, "user")

    def _update_owners(self) -> None:
        for version in range(self.owners.next_number(), self.table.next_number()):
            written_df = self._written_in(version)
            self.owners.upsert(
                written_df.select(
                    _KEY, "user", "origin", "source_seq", self._bucket_of(_KEY)
                )
            )

    def _written_in(self, version: int) -> DataFrame:
        return self.table.newest_rows(version).filter(col("written_in") == version)

    def _matching(
        self, stored_df: DataFrame, keys_df: DataFrame, join_key: str
    ) -> DataFrame:
        buckets = keys_df.agg(collect_set(self._bucket_of(join_key))).first()[0]
        return stored_df.filter(col(_BUCKET).isin(buckets)).join(
            keys_df.select(join_key), join_key, "left_semi"
        )

    def _bucket_of(self, key_col: str) -> Column:
        bucket = pmod(xxhash64(key_col), self._buckets).cast("int")
        return bucket.alias(_BUCKET, metadata={"buckets": self._buckets})

    def _as_stored(self, raw_df: DataFrame, origin: str) -> DataFrame:
        previous_user = lit(None).cast("string").alias("previous_user")
        return (
            super()
            ._as_stored(raw_df, origin)
            .select("*", self._bucket_of("user"), previous_user)
        )


def _drop_stale_changes(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    applied_df = stored_df.filter(col("origin") == "change")
    applied_df = applied_df.select(
        col(_KEY).alias("key"), col("source_seq").alias("applied_seq")
    )
    is_stale = (col(_KEY) == col("key")) & (col("source_seq") <= col("applied_seq"))
    return changes_df.join(applied_df, is_stale, "left_anti")
