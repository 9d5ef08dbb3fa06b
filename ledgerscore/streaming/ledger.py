"""Streaming jobs that maintain the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ledgerscore.ledger.changes import BucketedLedger, record_key
from ledgerscore.ledger.cleaning import CORE_COLUMNS, clean, with_store_keys
from ledgerscore.ledger.lines import LineStore, invalid_lines, valid_lines, parse_lines
from ledgerscore.scoring.store import FeatureStore
from ledgerscore.sources.tables import Table
from ledgerscore.streaming.job import StreamJob, deduplicate_batch, with_delivery_counts


class LineIngestion(StreamJob):
    """Ingests JSON lines into `store`, appending valid lines to the ledger and quarantining invalid ones."""

    def __init__(self, spark: SparkSession, folder: str, time_unit: str = "s"):
        super().__init__(spark, folder)
        self.time_unit = time_unit
        self.store = LineStore(spark, self.folder)
        self.own_tables += [self.store.ledger, self.store.quarantine]

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return parse_lines(source_df, self.time_unit)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store.quarantine.has_version(batch_id):
            self.store.quarantine.append(invalid_lines(batch_df))
        if not self.store.ledger.has_version(batch_id):
            self.store.ledger.append(valid_lines(batch_df))


class StreamDeduplicator(StreamJob):
    """Deduplicates incoming records by key and version, and appends them to `ledger`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = Table(spark, f"{self.folder}/ledger")
        self.own_tables += [self.ledger]

    def prepare(self, source_df: DataFrame) -> DataFrame:
        dedup_key = struct(record_key(), "store_version").alias("version")
        records_df = clean(with_store_keys(source_df)).select(
            dedup_key, "seq", *CORE_COLUMNS
        )
        return with_delivery_counts(records_df, ["version"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.ledger.has_version(batch_id):
            self.ledger.append(
                deduplicate_batch(batch_df, ["version"], "seq").drop("version")
            )


class ChangeFeed(StreamJob):
    """Merges a change feed into a `ledger` bootstrapped from an export, and updates `wallets`."""

    def __init__(self, spark: SparkSession, folder: str, export_df: DataFrame):
        super().__init__(spark, folder)
        self.ledger = BucketedLedger(spark, f"{self.folder}/ledger")
        self.wallets = FeatureStore(spark, f"{self.folder}/features")
        self.ledger.start_from(export_df)
        self.wallets.follow(self.ledger)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The merge is idempotent, so the batch ID is not needed.
        self.ledger.merge(batch_df)
        self.wallets.follow(self.ledger)
