"""Streaming jobs that process all available input and return their output table.

Rerunning a job with the same `output_dir` resumes it and processes only new files.
`files_per_batch` limits the micro-batch size. To run continuously, use `start` on the job's class.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerscore.functions.numbers import finite_or_zero
from ledgerscore.ledger.cleaning import LIQUIDATION
from ledgerscore.scoring.features import (
    TRANSACTION_COUNT,
    FIRST_TRANSACTION_DATE,
    LAST_TRANSACTION_DATE,
    TOTAL_VOLUME,
)
from ledgerscore.sources.inputs import read_table, stream_table
from ledgerscore.sources.tables import resolve_output_folder
from ledgerscore.streaming.alerts import LiquidationAlerts, RiskyBorrowAlerts
from ledgerscore.streaming.ledger import ChangeFeed, LineIngestion, StreamDeduplicator
from ledgerscore.streaming.wallets import (
    StreamingFeatures,
    StreamingHourlyActivity,
    StreamingScores,
    StreamingSessions,
)


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Ingest JSON lines into the ledger or quarantine, and return counts and volume by file and status."""
    lines = stream_table(spark, data_dir, "export_lines", files_per_batch)
    job = LineIngestion(spark, resolve_output_folder(spark, output_dir)).catch_up(lines)
    volume = F.sum(finite_or_zero(col("amountUSD"))).alias("volume_usd")
    return (
        job.store.all_lines()
        .groupBy("file_name", "status")
        .agg(count("*").alias("lines"), volume)
    )


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Deduplicate the stream so that each version of a record is emitted once."""
    txns = stream_table(spark, data_dir, "wallet_txns", files_per_batch)
    return (
        StreamDeduplicator(spark, resolve_output_folder(spark, output_dir))
        .catch_up(txns)
        .ledger.read()
    )


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Apply the change feed to wallet totals, handling deletes and transactions reassigned between wallets."""
    export_df = read_table(spark, data_dir, "wallet_txns")
    changes = stream_table(spark, data_dir, "txn_changes", files_per_batch)
    job = ChangeFeed(
        spark, resolve_output_folder(spark, output_dir), export_df
    ).catch_up(changes)
    return job.wallets.table.read().select(
        "user",
        TRANSACTION_COUNT,
        LIQUIDATION,
        TOTAL_VOLUME,
        FIRST_TRANSACTION_DATE,
        LAST_TRANSACTION_DATE,
    )


def stream_wallet_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update wallet features incrementally as transactions arrive."""
    txns = stream_table(spark, data_dir, "wallet_txns", files_per_batch)
    return (
        StreamingFeatures(spark, resolve_output_folder(spark, output_dir))
        .catch_up(txns)
        .wallets.table.read()
    )


def stream_credit_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Republish all scores as transactions arrive, since one new wallet can change every score."""
    txns = stream_table(spark, data_dir, "wallet_txns", files_per_batch)
    job = StreamingScores(spark, resolve_output_folder(spark, output_dir)).catch_up(
        txns
    )
    return job.scores.table.read().select("user", "credit_score", "band")


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Aggregate counts and volume by event-time hour and type, updating them as late data arrives."""
    txns = stream_table(spark, data_dir, "wallet_txns", files_per_batch)
    return (
        StreamingHourlyActivity(spark, resolve_output_folder(spark, output_dir))
        .catch_up(txns)
        .hours.read()
    )


def stream_wallet_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Sessionize each wallet's transactions as they arrive."""
    txns = stream_table(spark, data_dir, "wallet_txns", files_per_batch)
    return (
        StreamingSessions(spark, resolve_output_folder(spark, output_dir))
        .catch_up(txns)
        .sessions.read()
        .drop("day")
    )


def stream_liquidation_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Alert when a wallet is liquidated within a week of borrowing."""
    txns = stream_table(spark, data_dir, "wallet_txns", files_per_batch)
    return (
        LiquidationAlerts(spark, resolve_output_folder(spark, output_dir))
        .catch_up(txns)
        .alerts.read()
    )


def stream_risky_borrows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Check incoming borrows against the published scores and alert on low-scoring or unscored wallets."""
    export_df = read_table(spark, data_dir, "wallet_txns")
    changes = stream_table(spark, data_dir, "txn_changes", files_per_batch)
    job = RiskyBorrowAlerts(
        spark, resolve_output_folder(spark, output_dir), export_df
    ).catch_up(changes)
    return job.alerts.read()
