"""Jobs that build, update, profile and audit the `wallet_txns` ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.analysis import profiling, quality
from ledgerscore.ledger.changes import StoredLedger
from ledgerscore.ledger.cleaning import CORE_COLUMNS, STANDARD_COLUMNS, read_ledger
from ledgerscore.scoring.model import read_scored_wallets
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.tables import resolve_output_folder, publish


def clean_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten transactions, rename columns, compute USD values, and write the ledger table."""
    ledger = publish(
        read_ledger(spark, data_dir), resolve_output_folder(spark, output_dir), "ledger"
    )
    return ledger.select(*STANDARD_COLUMNS)


def merge_txn_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the stored ledger."""
    stored_ledger = StoredLedger(
        spark, f"{resolve_output_folder(spark, output_dir)}/ledger"
    )
    stored_ledger.start_from(read_table(spark, data_dir, "wallet_txns"))
    stored_ledger.merge(read_table(spark, data_dir, "txn_changes"))
    return stored_ledger.records().select("origin", "source_seq", *CORE_COLUMNS)


def preview_ledger(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first ledger rows in ingestion order."""
    ledger = read_ledger(spark, data_dir)
    return ledger.select("seq", "user", "type", "amountUSD").orderBy("seq").limit(rows)


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's exact row, wallet and type counts and its timestamp range."""
    return profiling.ledger_size(read_ledger(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every column in the nested export."""
    return profiling.column_profile(read_table(spark, data_dir, "wallet_txns"))


def daily_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per day that scoring silently drops, values at zero or double-counts."""
    return quality.daily_quality_issues(read_table(spark, data_dir, "wallet_txns"))


def wallet_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scored wallet addresses that are invalid or differ only in case or surrounding spaces."""
    return quality.find_suspect_addresses(read_scored_wallets(spark, data_dir))


def reprice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transaction prices with an as-of join to the price feed, and fill missing prices."""
    ticks = read_table(spark, data_dir, "price_ticks")
    return quality.check_prices(read_ledger(spark, data_dir), ticks)
