"""Jobs for wallet debt, collateral and liquidation losses."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.analysis import book, positions
from ledgerscore.ledger.cleaning import read_ledger
from ledgerscore.scoring.history import ScoreHistory
from ledgerscore.scoring.model import read_scored_wallets
from ledgerscore.sources.inputs import read_table


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's exact debt and collateral balances per asset after every transaction."""
    balances_df = positions.balances(_load_movements(spark, data_dir))
    return balances_df.select("seq", "side", "user", "symbol", "delta", "balance")


def repayment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match repayments and liquidations to loans in FIFO order to find closed and outstanding loans."""
    return positions.match_repayments(_load_movements(spark, data_dir))


def wallet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's debt, collateral and health factor at the latest prices."""
    return positions.health(
        positions.open_positions(_load_movements(spark, data_dir)),
        read_table(spark, data_dir, "price_ticks"),
        read_table(spark, data_dir, "reserve_assets"),
    )


def exposure_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outstanding debt, concentration, and current and stressed debt at risk per risk band."""
    return positions.exposure(
        wallet_health(spark, data_dir), read_scored_wallets(spark, data_dir)
    )


def liquidation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the USD value of each wallet's liquidations. The score uses only their count."""
    assets_df = read_table(spark, data_dir, "reserve_assets")
    return positions.value_liquidations(read_ledger(spark, data_dir), assets_df)


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise loan outcomes at 7, 30 and 90 days by origination month and borrower's prior risk band."""
    loans_df = positions.loan_outcomes(_load_movements(spark, data_dir))
    return book.vintages(loans_df, ScoreHistory(read_ledger(spark, data_dir)))


def daily_reserve_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day depositors, borrowers, collateral and debt per asset, at that day's price."""
    ticks_df, assets_df = (
        read_table(spark, data_dir, name) for name in ("price_ticks", "reserve_assets")
    )
    return book.daily_book(_load_movements(spark, data_dir), ticks_df, assets_df)


def _load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.movements(read_table(spark, data_dir, "wallet_txns"))
