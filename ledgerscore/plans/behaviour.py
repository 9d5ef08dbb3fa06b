"""Jobs that analyse protocol usage, overall and per wallet."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.analysis import activity, behaviour
from ledgerscore.ledger.cleaning import read_ledger
from ledgerscore.scoring.model import score_ledger


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, distinct wallets and volume by month, network and type, with all subtotals."""
    return activity.cube(read_ledger(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly wallet retention, with cohorts defined by first active month."""
    return activity.retention(read_ledger(spark, data_dir))


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active wallet counts."""
    return activity.active_wallet_estimates(read_ledger(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transaction values per type and asset."""
    return activity.value_quantiles(read_ledger(spark, data_dir))


def heavy_wallets(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find heavy-hitter wallets by share of transactions, which dominate feature scaling for all wallets."""
    return activity.heavy_hitters(read_ledger(spark, data_dir), share)


def history_at_borrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time wallet features just before each borrow, without leaking future data."""
    return behaviour.borrow_histories(read_ledger(spark, data_dir))


def automated_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely bots by their regular interarrival times, as automated activity inflates scores."""
    ledger = read_ledger(spark, data_dir)
    scores = score_ledger(ledger).select("user", "credit_score")
    return behaviour.interarrival_stats(ledger).join(scores, "user")


def round_trip_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets that borrow and repay in one on-chain transaction, and measure the score impact."""
    return behaviour.round_trips(read_ledger(spark, data_dir))


def liquidation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days from first borrow to liquidation."""
    return behaviour.survival_curve(read_ledger(spark, data_dir))
