"""Jobs that compute, explain and refresh the standard features and scores."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, inline

from ledgerscore.ledger.changes import BucketedLedger
from ledgerscore.ledger.cleaning import read_ledger
from ledgerscore.scoring import discovery, history, standing, variants
from ledgerscore.scoring.features import build_features, wallet_summary_exprs
from ledgerscore.scoring.model import RAW_SCORE, read_scored_wallets, score_ledger
from ledgerscore.scoring.store import FeatureStore, ScoreStore
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.tables import (
    PartitionedTable,
    Table,
    resolve_output_folder,
    publish,
)


def credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's credit score, from 0 (worst) to 1000 (best)."""
    return read_scored_wallets(spark, data_dir).select("user", "credit_score")


def wallet_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each wallet's activity, age, totals per transaction type, and two ratios."""
    features_df = build_features(read_ledger(spark, data_dir))
    return publish(features_df, resolve_output_folder(spark, output_dir), "features")


def wallet_type_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return counts and USD totals per wallet and observed transaction type, and write a wide table."""
    pivot = discovery.TypePivot(read_ledger(spark, data_dir))
    wallets_df = pivot.wallets.withColumns(wallet_summary_exprs())
    publish(
        pivot.wide(wallets_df).drop("per_type"),
        resolve_output_folder(spark, output_dir),
        "type_pivot",
    )
    return wallets_df.select("user", inline("per_type"))


def scaled_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's six scaled model inputs and their weighted sum."""
    return read_scored_wallets(spark, data_dir).select("user", "scaled.*", RAW_SCORE)


def raw_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and mean of the raw scores, which show how much a run rescales them."""
    return read_scored_wallets(spark, data_dir).agg(
        count("*").alias("wallets"),
        F.min(RAW_SCORE).alias("min_raw"),
        F.max(RAW_SCORE).alias("max_raw"),
        avg(RAW_SCORE).alias("mean_raw"),
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input's contribution to each wallet's score, ranked by largest shortfall."""
    return standing.compute_score_reasons(read_scored_wallets(spark, data_dir))


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's rank, percentile, position and decile by score."""
    ranked_df = standing.with_ranks(credit_scores(spark, data_dir))
    decile = (standing.assign_quantile_bucket(10) + 1).alias("decile")
    return ranked_df.select(
        "user", "credit_score", "score_rank", "percentile", "position", decile
    )


def top_risky_borrowers(
    spark: SparkSession, data_dir: str, places: int = 25
) -> DataFrame:
    """Return a watchlist of each network's largest borrowers with a score below 500."""
    ledger_df = read_ledger(spark, data_dir)
    return standing.get_top_low_score_borrowers(
        ledger_df, score_ledger(ledger_df), places
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample, of equal size per risk band, for manual review."""
    return standing.sample_per_band(read_scored_wallets(spark, data_dir), size, seed)


def refresh_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since_last_batch: bool = False,
) -> DataFrame:
    """Apply a CDC batch to the stored ledger, features and scores, and return the score changes."""
    folder = resolve_output_folder(spark, output_dir)
    score_store = ScoreStore(spark, f"{folder}/scores")
    score_store.follow(_refresh_feature_store(spark, data_dir, folder))
    return score_store.movements(
        _get_baseline_version(score_store.table, since_last_batch)
    )


def score_movement_causes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since_last_batch: bool = False,
) -> DataFrame:
    """Decompose each score change after a CDC batch into wallet feature and rescaling effects."""
    feature_store = _refresh_feature_store(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    baseline_df = feature_store.features(
        _get_baseline_version(feature_store.table, since_last_batch)
    )
    return variants.decompose_score_changes(baseline_df, feature_store.features())


def backfill_score_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Collection[str] = (),
) -> DataFrame:
    """Backfill month-end score snapshots, skipping completed month partitions not listed in `redo`."""
    table = PartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/score_history", "month"
    )
    history.ScoreHistory(read_ledger(spark, data_dir)).backfill(table, redo)
    return table.read()


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month wallet migrations between risk bands."""
    return history.count_band_migrations(
        history.ScoreHistory(read_ledger(spark, data_dir)).snapshots()
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of the scores."""
    return history.compute_psi(
        history.ScoreHistory(read_ledger(spark, data_dir)).snapshots()
    )


def _get_baseline_version(table: Table, since_last_batch: bool) -> int:
    """Return the previous version if `since_last_batch` is set, otherwise the initial export's (0)."""
    return max(table.next_number() - 2, 0) if since_last_batch else 0


def _refresh_feature_store(
    spark: SparkSession, data_dir: str, folder: str
) -> FeatureStore:
    ledger = BucketedLedger(spark, f"{folder}/ledger")
    ledger.start_from(read_table(spark, data_dir, "wallet_txns"))
    ledger.merge(read_table(spark, data_dir, "txn_changes"))
    feature_store = FeatureStore(spark, f"{folder}/features")
    feature_store.follow(ledger)
    return feature_store
