"""Expose each intermediate pipeline stage, from export to report, as a DataFrame for debugging."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from ledgerscore.analysis import profiling, report
from ledgerscore.functions.bands import MEDIUM_RISK, MAX_SCORE, Band
from ledgerscore.functions.columns import aliased
from ledgerscore.functions.numbers import min_max_scale
from ledgerscore.ledger import cleaning
from ledgerscore.ledger.cleaning import VALUE_COLUMNS, read_ledger
from ledgerscore.scoring import discovery, features, model
from ledgerscore.scoring.features import (
    WALLET_AGE,
    TRANSACTION_COUNT,
    FIRST_TRANSACTION_DATE,
    LAST_TRANSACTION_DATE,
    REDEEM_RATIO,
    REPAY_RATIO,
    TOTAL_VOLUME,
)
from ledgerscore.scoring.model import RAW_SCORE, read_scored_wallets
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.tables import resolve_output_folder


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and top-level column count of the export."""
    return profiling.shape(_read_export(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the export with the raw fields used for scoring."""
    fields = ("seq", "userWallet", "timestamp", "action", "type", *VALUE_COLUMNS)
    return (
        _read_flattened_export(spark, data_dir)
        .select(*fields)
        .orderBy("seq")
        .limit(rows)
    )


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows per action label, most frequent first."""
    return profiling.value_counts(_read_export(spark, data_dir), "action")


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's shape, non-null counts, action counts and type counts in one table."""
    return profiling.profile_table(_read_export(spark, data_dir))


def unwrap_object_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's object ID as a string."""
    unwrapped_df = cleaning.unwrap_store_values(_read_export(spark, data_dir))
    return unwrapped_df.select("seq", col("_id").alias("id"))


def unwrap_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's `createdAt` and `updatedAt` as strings."""
    unwrapped_df = cleaning.unwrap_store_values(_read_export(spark, data_dir))
    return unwrapped_df.select("seq", "createdAt", "updatedAt")


def dedupe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `action` after flattening, which keeps the top-level column over the nested duplicate."""
    return _read_flattened_export(spark, data_dir).select("seq", "action")


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, wallet and action columns under their canonical ledger names."""
    renamed_df = cleaning.rename_ledger_columns(
        cleaning.unwrap_store_values(_read_flattened_export(spark, data_dir))
    )
    return renamed_df.select("seq", *cleaning.LEDGER_NAMES.values())


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns required for scoring, raising an error if any is missing."""
    renamed_df = cleaning.rename_ledger_columns(_read_flattened_export(spark, data_dir))
    return profiling.column_profile(
        renamed_df.select(*cleaning.require_columns(renamed_df))
    )


def resolve_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's resolved transaction type and original action label."""
    return read_ledger(spark, data_dir).select("seq", "type", "original_action")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amount and price as numbers, returning null for non-numeric values."""
    return cleaning.parse_values(_read_flattened_export(spark, data_dir)).select(
        "seq", *VALUE_COLUMNS
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing amounts and prices with 0."""
    return cleaning.fill_values(coerce_numeric(spark, data_dir))


def amount_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's amount, price and USD value (amount * price)."""
    return cleaning.with_usd_value(fill_missing(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str, unit: str = "s") -> DataFrame:
    """Convert timestamps to epoch seconds, returning null for out-of-range values."""
    return cleaning.with_epoch_seconds(_read_export(spark, data_dir), unit).select(
        "seq", "timestamp"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each standard ledger column."""
    return profiling.column_profile(
        read_ledger(spark, data_dir).select(*cleaning.STANDARD_COLUMNS)
    )


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction types in the ledger."""
    return read_ledger(spark, data_dir).select("type").distinct()


def distinct_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct wallets in the ledger."""
    return read_ledger(spark, data_dir).agg(count_distinct("user").alias("n_wallets"))


def wallet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's transaction count, first and last transaction times, and total volume."""
    return _build_per_wallet_features(spark, data_dir).select(
        "user",
        TRANSACTION_COUNT,
        FIRST_TRANSACTION_DATE,
        LAST_TRANSACTION_DATE,
        TOTAL_VOLUME,
    )


def wallet_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days between each wallet's first and last transaction."""
    return _build_per_wallet_features(spark, data_dir).select(
        "user", FIRST_TRANSACTION_DATE, LAST_TRANSACTION_DATE, WALLET_AGE
    )


def pivot_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's transaction count, pivoted by standard transaction type."""
    return _build_per_wallet_features(spark, data_dir).select(
        "user", *features.STANDARD_SPEC.counts.values()
    )


def pivot_type_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's USD volume, pivoted by standard transaction type."""
    return _build_per_wallet_features(spark, data_dir).select(
        "user", *features.STANDARD_SPEC.volumes.values()
    )


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wallet totals, per-type counts and per-type volumes from a single aggregation."""
    return _build_per_wallet_features(spark, data_dir)


def repay_to_borrow_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's repaid and borrowed USD totals and its repay-to-borrow ratio."""
    volume_cols = ("Repay_total_usd", "Borrow_total_usd")
    return _features(spark, data_dir).select("user", *volume_cols, REPAY_RATIO)


def redeem_to_deposit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's redeemed and deposited USD totals and its redeem-to-deposit ratio."""
    volume_cols = ("RedeemUnderlying_total_usd", "Deposit_total_usd")
    return _features(spark, data_dir).select("user", *volume_cols, REDEEM_RATIO)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each feature across all wallets."""
    return report.describe_columns(
        _features(spark, data_dir), features.STANDARD_SPEC.columns
    )


def select_role_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's total per role, inferring roles from transaction type names."""
    ledger = read_ledger(spark, data_dir)
    spec = discovery.build_spec_for_roles(discovery.discover_roles(ledger))
    features_df = features.derive_features(
        features.aggregate_wallet_totals(ledger, spec), spec
    )
    return features_df.select("user", *aliased(discovery.get_role_columns(spec)))


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six model input features for each wallet."""
    return _select_stage_inputs(spark, data_dir, model.selected_inputs)


def zero_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and infinite model inputs with 0."""
    return _select_stage_inputs(spark, data_dir, model.finite_inputs)


def log_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finite model inputs with the two USD totals log-transformed."""
    return _select_stage_inputs(spark, data_dir, model.prepared_inputs)


def minmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the model inputs to 0..1 across all wallets."""
    return read_scored_wallets(spark, data_dir).select("user", "scaled.*")


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's raw score, the weighted sum of its scaled inputs."""
    return read_scored_wallets(spark, data_dir).select("user", RAW_SCORE)


def rescale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each wallet's raw score to 0..1000."""
    return truncate_score(spark, data_dir).drop("credit_score")


def truncate_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's score before and after truncation to an integer."""
    features_df = _features(spark, data_dir)
    fitted_model = model.ScoreModel.fit(features_df)
    scaled_score = (
        min_max_scale(col(RAW_SCORE), *fitted_model.bounds[RAW_SCORE]) * MAX_SCORE
    )
    return fitted_model.score(features_df).select(
        "user", scaled_score.alias("scaled_score"), "credit_score"
    )


def join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's features and score. Scoring retains the features, so no join is needed."""
    return read_scored_wallets(spark, data_dir).select(*report.SCORED_COLUMNS)


def filter_score_band(
    spark: SparkSession,
    data_dir: str,
    low: int = MEDIUM_RISK.low,
    high: int = MEDIUM_RISK.high,
) -> DataFrame:
    """Filter wallets to a score range, defaulting to the Medium Risk band."""
    cohort_df = report.cohort(
        read_scored_wallets(spark, data_dir), Band("wanted", low, high)
    )
    return cohort_df.select("user", "credit_score")


def score_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, median, standard deviation and range of the scores."""
    return report.overview(read_scored_wallets(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """Count the wallets in each score bin."""
    return report.histogram(read_scored_wallets(spark, data_dir), width)


def risk_bands_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of wallets in each of the three risk bands."""
    return report.band_counts(read_scored_wallets(spark, data_dir))


def order_by_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scores sorted by wallet address in ascending order."""
    return (
        read_scored_wallets(spark, data_dir)
        .select("user", "credit_score")
        .orderBy("user")
    )


def sink_scores_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted scores to CSV and return the written rows."""
    scored_df = read_scored_wallets(spark, data_dir)
    return report.publish_scores_csv(
        scored_df, resolve_output_folder(spark, output_dir)
    )


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_txns")


def _read_flattened_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flatten(_read_export(spark, data_dir))


def _build_per_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features that do not depend on other wallets as a lazy plan that Spark can prune."""
    totals_df = features.aggregate_wallet_totals(read_ledger(spark, data_dir))
    return features.derive_features(totals_df).drop(REPAY_RATIO, REDEEM_RATIO)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_features(read_ledger(spark, data_dir))


def _select_stage_inputs(
    spark: SparkSession,
    data_dir: str,
    stage: Callable[[DataFrame], Mapping[str, Column]],
) -> DataFrame:
    features_df = _features(spark, data_dir)
    return features_df.select("user", *aliased(stage(features_df)))
