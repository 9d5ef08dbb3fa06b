"""Jobs that summarise the scores and validate them against later outcomes."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.analysis import report, validation
from ledgerscore.functions.bands import FOUR_BANDS, HIGH_RISK, Band, extend_to_max_score
from ledgerscore.ledger.cleaning import read_ledger
from ledgerscore.operators.quantiles import describe
from ledgerscore.scoring.features import build_features
from ledgerscore.scoring.model import (
    fill_missing_input_rows,
    explode_inputs,
    read_scored_wallets,
    selected_inputs,
)
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.tables import resolve_output_folder


def score_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report, and return its overview, histogram and three risk bands as one table."""
    scored_df = read_scored_wallets(spark, data_dir)
    return report.publish_report(scored_df, resolve_output_folder(spark, output_dir))


def risk_bands_4(
    spark: SparkSession, data_dir: str, count_top_score: bool = False
) -> DataFrame:
    """Count wallets in four risk bands. A score of 1000 is excluded unless `count_top_score` is set."""
    bands = extend_to_max_score(FOUR_BANDS) if count_top_score else FOUR_BANDS
    return report.band_counts(read_scored_wallets(spark, data_dir), bands)


def high_risk_wallets(
    spark: SparkSession,
    data_dir: str,
    low: int = HIGH_RISK.low,
    high: int = HIGH_RISK.high,
) -> DataFrame:
    """Return wallets scoring from `low` (inclusive) to `high` (exclusive), with all their features."""
    return report.cohort(
        read_scored_wallets(spark, data_dir), Band("wanted", low, high)
    )


def describe_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of every feature for the High Risk and Low Risk cohorts."""
    return report.cohort_statistics(read_scored_wallets(spark, data_dir))


def approx_cohort_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model input quartiles per risk band using quantile sketches with bounded rank error."""
    return report.sketched_cohort_quartiles(read_scored_wallets(spark, data_dir))


def describe_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the six model inputs before cleaning and scaling."""
    features_df = build_features(read_ledger(spark, data_dir))
    inputs_df = features_df.select(explode_inputs(selected_inputs(features_df)))
    return fill_missing_input_rows(
        describe(inputs_df, ["feature"], "value"), ["non_finite", "n"]
    )


def input_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between model inputs to identify redundant features."""
    return validation.correlations(read_scored_wallets(spark, data_dir))


def score_backtest(
    spark: SparkSession, data_dir: str, cutoff: int = validation.DEFAULT_CUTOFF
) -> DataFrame:
    """Backtest the scores as of `cutoff` (epoch seconds) against later liquidations."""
    return validation.backtest(read_ledger(spark, data_dir), cutoff)


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, Gini and KS to measure how well the score separates wallets that later defaulted."""
    labelled_df = validation.read_labelled_wallets(spark, data_dir)
    return validation.discrimination_metrics(labelled_df, labelled_df["credit_score"])


def input_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's weight of evidence and information value against later defaults."""
    return validation.information_values(
        validation.read_labelled_wallets(spark, data_dir)
    )


def approval_thresholds(
    spark: SparkSession, data_dir: str, step: int = 50
) -> DataFrame:
    """Compute approvals and defaults avoided at each minimum score threshold."""
    labels_df = validation.default_labels(
        read_table(spark, data_dir, "wallet_outcomes")
    )
    return validation.approval_policies(
        read_scored_wallets(spark, data_dir), labels_df, step
    )
