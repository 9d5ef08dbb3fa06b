"""Machine learning jobs on wallet features: prediction, weight fitting, clustering and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.analysis import learning, peers
from ledgerscore.analysis.validation import (
    DEFAULT_CUTOFF,
    default_labels,
    read_labelled_wallets,
)
from ledgerscore.ledger.cleaning import read_ledger
from ledgerscore.scoring.features import build_features
from ledgerscore.scoring.model import read_scored_wallets
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.tables import Table, resolve_output_folder, publish


def default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each wallet's probability of default, and write the trained model and its holdout metrics."""
    output_path = resolve_output_folder(spark, output_dir)
    labels = default_labels(read_table(spark, data_dir, "wallet_outcomes"))
    wallets = build_features(read_ledger(spark, data_dir)).join(labels, "user", "left")
    model_table = Table(spark, f"{output_path}/model")
    predictions = learning.predict(wallets, learning.behaviour_features(), model_table)
    publish(learning.held_out_metrics(predictions), output_path, "metrics")
    return predictions


def liquidation_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict which borrowers are liquidated after a cutoff, and compare AUC against the credit score."""
    output_path = resolve_output_folder(spark, output_dir)
    model_table = Table(spark, f"{output_path}/model")
    predictions = learning.forecast_liquidations(
        read_ledger(spark, data_dir), cutoff, model_table
    )
    publish(learning.held_out_metrics(predictions), output_path, "metrics")
    return predictions.drop("credit_score")


def learned_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the six score weights to observed defaults, for comparison with the manually set weights."""
    return learning.fit_score_weights(read_labelled_wallets(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores to non-increasing default probabilities using isotonic regression."""
    return learning.calibrate(read_labelled_wallets(spark, data_dir))


def lookalike_wallets(spark: SparkSession, data_dir: str, wanted: int = 5) -> DataFrame:
    """Find each wallet's nearest neighbours by behaviour, as comparables for a credit decision."""
    return peers.lookalikes(read_scored_wallets(spark, data_dir), wanted)


def wallet_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 6
) -> DataFrame:
    """Cluster wallets by behaviour, and write each segment's size, mean score and centroid."""
    segmented = peers.segment(read_scored_wallets(spark, data_dir), segments)
    publish(
        peers.segment_summary(segmented),
        resolve_output_folder(spark, output_dir),
        "segments",
    )
    return segmented.select("user", "credit_score", "segment", "distance")


def wallet_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag wallets with anomalous feature combinations for review."""
    return peers.anomalies(read_scored_wallets(spark, data_dir))
