"""Jobs that score wallets using variants of the standard model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ledgerscore.ledger.changes import latest_records
from ledgerscore.ledger.cleaning import clean, flatten, read_ledger
from ledgerscore.ledger.lines import parse_lines
from ledgerscore.scoring import discovery, variants
from ledgerscore.scoring.features import (
    TRANSACTION_COUNT,
    REDEEM_RATIO,
    REPAY_RATIO,
    TOTAL_VOLUME,
    build_features,
    aggregate_wallet_totals,
)
from ledgerscore.scoring.model import (
    ScoreModel,
    read_scored_wallets,
    score_ledger,
    score_population,
    score_populations,
)
from ledgerscore.sources.inputs import read_table, read_text_table
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import resolve_output_folder, publish


def score_with_saved_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit scaling bounds on `wallet_txns`, save them, and use them to score the wallets in `export_lines`."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/model"
    training_df = build_features(read_ledger(spark, data_dir))
    ScoreModel.fit(training_df).save(spark, model_path)
    parsed_df = materialize(
        parse_lines(read_text_table(spark, data_dir, "export_lines").select("line"))
    )
    scored_df = ScoreModel.load(spark, model_path).score(build_features(parsed_df))
    known_wallets_df = training_df.select("user", lit(True).alias("known"))
    return (
        scored_df.select("user", "credit_score")
        .join(known_wallets_df, "user", "left")
        .fillna(False)
    )


def scores_from_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score wallets using roles inferred from action labels, as if the export had no type column."""
    ledger = clean(
        flatten(read_table(spark, data_dir, "wallet_txns")).drop("type", "_id")
    )
    roles = discovery.discover_roles(ledger)
    publish(
        discovery.build_roles_table(spark, roles),
        resolve_output_folder(spark, output_dir),
        "roles",
    )
    spec = discovery.build_spec_for_roles(roles)
    scored_df = score_population(build_features(ledger, spec), spec)
    return scored_df.select(
        "user", TRANSACTION_COUNT, REPAY_RATIO, REDEEM_RATIO, "credit_score"
    )


def scores_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets independently within each network."""
    ledger = read_ledger(spark, data_dir).filter(col("network").isNotNull())
    return score_populations(
        materialize(aggregate_wallet_totals(ledger, by=["network"])), "network"
    )


def scores_by_weight_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets with each candidate weight set and compare with the standard score."""
    weight_sets = variants.pivot_weight_sets(read_table(spark, data_dir, "weight_sets"))
    rescored_df = variants.rescore(read_scored_wallets(spark, data_dir), weight_sets)
    return rescored_df.select(
        "set_name", "user", "credit_score", variants.score_change()
    )


def input_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each input's effect on the scores using leave-one-out ablation."""
    return variants.ablate(read_scored_wallets(spark, data_dir))


def scores_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wallet's score before and after removing duplicate and superseded records."""
    export_df = read_table(spark, data_dir, "wallet_txns")
    deduplicated_df = score_ledger(
        latest_records(export_df, "user", "type", "timestamp", "amountUSD")
    )
    deduplicated_df = deduplicated_df.select(
        "user", TRANSACTION_COUNT, "credit_score"
    ).toDF("user", "kept", "deduplicated_score")
    dropped_count = (col(TRANSACTION_COUNT) - coalesce("kept", lit(0))).alias("dropped")
    comparison_df = score_ledger(clean(export_df)).join(deduplicated_df, "user", "left")
    return comparison_df.select(
        "user", dropped_count, "credit_score", "deduplicated_score"
    )


def scores_in_real_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with amounts normalized by token decimals, so assets with many decimals do not dominate."""
    assets_df = read_table(spark, data_dir, "reserve_assets")
    scored_df = variants.score_in_whole_tokens(read_ledger(spark, data_dir), assets_df)
    return scored_df.select("user", TOTAL_VOLUME, "unconverted", "credit_score")


def scores_winsorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with winsorized inputs, so one outlier cannot compress the scaled values of all other wallets."""
    winsorized_df = variants.winsorize(read_scored_wallets(spark, data_dir))
    return winsorized_df.select("user", "credit_score", variants.score_change())


def scores_recency_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with time decay, so recent transactions have the most weight."""
    scored_df = variants.score_with_time_decay(read_ledger(spark, data_dir))
    return scored_df.select(
        "user", col(TRANSACTION_COUNT).alias("weighted_count"), "credit_score"
    )


def scores_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets by normalized address, excluding invalid addresses."""
    scored_df = variants.score_canonical_addresses(read_ledger(spark, data_dir))
    return scored_df.select(
        col("user").alias("address"), "spellings", TRANSACTION_COUNT, "credit_score"
    )
