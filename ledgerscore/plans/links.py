"""Jobs that analyse the wallet counterparty graph and detect coordinated activity."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.analysis import farming, links
from ledgerscore.ledger.cleaning import read_ledger
from ledgerscore.scoring.model import score_ledger
from ledgerscore.sources.scratch import materialize


def linked_wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of wallets that fund, repay or pay out to each other and may share an owner."""
    ledger = read_ledger(spark, data_dir)
    return links.assign_groups(
        ledger, materialize(ledger.select("user").dropna().distinct())
    )


def linked_group_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each group of linked wallets as one entity, so a new address does not reset credit history."""
    return links.score_groups(read_ledger(spark, data_dir))


def liquidation_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each wallet to the nearest liquidated wallet."""
    return links.hops_to_liquidation(read_ledger(spark, data_dir))


def neighbour_blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each wallet's score with the scores of its counterparties."""
    ledger = read_ledger(spark, data_dir)
    return links.blend_scores(ledger, score_ledger(ledger))


def copycat_wallet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallet pairs with the same actions in the same hours, which suggests scripted activity."""
    return farming.similar_wallet_pairs(read_ledger(spark, data_dir))


def sybil_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect members of Sybil rings by combining link, timing and amount signals."""
    ledger = read_ledger(spark, data_dir)
    return farming.detect_rings(ledger, score_ledger(ledger))
