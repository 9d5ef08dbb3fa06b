"""Graph analysis of wallets that fund, repay or pay out to each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit

from ledgerscore.functions.bands import MAX_SCORE
from ledgerscore.functions.columns import aliased
from ledgerscore.ledger.cleaning import LIQUIDATION
from ledgerscore.operators import graph
from ledgerscore.operators.skew import salted_join
from ledgerscore.scoring.features import (
    TRANSACTION_COUNT,
    build_features_from_totals,
    merge_totals_exprs,
    aggregate_wallet_totals,
)
from ledgerscore.scoring.model import score_population
from ledgerscore.sources.scratch import materialize

# Wallets with a higher degree than this are treated as shared services and are not used to link other wallets.
MAX_PRIVATE_NEIGHBOURS = 20

OWN_SCORE_SHARE = 0.5
BLEND_TOLERANCE = 1e-7


def neighbours(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Build undirected edges between each wallet and its counterparties that appear in `wallets`."""
    counterparty_pairs = ledger.select("user", "counterpartyId").dropna().distinct()
    known_wallets = wallets.select(col("user").alias("counterpartyId"))
    wallet_pairs = salted_join(
        materialize(counterparty_pairs),
        known_wallets,
        ["counterpartyId"],
        "user",
        "left_semi",
    )
    return materialize(graph.build_undirected_edges(wallet_pairs))


def private_links(edges: DataFrame) -> DataFrame:
    """Remove edges that have a shared service at either end."""
    services = graph.compute_degrees(edges).filter(
        col("degree") > MAX_PRIVATE_NEIGHBOURS
    )
    return graph.remove_nodes(edges, materialize(services))


def assign_groups(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Add each wallet's `group_id` (the smallest address in its connected component) and `group_size`."""
    components = graph.connected_components(private_links(neighbours(ledger, wallets)))
    with_components = wallets.join(
        components.withColumnRenamed("node", "user"), "user", "left"
    )
    return with_components.select(
        *wallets.columns,
        coalesce("component", "user").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def score_groups(ledger: DataFrame) -> DataFrame:
    """Score each group as a single borrower by merging its members' pre-aggregated totals rather than raw rows."""
    totals = materialize(aggregate_wallet_totals(ledger))
    wallet_scores = score_population(build_features_from_totals(totals)).select(
        "user", "credit_score"
    )
    members = assign_groups(ledger, totals).join(wallet_scores, "user")
    group_totals = members.groupBy("group_id", "group_size").agg(
        F.min("credit_score").alias("worst_member_score"),
        *aliased(merge_totals_exprs()),
    )
    scored = score_population(build_features_from_totals(materialize(group_totals)))
    return scored.select(
        "group_id",
        "group_size",
        TRANSACTION_COUNT,
        "credit_score",
        "worst_member_score",
    )


def hops_to_liquidation(ledger: DataFrame) -> DataFrame:
    """Find each wallet's `nearest` liquidated wallet and the shortest-path distance to it in `hops`."""
    is_liquidated = bool_or(col("type") == LIQUIDATION).alias("liquidated")
    wallets = materialize(
        ledger.dropna(subset="user").groupBy("user").agg(is_liquidated)
    )
    sources = wallets.filter("liquidated").select(col("user").alias("node"))
    distances = graph.find_nearest_sources(
        private_links(neighbours(ledger, wallets)), sources
    )
    return wallets.select("user").join(
        distances.withColumnRenamed("node", "user"), "user", "left"
    )


def blend_scores(ledger: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute each wallet's `blended_score`: half its own score plus half its neighbours' mean blended score."""
    scores = materialize(scored.select("user", "credit_score"))
    blended = graph.blend_with_neighbours(
        neighbours(ledger, scores),
        scores.toDF("node", "value"),
        OWN_SCORE_SHARE,
        BLEND_TOLERANCE,
    )
    unclamped_score = coalesce("blended", "credit_score")
    return scores.join(
        blended.withColumnRenamed("node", "user"), "user", "left"
    ).select(
        "user",
        coalesce("degree", lit(0)).alias("neighbours"),
        "credit_score",
        least(greatest(unclamped_score, lit(0)), lit(MAX_SCORE)).alias("blended_score"),
    )
