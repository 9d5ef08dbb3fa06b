"""Sybil detection: find wallets that one operator runs from a single script to farm credit scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    rint,
    struct,
    when,
    xxhash64,
)

from ledgerscore.functions.columns import explode_rows
from ledgerscore.functions.numbers import is_positive_finite
from ledgerscore.functions.times import HOUR, whole_periods
from ledgerscore.ledger.cleaning import dated_rows
from ledgerscore.operators import graph
from ledgerscore.operators.running import with_row_number
from ledgerscore.operators.similar_sets import (
    find_bucket_pairs,
    common_members,
    find_similar_pairs,
    sketch,
    set_difference_lower_bound,
)
from ledgerscore.operators.skew import HotKeys, salted_join
from ledgerscore.sources.scratch import materialize

MIN_FOOTPRINT = 5
COPYCAT_SIMILARITY = 0.7

# Two related wallets match if they share at least this many actions by both timing and amount, and
# the shared actions make up at least this fraction of the more active wallet's actions.
MIN_SHARED_ACTIONS = 3
MIN_SHARED_PART = 0.4
MIN_RING_SIZE = 3

# Amounts are treated as equal if they round to the same 2% logarithmic bucket.
_AMOUNT_STEP = 1.02
_ASPECTS = ("timing", "amount")
_MATCHES = tuple(f"{aspect}_match" for aspect in _ASPECTS)

# Times and amounts are bucketed on two grids offset by half a bucket, so jitter across a boundary cannot hide a match.
_GRIDS = (0, 1)

# Prefix filtering: extend a wallet's minimum prefix (enough to find each match once) by one token per this many actions.
_ACTIONS_PER_EXTRA_LOOKUP = 16


def similar_wallet_pairs(ledger: DataFrame) -> DataFrame:
    """Find wallet pairs with near-duplicate sets of (hour, type, asset)."""
    wallet_tokens = _actions(ledger).select("user", _action_time_hash()).distinct()
    pairs = find_similar_pairs(
        wallet_tokens.toDF("owner", "token"), COPYCAT_SIMILARITY, MIN_FOOTPRINT
    )
    return pairs.toDF("user_a", "user_b", "similarity")


def detect_rings(ledger: DataFrame, scored: DataFrame) -> DataFrame:
    """Return one row per member of a ring, which is a connected component of matching wallets.

    A match requires three signals, since each alone is common among legitimate wallets: a counterparty
    relationship, activity in the same hours, and the same amounts. `twins` counts a member's matches;
    `timing_match` and `amount_match` are its highest similarity to any of them, from 0 to 1.
    """
    actions = _actions(ledger).select(
        "user", "counterpartyId", "type", "assetSymbol", "timestamp", "amount"
    )
    actions = materialize(actions)
    interactions = actions.filter(col("counterpartyId") != col("user")).select(
        "user", "counterpartyId"
    )
    interactions = materialize(interactions.distinct())
    tokens = materialize(_related_wallet_tokens(actions, interactions))
    token_fingerprint = _fingerprint("aspect", "grid", "token").alias("script")
    wallet_stats = tokens.groupBy("owner").agg(
        *_token_count_aggregates(), token_fingerprint, _sketches()
    )
    wallet_stats = materialize(
        wallet_stats.filter(least(*_ASPECTS) >= MIN_SHARED_ACTIONS)
    )
    peer_interactions = materialize(
        _filter_peer_interactions(interactions, wallet_stats)
    )
    wallet_groups = materialize(
        _group_identical_wallets(peer_interactions, wallet_stats)
    )

    candidates = _shared_counterparty_candidates(
        wallet_groups, peer_interactions, tokens, wallet_stats
    )
    matched_pairs = materialize(
        _matching_pairs(_related_pairs(candidates, interactions), tokens, wallet_stats)
    )
    edges = matched_pairs.select("a", "b").union(wallet_groups.select("user", "leader"))
    components = graph.connected_components(graph.build_undirected_edges(edges))
    members = components.filter(col("size") >= MIN_RING_SIZE).select(
        "component", "size", "node"
    )
    evidence = _aggregate_evidence(
        _shared_counterparty_evidence(matched_pairs, wallet_groups).unionByName(
            _direct_evidence(matched_pairs, wallet_groups)
        ),
        "user",
    )
    return (
        members.toDF("ring_id", "ring_size", "user")
        .join(evidence, "user")
        .join(scored.select("user", "credit_score"), "user")
    )


def _actions(ledger: DataFrame) -> DataFrame:
    return dated_rows(ledger).filter(col("assetSymbol").isNotNull())


def _action_time_hash(grid: int = 0) -> Column:
    hour = whole_periods(col("timestamp") + grid * HOUR // 2, HOUR)
    return xxhash64("type", "assetSymbol", hour)


def _action_amount_hash(grid: int = 0) -> Column:
    amount_bucket = rint(log(_AMOUNT_STEP, "amount") + grid / 2)
    return when(
        is_positive_finite(col("amount")),
        xxhash64("type", "assetSymbol", amount_bucket),
    )


def _related_wallet_tokens(actions: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return action tokens for at least the wallets on either side of an interaction, as no others can match.

    A regular wallet's tokens stay contiguous, so its address compresses well in files and shuffles.
    The few hot keys (wallets too large for one task) bypass the join.
    """
    related_wallets = interactions.select(
        explode(array("user", "counterpartyId")).alias("user")
    ).distinct()
    is_hot = HotKeys.find(actions, ["user"]).holds()
    regular_actions = actions.filter(~is_hot).join(
        related_wallets.hint("merge"), "user", "left_semi"
    )
    return _action_tokens(regular_actions).union(_action_tokens(actions.filter(is_hot)))


def _action_tokens(actions: DataFrame) -> DataFrame:
    """Hash actions into distinct (owner, aspect, grid, token) rows."""
    # Set sizes are bounded: each type and asset yields at most one token per hour or amount bucket.
    token_sets = explode_rows(
        {"aspect": aspect, "grid": grid, "tokens": collect_set(hash_fn(grid))}
        for aspect, hash_fn in zip(_ASPECTS, (_action_time_hash, _action_amount_hash))
        for grid in _GRIDS
    )
    grouped = actions.groupBy("user", "type", "assetSymbol").agg(token_sets)
    return grouped.select(
        col("user").alias("owner"), "aspect", "grid", explode("tokens").alias("token")
    )


def _matches_aspect_and_grid(aspect: str, grid: int) -> Column:
    return (col("aspect") == aspect) & (col("grid") == grid)


def _token_count_aggregates() -> list[Column]:
    """Build one aggregate per aspect that gives the maximum token count across grids."""

    def max_token_count(aspect: str) -> Column:
        return greatest(
            *(count_if(_matches_aspect_and_grid(aspect, grid)) for grid in _GRIDS)
        ).alias(aspect)

    return list(map(max_token_count, _ASPECTS))


def _sketches() -> Column:
    """Build a struct with one token sketch per aspect and grid."""
    sketch_exprs = (
        sketch(when(_matches_aspect_and_grid(aspect, grid), col("token"))).alias(
            f"{aspect}_{grid}"
        )
        for aspect in _ASPECTS
        for grid in _GRIDS
    )
    return struct(*sketch_exprs).alias("sketches")


def _profiles(wallet_stats: DataFrame) -> DataFrame:
    return wallet_stats.select("owner", struct(*_ASPECTS, "sketches").alias("profile"))


def _min_required_overlap(size: Column) -> Column:
    """Return the minimum overlap that a wallet with `size` tokens needs for a match."""
    return greatest(lit(MIN_SHARED_ACTIONS), ceil(size * MIN_SHARED_PART))


def _is_candidate_match() -> Column:
    """Check whether `profile_a` and `profile_b` could match in both aspects, with no false negatives."""
    a, b = col("profile_a"), col("profile_b")

    def overlap_upper_bound(aspect: str, grid: int) -> Column:
        sketch_a, sketch_b = (
            profile["sketches"][f"{aspect}_{grid}"] for profile in (a, b)
        )
        return least(
            a[aspect] - set_difference_lower_bound(sketch_a, sketch_b),
            b[aspect] - set_difference_lower_bound(sketch_b, sketch_a),
        )

    timing_can_match, amount_can_match = (
        greatest(*(overlap_upper_bound(aspect, grid) for grid in _GRIDS))
        >= _min_required_overlap(greatest(a[aspect], b[aspect]))
        for aspect in _ASPECTS
    )
    return timing_can_match & amount_can_match


def _fingerprint(*columns: str) -> Column:
    """Compute an order-independent 128-bit hash of a group's rows, which must be distinct."""
    return concat_ws(
        ":", *(F.hex(bit_xor(xxhash64(lit(seed), *columns))) for seed in range(2))
    )


def _group_identical_wallets(
    interactions: DataFrame, wallet_stats: DataFrame
) -> DataFrame:
    """Group wallets with identical tokens and counterparties, returning (user, timing, leader, copies).

    Wallets in a group match each other and have the same shared-counterparty candidates, so only the
    group's representative (`leader`, its smallest address) is searched.
    """
    counterparty_fingerprints = interactions.groupBy("user").agg(
        _fingerprint("counterpartyId").alias("circle")
    )
    wallets = materialize(
        counterparty_fingerprints.join(
            wallet_stats.withColumnRenamed("owner", "user"), "user"
        )
    )
    group_keys = ["script", "circle"]
    groups = wallets.groupBy(*group_keys).agg(
        F.min("user").alias("leader"), count("*").alias("copies")
    )
    return salted_join(wallets, groups, group_keys, spread_by="user").select(
        "user", "timing", "leader", "copies"
    )


def _group_representatives(wallet_groups: DataFrame) -> DataFrame:
    return wallet_groups.filter(col("user") == col("leader"))


def _shared_counterparty_candidates(
    wallet_groups: DataFrame,
    interactions: DataFrame,
    tokens: DataFrame,
    wallet_stats: DataFrame,
) -> DataFrame:
    """Find pairs of group representatives that share a counterparty and enough of their rarest timing tokens.

    Prefix filtering loses no matches: with tokens sorted rarest first, a pair's rarest shared token
    precedes all its other shared tokens in both wallets. A wallet's suffix (its most frequent tokens,
    too few to form a match alone) can therefore be skipped.

    Chance collisions grow quadratically with a counterparty's wallet count, so profiles prune them
    immediately, before exact comparison. For wallets that saturate their sketches, the collision
    count plus the longer of the two suffixes must still reach the required overlap.
    """
    representatives = _group_representatives(wallet_groups).select(
        col("user").alias("owner"), col("timing").alias("size")
    )
    timing_tokens = tokens.filter(col("aspect") == "timing").drop("aspect")
    representative_tokens = materialize(
        salted_join(timing_tokens, representatives, ["owner"], spread_by="token")
    )
    shared_token_counts = (
        representative_tokens.groupBy("grid", "token").count().filter(col("count") > 1)
    )
    with_counts = materialize(
        salted_join(
            representative_tokens,
            shared_token_counts,
            ["grid", "token"],
            spread_by="owner",
        )
    )
    ranked = with_row_number(
        with_counts, ["owner", "grid"], [-col("count"), "token"], "left"
    )
    prefix_tokens = materialize(
        ranked.filter(col("left") > _suffix_length("size")).drop("count", "left")
    )
    entries = salted_join(
        prefix_tokens,
        interactions.withColumnRenamed("user", "owner"),
        ["owner"],
        spread_by="token",
    )
    blocking_key = xxhash64("counterpartyId", "grid")
    entries = entries.select(
        "owner",
        "size",
        blocking_key.alias("venue"),
        xxhash64(blocking_key, "token").alias("bucket"),
    )
    collisions = find_bucket_pairs(
        materialize(entries), _profiles(wallet_stats), MIN_SHARED_PART
    ).filter(_is_candidate_match())
    collision_counts = collisions.groupBy(
        "a", "b", "size_a", "size_b", "venue_a"
    ).count()
    overlap_upper_bound = col("count") + greatest(
        _suffix_length("size_a"), _suffix_length("size_b")
    )
    return (
        collision_counts.filter(
            overlap_upper_bound >= _min_required_overlap(greatest("size_a", "size_b"))
        )
        .select("a", "b")
        .distinct()
    )


def _suffix_length(size: str) -> Column:
    """Return how many of a wallet's most frequent tokens the prefix filter skips."""
    return (
        _min_required_overlap(col(size))
        - 1
        - floor(col(size) / _ACTIONS_PER_EXTRA_LOOKUP)
    )


def _canonical_pair(one: str, other: str) -> tuple[Column, Column]:
    return least(one, other).alias("a"), greatest(one, other).alias("b")


def _related_pairs(candidates: DataFrame, interactions: DataFrame) -> DataFrame:
    """Union and deduplicate shared-counterparty candidates (flagged `siblings`) and direct wallet-counterparty pairs."""
    direct = interactions.select(
        *_canonical_pair("user", "counterpartyId"), lit(False).alias("siblings")
    )
    pairs = direct.unionByName(candidates.withColumn("siblings", lit(True)))
    return materialize(pairs.groupBy("a", "b").agg(F.max("siblings").alias("siblings")))


def _matching_pairs(
    pairs: DataFrame, tokens: DataFrame, wallet_stats: DataFrame
) -> DataFrame:
    """Return the pairs that match on both timing and amount, with a similarity score for each aspect."""
    candidates = materialize(_filter_similar_profiles(pairs, wallet_stats))
    overlaps = (
        common_members(candidates, tokens)
        .groupBy(*candidates.columns)
        .agg(*_token_count_aggregates())
    )
    similarities = [
        (col(aspect) / col(f"most_{aspect}")).alias(f"{aspect}_match")
        for aspect in _ASPECTS
    ]
    is_match = (least(*_ASPECTS) >= MIN_SHARED_ACTIONS) & (
        least(*similarities) >= MIN_SHARED_PART
    )
    return overlaps.filter(is_match).select("a", "b", "siblings", *similarities)


def _shared_counterparty_evidence(
    twins: DataFrame, wallet_groups: DataFrame
) -> DataFrame:
    """Aggregate each wallet's shared-counterparty matches, from its own group and the groups its representative matches."""
    group_sizes = _group_representatives(wallet_groups).select(
        "leader", col("copies").alias("twins")
    )
    both_directions = explode_rows(
        [
            {"leader": col("a"), "other": col("b")},
            {"leader": col("b"), "other": col("a")},
        ]
    )
    pairs = twins.filter("siblings").select(both_directions, *_MATCHES)
    cross_group = salted_join(
        pairs, group_sizes.toDF("other", "twins"), ["other"], spread_by="leader"
    ).drop("other")
    within_group = group_sizes.withColumns(
        {"twins": col("twins") - 1, **dict.fromkeys(_MATCHES, lit(1.0))}
    )
    per_group = _aggregate_evidence(
        cross_group.unionByName(within_group.filter(col("twins") > 0)), "leader"
    )
    return salted_join(
        wallet_groups.select("user", "leader"), per_group, ["leader"], spread_by="user"
    ).drop("leader")


def _direct_evidence(twins: DataFrame, wallet_groups: DataFrame) -> DataFrame:
    """Return one row per wallet and direct match, excluding pairs already counted as shared-counterparty matches."""
    direct = twins.filter(~col("siblings")).withColumnsRenamed(
        {"a": "one", "b": "other"}
    )
    for side, other_side in (("one", "other"), ("other", "one")):
        representatives = wallet_groups.select("user", "leader").toDF(
            side, f"{side}_leader"
        )
        direct = salted_join(
            direct, representatives, [side], spread_by=other_side, how="left"
        )
        direct = direct.withColumn(f"{side}_leader", coalesce(f"{side}_leader", side))
    direct = direct.select(
        "one", "other", *_MATCHES, *_canonical_pair("one_leader", "other_leader")
    )
    direct = materialize(direct.filter(col("a") != col("b")))
    direct_only = salted_join(
        direct,
        twins.filter("siblings").select("a", "b"),
        ["a", "b"],
        "one",
        "left_anti",
    )
    return direct_only.select(
        explode(array("one", "other")).alias("user"), lit(1).alias("twins"), *_MATCHES
    )


def _aggregate_evidence(evidence: DataFrame, key: str) -> DataFrame:
    return evidence.groupBy(key).agg(
        F.sum("twins").alias("twins"), *(F.max(name).alias(name) for name in _MATCHES)
    )


def _filter_peer_interactions(
    interactions: DataFrame, wallet_stats: DataFrame
) -> DataFrame:
    """Keep interactions whose counterparty is shared by another wallet with a similar token count.

    This drops service wallets that have no peer of similar size. Any two token counts close enough
    to match fall in the same size bucket on at least one grid.
    """
    log_size = log(MIN_SHARED_PART**-2, "timing")
    size_buckets = explode(
        array(*(struct(lit(grid), floor(log_size + grid / 2)) for grid in _GRIDS))
    )
    wallets = wallet_stats.select(
        col("owner").alias("user"), size_buckets.alias("size_class")
    )
    bucketed = materialize(
        salted_join(interactions, wallets, ["user"], spread_by="counterpartyId")
    )
    return (
        _filter_shared_keys(bucketed, ["counterpartyId", "size_class"])
        .select(*interactions.columns)
        .distinct()
    )


def _filter_shared_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    shared_keys = rows.groupBy(*keys).count().filter(col("count") > 1).drop("count")
    return salted_join(rows, shared_keys, keys, spread_by="user")


def _filter_similar_profiles(pairs: DataFrame, wallet_stats: DataFrame) -> DataFrame:
    """Keep pairs whose profiles could match, so high-volume service wallets are pruned before exact comparison."""
    for side, other_side in (("a", "b"), ("b", "a")):
        pairs = salted_join(
            pairs,
            _profiles(wallet_stats).toDF(side, f"profile_{side}"),
            [side],
            spread_by=other_side,
        )
    max_counts = {
        f"most_{aspect}": greatest(f"profile_a.{aspect}", f"profile_b.{aspect}")
        for aspect in _ASPECTS
    }
    return (
        pairs.filter(_is_candidate_match())
        .withColumns(max_counts)
        .drop("profile_a", "profile_b")
    )
