"""Set similarity join over distinct (owner, token) rows with 64-bit tokens.

Identical sets are deduplicated by fingerprint (`kind`). MinHash LSH selects candidate pairs that
match in at least one band, and each candidate is then verified exactly. No set is ever collected
into a single row.
"""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from ledgerscore.operators.running import with_row_number
from ledgerscore.operators.skew import HotKeys, salted_join
from ledgerscore.sources.scratch import materialize

# Sets match in at least one band with probability 99.86% at similarity 0.7, and nearly 100% at 0.8.
BANDS = 24
HASHES_PER_BAND = 4

# Buckets with more distinct sets than this fall back to prefix filtering on rare tokens.
MAX_SETS_PER_BUCKET = 200

# Maximum rows per key that one task pairs with the other side of a many-to-many join.
_TILE_ROWS = 200

# Number of 64-bit words per sketch. A sketch distinguishes sets with up to about one token per four bits.
_SKETCH_WORDS = 4


def find_similar_pairs(
    members: DataFrame,
    threshold: float,
    min_size: int,
    max_sets_per_bucket: int = MAX_SETS_PER_BUCKET,
) -> DataFrame:
    """Return (a, b, similarity) for owners a < b whose sets have Jaccard similarity >= `threshold`.

    Sets smaller than `min_size` are excluded. Identical sets are always found, and the LSH bands are
    tuned for thresholds of 0.7 and above.
    """
    # Cluster rows by owner so each wide signature is shuffled once rather than once per task.
    members = materialize(members.orderBy("owner", "token"))
    owners = materialize(_compute_signatures(members).filter(col("size") >= min_size))
    distinct_sets = materialize(
        owners.groupBy("kind", "size").agg(
            F.min("owner").alias("owner"),
            count("*").alias("copies"),
            any_value("buckets").alias("buckets"),
        )
    )
    candidates = materialize(
        _generate_candidate_pairs(
            members, distinct_sets, threshold, max_sets_per_bucket
        )
    )
    similar_pairs = _compute_jaccard(candidates, members).filter(
        col("similarity") >= threshold
    )
    identical_pairs = distinct_sets.filter(col("copies") > 1).select(
        "owner", "owner", lit(1.0)
    )
    pairs = materialize(similar_pairs.union(identical_pairs))
    for side in ("a", "b"):
        pairs = _expand_duplicate_sets(pairs, side, distinct_sets, owners)
    a, b = col("copy_a"), col("copy_b")
    return pairs.filter((col("a") != col("b")) | (a < b)).select(
        least(a, b).alias("a"), greatest(a, b).alias("b"), "similarity"
    )


def common_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of owners (a, b) to one row per member in the intersection of their sets."""
    paired_owners = materialize(
        pairs.select(explode(array("a", "b")).alias("owner")).distinct()
    )
    paired_members = salted_join(
        members, paired_owners, ["owner"], spread_by="token", how="left_semi"
    )
    members_a, members_b = (
        paired_members.withColumnRenamed("owner", side) for side in ("a", "b")
    )
    expanded_pairs = salted_join(pairs, members_a, ["a"], spread_by="b")
    return salted_join(
        expanded_pairs,
        members_b,
        members_b.columns,
        spread_by="a",
        hot=HotKeys.find(pairs, ["b"]),
    )


def find_bucket_pairs(
    entries: DataFrame, owners: DataFrame, threshold: float
) -> DataFrame:
    """Return owner pairs a < b with a size ratio of at least `threshold`, once per shared bucket.

    `entries` holds (owner, size, bucket), and `owners` has one row per `owner`. Additional columns from
    both are included as `<name>_a` and `<name>_b`. Filters on them are pushed into the join, dropping
    pairs before they are shuffled.
    """
    enriched = salted_join(
        _drop_singleton_buckets(entries), owners, ["owner"], spread_by="bucket"
    )
    return _tiled_self_join(enriched, threshold).drop("tile")


def sketch(token: Column) -> Column:
    """Aggregate tokens into a fixed-size bitmap in which each non-null token sets one bit."""
    word_index = pmod(shiftright(token, 6), _SKETCH_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(token, 64).cast("int")
    )
    return array(
        *(
            bit_or(when(word_index == i, bit_mask).otherwise(0))
            for i in range(_SKETCH_WORDS)
        )
    )


def set_difference_lower_bound(left: Column, right: Column) -> Column:
    """Given two sketches, return a lower bound on the number of tokens in `left` but not in `right`."""
    return sum(
        bit_count(left[i].bitwiseAND(bitwise_not(right[i])))
        for i in range(_SKETCH_WORDS)
    )


def _compute_signatures(members: DataFrame) -> DataFrame:
    """Compute each owner's set `size`, 128-bit fingerprint (`kind`) and LSH bucket for every band."""
    rng = random.Random(0)

    def hash_band() -> Column:
        min_hashes = (
            f"min(xxhash64(token ^ {rng.getrandbits(63)}))"
            for _ in range(HASHES_PER_BAND)
        )
        return expr(f"xxhash64({', '.join(min_hashes)})")

    return members.groupBy("owner").agg(
        count("*").alias("size"),
        concat_ws(
            ":", F.hex(bit_xor("token")), F.hex(bit_xor(xxhash64("token")))
        ).alias("kind"),
        array(*(hash_band() for _ in range(BANDS))).alias("buckets"),
    )


def _generate_candidate_pairs(
    members: DataFrame,
    distinct_sets: DataFrame,
    threshold: float,
    max_sets_per_bucket: int,
) -> DataFrame:
    entries = _drop_singleton_buckets(
        distinct_sets.select("owner", "size", explode("buckets").alias("bucket"))
    )
    is_oversized = col("crowd") > max_sets_per_bucket
    oversized = entries.filter(is_oversized)
    if not oversized.isEmpty():
        prefix_entries = _build_prefix_buckets(
            members, oversized.select("owner", "size").distinct(), threshold
        )
        entries = entries.filter(~is_oversized).unionByName(
            _drop_singleton_buckets(materialize(prefix_entries))
        )
    candidates = _tiled_self_join(entries, threshold)
    return candidates.select(
        "a", "b", (col("size_a") + col("size_b")).alias("sizes")
    ).distinct()


def _tiled_self_join(entries: DataFrame, threshold: float) -> DataFrame:
    num_tiles = ceil(col("crowd") / _TILE_ROWS)
    payload_cols = entries.drop("bucket", "crowd", "owner").columns

    def build_join_side(side: str, tile: Column) -> DataFrame:
        projected = entries.select("bucket", tile, "owner", *payload_cols)
        return projected.toDF(
            "bucket", "tile", side, *(f"{name}_{side}" for name in payload_cols)
        )

    joined = build_join_side("a", _assign_tile("owner", num_tiles)).join(
        build_join_side("b", _explode_tiles(num_tiles)), ["bucket", "tile"]
    )
    max_similarity = least("size_a", "size_b") / greatest("size_a", "size_b")
    return joined.filter((col("a") < col("b")) & (max_similarity >= threshold))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with a single entry and add the bucket size as `crowd`."""
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    return materialize(
        salted_join(entries, bucket_sizes, ["bucket"], spread_by="owner")
    )


def _build_prefix_buckets(
    members: DataFrame, owners: DataFrame, threshold: float
) -> DataFrame:
    """Bucket each owner by enough of its rarest tokens that any two similar sets must share a bucket.

    Oversized buckets are caused by frequent tokens. Prefix filtering skips those with no false
    negatives, since a set can lack at most a fraction 1 - threshold of a similar set's tokens.
    """
    owner_tokens = materialize(
        salted_join(members, owners, ["owner"], spread_by="token")
    )
    with_frequency = salted_join(
        owner_tokens,
        owner_tokens.groupBy("token").count(),
        ["token"],
        spread_by="owner",
    )
    ranked = with_row_number(
        materialize(with_frequency), ["owner"], ["count", "token"], "rarity"
    )
    in_prefix = (col("size") - col("rarity") + 1) / col("size") >= threshold
    return ranked.filter(in_prefix).select(
        "owner", "size", col("token").alias("bucket")
    )


def _compute_jaccard(candidates: DataFrame, members: DataFrame) -> DataFrame:
    jaccard = count("*") / (col("sizes") - count("*"))
    intersections = common_members(candidates, members).groupBy("a", "b", "sizes")
    return intersections.agg(jaccard.alias("similarity")).drop("sizes")


def _expand_duplicate_sets(
    pairs: DataFrame, side: str, distinct_sets: DataFrame, owners: DataFrame
) -> DataFrame:
    """Expand each pair to one row per owner of the deduplicated set on the given `side`."""
    num_tiles = ceil(col("copies") / _TILE_ROWS)
    tile_counts = distinct_sets.select(
        "kind", col("owner").alias(side), num_tiles.alias("tiles")
    )
    tiled_owners = salted_join(owners, tile_counts, ["kind"], spread_by="owner").select(
        side, _assign_tile("owner", col("tiles")), col("owner").alias(f"copy_{side}")
    )
    replicated_pairs = pairs.join(tile_counts.drop("kind"), side).select(
        "*", _explode_tiles(col("tiles"))
    )
    return replicated_pairs.join(tiled_owners, [side, "tile"]).drop("tile", "tiles")


def _assign_tile(hash_col: str, num_tiles: Column) -> Column:
    return pmod(xxhash64(hash_col), num_tiles).alias("tile")


def _explode_tiles(num_tiles: Column) -> Column:
    return explode(sequence(lit(0), num_tiles - 1)).alias("tile")
