"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

The 64 bits are split into blocks. Two fingerprints within Hamming distance d differ in at most d blocks,
so for some combination of d free blocks, all remaining blocks match. For each combination, fingerprints
are self-joined on the remaining blocks and candidate pairs are filtered by distance. Identical
fingerprints are deduplicated first. Oversized buckets are recursively split on their free bits, so no
pair is missed and each fingerprint is compared with at most `BUCKET_SIZE` others per bucket.
"""

import string
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerscore.functions.columns import constant_array
from ledgerscore.llm.arrays import Ragged, slices_by_size
from ledgerscore.llm.documents import KEY_TYPE, document_key, keyed_rows, text_or_empty
from ledgerscore.llm.tasks import Batches
from ledgerscore.operators.graph import build_undirected_edges, connected_components
from ledgerscore.operators.skew import HotKeys, salted_join
from ledgerscore.sources.scratch import materialize, materialize_with_metric

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 64

# Number of blocks that must match. At distance 2 they cover 38 bits, so unrelated documents rarely collide.
_FIXED_BLOCKS = 3
_ALL_BITS = -1
_BIT_MASKS = (*(1 << position for position in range(63)), -(1 << 63))
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_BATCH_SIZE = 2**18


def simhash_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (key, fingerprint) for every row, using a bitwise majority vote over the shingles' XXH64 hashes.

    A bit is 1 if it is set in more than half of the hashes. Shingles are space-joined word n-grams with
    A-Z lowercased, weighted by frequency. A text with fewer than `shingle_words` words is a single
    shingle. A null text or one with no words has fingerprint 0.
    """
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = documents.select(
        document_key(),
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
    )
    num_shingles = least(
        size("words"), greatest(size("words") - shingle_words + 1, lit(1))
    )
    hashes = transform(
        F.slice("words", 1, num_shingles),
        lambda first_word, index: xxhash64(
            concat_ws(
                " ",
                first_word,
                *(get("words", index + offset) for offset in range(1, shingle_words)),
            )
        ),
    )
    return words.select("key", hashes.alias("hashes")).mapInArrow(
        _fingerprint_batches, f"key {KEY_TYPE}, fingerprint long"
    )


def _fingerprint_batches(batches: Batches) -> Batches:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    for batch in batches:
        # Add 256 to each row's size to account for its histogram of byte values.
        for row_slice in slices_by_size(
            batch["hashes"].value_lengths().to_numpy() + 256, _HASH_BATCH_SIZE
        ):
            hashes = Ragged.of_lists(batch["hashes"][row_slice])
            bin_offsets = hashes.owners() * 256
            bit_counts = [
                np.bincount(bin_offsets + byte, minlength=256 * len(hashes)).reshape(
                    -1, 256
                )
                @ byte_to_bits
                for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
            ]
            majority = np.packbits(
                2 * np.hstack(bit_counts) > hashes.lengths[:, None], axis=1
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][row_slice],
                    "fingerprint": majority.view(np.int64).ravel(),
                }
            )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return all `fingerprint` pairs (a, b) with a < b and a Hamming distance of at most `max_distance`.

    A pair appears once per bucket that contains both fingerprints.
    """
    bucket_keys = ["free", "fixed"]
    # A bucket with at most max_distance free bits holds at most 2^max_distance fingerprints.
    is_oversized = (col("count") > bucket_size) & (bit_count("free") > max_distance)
    # The number of collected masks is bounded by the number of block combinations, regardless of the data.
    metrics = struct(collect_set(when(is_oversized, col("free"))), F.max("count"))
    distinct = fingerprints.select("fingerprint").distinct()
    pending = distinct.withColumn("free", lit(_ALL_BITS).cast("long"))
    masks = [_ALL_BITS]
    joinable = []
    while masks:
        bucketed = _split_buckets(pending, masks, max_distance)
        sizes, (masks, max_size) = materialize_with_metric(
            bucketed.groupBy(*bucket_keys).count().filter("count > 1"), metrics
        )
        hot_keys = HotKeys.among_counts(sizes, bucket_keys, "count", max_size)
        candidates = materialize(
            salted_join(
                bucketed, sizes, bucket_keys, spread_by="fingerprint", hot=hot_keys
            )
        )
        joinable.append(candidates.filter(~is_oversized))
        pending = candidates.filter(is_oversized)
    bucketed = reduce(DataFrame.union, joinable)
    left, right = (
        bucketed.select(*bucket_keys, col("fingerprint").alias(side)) for side in "ab"
    )
    is_match = (col("a") < col("b")) & (
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )
    return left.join(right, bucket_keys).filter(is_match).select("a", "b")


def _split_buckets(df: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Split each row's `free` bits into blocks and emit one row per combination of blocks left free."""
    submasks = constant_array(
        [_enumerate_free_masks(mask, max_distance) for mask in masks], "array<long>"
    )
    row_submasks = get(
        submasks,
        (array_position(constant_array(masks, "long"), col("free")) - 1).cast("int"),
    )
    exploded = df.select("fingerprint", explode(row_submasks).alias("free"))
    return exploded.withColumn(
        "fixed", col("fingerprint").bitwiseAND(bitwise_not("free"))
    )


def _enumerate_free_masks(mask: int, max_distance: int) -> list[int]:
    bits = [bit for bit in _BIT_MASKS if mask & bit]
    num_blocks = min(len(bits), max_distance + _FIXED_BLOCKS)
    blocks = [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [sum(free_blocks) for free_blocks in combinations(blocks, max_distance)]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    `component_id` is the minimum `doc_id` in the row's connected component. Null texts and texts with no
    words are duplicates of each other. Duplicate rows are preserved. Rows with a null id are grouped
    normally, and a group containing only null ids has a null `component_id`. Extra columns are ignored,
    and empty input produces empty output.
    """
    fingerprints = materialize(
        simhash_fingerprints(documents, shingle_words).select("key.*", "fingerprint")
    )
    members = materialize(_assign_components(fingerprints, max_distance))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = salted_join(
        members.select("fingerprint", "component"),
        component_ids,
        ["component"],
        spread_by="fingerprint",
    )
    grouped = salted_join(fingerprints, labeled, ["fingerprint"], spread_by="doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    fingerprints = materialize(
        simhash_fingerprints(documents, shingle_words).select("key.*", "fingerprint")
    )
    representatives = _get_first_per_group(
        _assign_components(fingerprints, max_distance), "component"
    )
    keys_to_keep = representatives.select(struct("doc_id", "text_hash").alias("key"))
    return (
        keyed_rows(documents)
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the first row per fingerprint, with `component` set to its component's representative fingerprint."""
    edges = materialize(
        build_undirected_edges(find_hamming_pairs(fingerprints, max_distance))
    )
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    members = _get_first_per_group(fingerprints, "fingerprint").join(
        components, "fingerprint", "left"
    )
    return members.withColumn("component", coalesce("component", "fingerprint"))


def _get_first_per_group(df: DataFrame, group_col: str) -> DataFrame:
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    return (
        df.groupBy(group_col)
        .agg(first_row)
        .select(group_col, "first.doc_id", "first.text_hash")
    )
