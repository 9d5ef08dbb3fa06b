"""Tests for SimHash grouping against a bit-by-bit reference hash and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerscore.llm import jobs
from ledgerscore.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    generate_prose,
)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def brute_force_groups(rows: list) -> list[tuple]:
    hashes = [simhash(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (hashes[a] ^ hashes[b]).bit_count() <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_doc_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, fingerprint, group_id)
        for (doc_id, _), fingerprint, group_id in zip(rows, hashes, min_doc_ids)
    ]


@pytest.mark.parametrize("distance, bucket_size", [(2, 3), (3, 64), (0, 64)])
def test_finds_all_pairs_when_oversized_buckets_are_split(spark, distance, bucket_size):
    rng = random.Random(distance)
    base_hash = rng.getrandbits(64)
    bits = [0, 1, 5, 10, 15, 25, 26, 31, 50, 62, 63]
    fingerprints = {
        to_signed_int64(
            base_hash ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
        )
        for _ in range(150)
    }
    pairs = combinations(sorted(fingerprints), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints] * 2, "fingerprint long"
    )
    assert_same_rows(
        find_hamming_pairs(fingerprints_df, distance, bucket_size).distinct(), expected
    )


NEAR_DUPLICATES = [(100 + i, f"{generate_prose(9, 3_000)} extra{i}") for i in range(30)]


def test_groups_edge_case_documents_and_many_duplicates(spark, as_on_a_cluster):
    rows = [
        *EDGE_CASE_ROWS,
        *NEAR_DUPLICATES,
        *((200 + i, generate_prose(8).upper()) for i in range(60)),
        (None, generate_prose(8)),
    ]
    expected = [
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(rows)
    ]
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 100})
        > 1
    )
    assert_same_rows(near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(
    spark, as_on_a_cluster, capsys
):
    expected = [
        (1, None),
        (5, generate_prose(1)),
        (6, generate_prose(2)),
        (6, generate_prose(3)),
        (None, generate_prose(4)),
        NEAR_DUPLICATES[0],
    ]
    duplicates = [
        (2, ""),
        (5, generate_prose(1)),
        (None, generate_prose(2)),
        (None, generate_prose(4)),
        *NEAR_DUPLICATES[1:],
    ]
    corpus_df = documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(corpus_df)
    deduplicated_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput \S+ \[key#\d+, ", capsys.readouterr().out))
        == 1
    )
    assert_same_rows(assert_columns_untouched(deduplicated_df, corpus_df), expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_groups_on_sample_corpus(
    spark, sample_data, sample_rows
):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(sample_rows)
    ]
    assert_same_rows(jobs.near_duplicates(spark, sample_data), expected)
