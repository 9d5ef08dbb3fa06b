"""Tests for bin completion against exhaustive search, and for packed sequences against reference token ids."""

import math
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.llm import jobs
from ledgerscore.llm.bin_completion import best_fit, complete_bins
from ledgerscore.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from ledgerscore.llm.tokenizing import get_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_reference_token_ids


def min_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve_subset(subset: frozenset) -> tuple[int, int]:
        candidates = []
        for last in subset:
            num_bins, load = solve_subset(subset - {last})
            fits = load + lengths[last] <= capacity
            candidates.append(
                (num_bins, load + lengths[last])
                if fits
                else (num_bins + 1, lengths[last])
            )
        return min(candidates, default=(0, capacity))

    return solve_subset(frozenset(range(len(lengths))))[0]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(5, 14), min_size=6, max_size=10)
)
def test_small_cases_are_packed_optimally(lengths):
    bins = complete_bins(lengths, 30)
    assert sorted(length for bin_lengths in bins for length in bin_lengths) == sorted(
        lengths
    )
    assert all(sum(bin_lengths) <= 30 for bin_lengths in bins)
    assert len(bins) == min_bin_count(lengths, 30)


def test_bin_completion_uses_fewer_bins_than_best_fit():
    assert (
        len(best_fit([5, 4, 4, 3, 2, 2], 10)),
        len(complete_bins([5, 4, 4, 3, 2, 2], 10)),
    ) == (3, 2)
    lengths = random.Random(0).choices(range(200, 500), k=1_000)
    assert len(complete_bins(lengths, 1_024)) < len(best_fit(lengths, 1_024))


def expected_pieces(rows: list, capacity: int) -> list[tuple]:
    chunks = []
    for (doc_id, _), token_ids in zip(
        rows, get_reference_token_ids(jobs.BYTE_TOKENIZER, [text for _, text in rows])
    ):
        ids = np.array([*token_ids, 2], "<u4")
        stops = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            chunks.append(
                (doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes())
            )
    return chunks


def collect_contiguous_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_chunks_packs_and_assembles_edge_case_documents(spark):
    chunks_df = chunk_documents(
        documents(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(jobs.BYTE_TOKENIZER),
        256,
        end_id=2,
    )
    packed_df = pack_chunks(chunks_df, 256, group_pieces=7)
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], expected_pieces(EDGE_CASE_ROWS, 256)
    )
    expected = [
        (
            sequence_id,
            [row.doc_id for row in rows],
            [row.length for row in rows],
            b"".join(row.ids for row in rows),
        )
        for sequence_id, rows in collect_contiguous_sequences(packed_rows, 256).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    rows = [(length, "old", "old", "kept") for length in (None, 0, 11, 10, 4, 6)]
    packed_df = pack_chunks(
        spark.createDataFrame(
            rows, "length int, offset string, sequence_id string, group string"
        ),
        10,
    )
    expected = [(None, None), (0, None), (11, None), (10, 0), (6, 0), (4, 6)]
    assert_same_rows(
        packed_df.select("length", "offset", "group"),
        [(*row, "kept") for row in expected],
    )


def test_empty_input_returns_no_sequences(spark):
    assert jobs.plan_sequences(spark, documents(spark, []), "").isEmpty()


def test_job_packs_sample_corpus_near_optimally(spark, sample_data, sample_rows):
    packed_rows = jobs.packed_pieces(spark, sample_data).collect()
    expected = [
        (*row[:4], zlib.crc32(row[4])) for row in expected_pieces(sample_rows, 1_024)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    lengths = [row.length for row in packed_rows]
    sequences = collect_contiguous_sequences(packed_rows, 1_024)
    assert len(sequences) <= min(
        len(best_fit(lengths, 1_024)), 1.01 * math.ceil(sum(lengths) / 1_024)
    )
