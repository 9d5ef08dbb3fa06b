"""Lossless round-trip tests for Re-Pair grammars and token files, covering full and random-access reads."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from ledgerscore.llm import jobs
from ledgerscore.llm.grammar import compress
from ledgerscore.llm.token_files import (
    read_token_files,
    read_token_span,
    write_token_files,
)
from ledgerscore.llm.tokenizing import get_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_reference_token_ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 30)),
        max_size=20,
    ),
    st.data(),
)
def test_grammar_extracts_any_span(runs, data):
    ids = [token for phrase, repeats in runs for token in phrase * repeats]
    grammar = compress(np.array(ids, np.uint32))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_repeated_sequences_compress_into_nested_rules():
    passage = np.random.default_rng(0).integers(200_000, size=300, dtype=np.uint32)
    for ids in (np.tile(passage, 100), np.full(30_000, 7, np.uint32)):
        grammar = compress(ids)
        assert len(grammar.symbols) + 3 * len(grammar.rules) < len(ids) / 15
        assert grammar.rule_lengths.max() >= 100
        assert (grammar.extract(0, len(ids)) == ids).all()


def decode_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


def test_edge_case_documents_round_trip_in_order_for_full_and_span_reads(
    spark, tmp_path
):
    path = str(tmp_path / "tokens")
    tokenizer_path = get_tokenizer_path(jobs.WORD_TOKENIZER)
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        tokenizer_path,
        path,
        end_id=2,
        shard_text_bytes=1_500,
    )
    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    reference_ids = get_reference_token_ids(
        jobs.WORD_TOKENIZER, [text for _, text in EDGE_CASE_ROWS]
    )
    expected = [
        (doc_id, [*token_ids, 2])
        for (doc_id, _), token_ids in zip(EDGE_CASE_ROWS, reference_ids)
    ]
    assert_same_rows(
        [(row.doc_id, decode_token_ids(row.ids)) for row in actual], expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    stream = decode_token_ids(b"".join(row.ids for row in actual))
    for start, stop in [
        (5, 6),
        (100, 30_000),
        (len(stream) - 3, len(stream) + 9),
        (40, 40),
    ]:
        span_rows = sorted(read_token_span(spark, path, start, stop).collect())
        assert (
            decode_token_ids(b"".join(row.ids for row in span_rows))
            == stream[start:stop]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, EDGE_CASE_ROWS), tokenizer_path, path, end_id=2
        )


def test_empty_input_writes_empty_token_stream(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        get_tokenizer_path(jobs.WORD_TOKENIZER),
        str(tmp_path),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_job_assigns_document_offsets_across_multiple_files(
    spark, sample_data, sample_rows, unmerged_partitions
):
    reference_ids = [
        [*token_ids, 2]
        for token_ids in get_reference_token_ids(
            jobs.WORD_TOKENIZER, [text for _, text in sample_rows]
        )
    ]
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), token_ids, start in zip(
            sample_rows, reference_ids, accumulate(map(len, reference_ids), initial=0)
        )
    ]
    assert_same_rows(jobs.stored_token_ids(spark, sample_data), expected)
