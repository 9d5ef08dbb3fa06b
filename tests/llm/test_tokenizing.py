"""Test the cached encoder and token counts against the tokenizer library's output on unsplit texts."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.llm import jobs, token_counts
from ledgerscore.llm.arrays import Ragged
from ledgerscore.llm.token_counts import count_tokens, get_frequent_word_lengths
from ledgerscore.llm.tokenizing import (
    Encoder,
    SentencePieceEncoder,
    WordTable,
    get_tokenizer_path,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PIECE_TOKENIZER,
    documents,
    get_reference_token_ids,
    get_physical_plan,
    generate_prose,
)

TOKENIZERS = [jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER]
WHITE_SPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
FRAGMENTS = [*WHITE_SPACE, *"aZé.,'|<=!1Σİ̸́᠎​", " ", " ", "'s", "'ll", "<|endoftext|>"]


@cache
def small_cache_encoder(name: str) -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_text(), cache_bytes=5_000)


@cache
def small_cache_piece_encoder() -> SentencePieceEncoder:
    return SentencePieceEncoder(
        Path(get_tokenizer_path(PIECE_TOKENIZER)).read_bytes(), cache_bytes=5_000
    )


def assert_matches_reference_tokenizer(encoder: Encoder, texts: list[str]) -> None:
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string())).as_lists().to_pylist() == expected
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
            "".join
        )
    )
)
def test_word_splitting_preserves_token_ids(name, texts):
    assert_matches_reference_tokenizer(small_cache_encoder(name), texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_consecutive_whitespace_is_not_split(name):
    texts = [
        f"{prefix}{space}{ascii_space} b"
        for space in WHITE_SPACE
        for ascii_space in " \n"
        for prefix in ("", "a")
    ]
    assert_matches_reference_tokenizer(small_cache_encoder(name), texts)


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.sampled_from([*"   ▁aж語", "</s>"])
        ).map("".join)
    )
)
def test_splitting_on_spaces_preserves_sentencepiece_ids(texts):
    encoder = small_cache_piece_encoder()
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.as_lists().to_pylist() == list(map(encoder.processor.encode, texts))
    assert encoder.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_sentencepiece_encoder_splits_text_into_words():
    word_indices, words = small_cache_piece_encoder().split(
        pa.array(["да да  one", "", " one да "])
    )
    assert words.cast(pa.large_string()).to_pylist() == ["да", " one", "да "]
    assert word_indices.as_lists().to_pylist() == [[0, 0, 1], [], [1, 2]]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_unicode_words_match_reference_tokenizer(name):
    letters = list(filter(str.isalpha, map(chr, range(0x1200))))
    random_words = map(
        "".join, np.random.default_rng(0).choice(letters[:1_100], (5_000, 4))
    )
    assert_matches_reference_tokenizer(
        small_cache_encoder(name),
        [f" {word}" for word in [*letters, *random_words, "ΟΔΟΣ"]],
    )


def test_added_token_is_matched_inside_word():
    definition = json.loads(Path(get_tokenizer_path(jobs.BYTE_TOKENIZER)).read_text())
    added_token = {
        "id": 50_257,
        "content": "zorb",
        "special": False,
        "normalized": False,
    }
    definition["added_tokens"].append(definition["added_tokens"][0] | added_token)
    encoder = Encoder(json.dumps(definition))
    assert_matches_reference_tokenizer(encoder, ["an abzorbing tale"])
    assert 50_257 in encoder.encode(pa.array(["an abzorbing tale"])).values


def test_unsupported_pre_tokenizer_falls_back_to_unsplit_text():
    definition = json.loads(Path(get_tokenizer_path(jobs.BYTE_TOKENIZER)).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        Encoder(json.dumps(definition)), ["one, two.\nthree", ""]
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_decode_matches_reference_including_partial_characters(name):
    encoder = small_cache_encoder(name)
    rng = np.random.default_rng(0)
    shuffled_ids = rng.permutation(encoder.tokenizer.get_vocab_size())
    rows = [
        [],
        *(
            row.tolist()
            for row in [
                *np.array_split(shuffled_ids, 5_000),
                *rng.integers(256, size=(2_000, 6)),
            ]
        ),
    ]
    expected = encoder.tokenizer.decode_batch(rows, skip_special_tokens=False)
    assert encoder.decode(Ragged.of_rows(rows, np.int32)) == expected


def test_word_table_finds_added_words_after_resize():
    words = pa.array(
        [str(number).encode() for number in range(5_000)], pa.large_binary()
    )
    table = WordTable()
    for start, stop in [(0, 0), (0, 1), (1, 700), (700, 710), (710, 4_000)]:
        assert table.add(words[start:stop]).tolist() == list(range(start, stop))
        assert (
            table.find(words) == np.where(np.arange(5_000) < stop, np.arange(5_000), -1)
        ).all()


def expected_counts(name: str, rows: list) -> list[tuple]:
    ids = get_reference_token_ids(name, [text for _, text in rows])
    return [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(rows, ids)
    ]


@pytest.mark.parametrize(
    "name, table_size",
    [(jobs.WORD_TOKENIZER, 50), (jobs.BYTE_TOKENIZER, 10**5), (PIECE_TOKENIZER, 500)],
)
def test_counts_are_exact_for_any_frequent_word_table_size(spark, name, table_size):
    corpus = documents(spark, EDGE_CASE_ROWS)
    path = get_tokenizer_path(name)
    counts = count_tokens(
        corpus, path, get_frequent_word_lengths(corpus, path, table_size)
    )
    assert "Exchange" not in get_physical_plan(counts)
    assert_same_rows(counts, expected_counts(name, EDGE_CASE_ROWS))


def test_frequent_word_table_holds_top_words_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_TALLIES_PER_MERGE", 2)
    corpus = documents(
        spark,
        [
            (seed, generate_prose(seed) + " the xylophonically" * 50)
            for seed in range(9)
        ],
    )
    frequent_words = get_frequent_word_lengths(
        corpus, get_tokenizer_path(jobs.WORD_TOKENIZER), size=2
    ).sort_by("word")
    lengths = list(
        map(
            len, get_reference_token_ids(jobs.WORD_TOKENIZER, ["the", "xylophonically"])
        )
    )
    assert frequent_words.to_pydict() == {
        "word": [b" the", b" xylophonically"],
        "length": lengths,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_count_tokens_handles_empty_and_null_input(spark, rows):
    counts = count_tokens(
        documents(spark, rows), get_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    assert_same_rows(counts, [(doc_id, 0, 0) for doc_id, _ in rows])


def test_job_counts_tokens_in_sample_corpus(spark, sample_data, sample_rows):
    expected = [
        (*row, row[2] > 2_048)
        for row in expected_counts(jobs.WORD_TOKENIZER, sample_rows)
    ]
    assert_same_rows(jobs.token_counts(spark, sample_data), expected)
