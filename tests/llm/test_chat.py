"""Tests for chat formatting: exact token ids, loss masks and round trips. All turns are synthetic."""

import random

import pyarrow as pa
import pytest

from ledgerscore.llm import jobs
from ledgerscore.llm.chat import ChatTemplate, format_conversations, decode_turns
from ledgerscore.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PIECE_TOKENIZER,
    get_reference_token_ids,
    with_clashing_columns,
)

TEMPLATE = ChatTemplate()
RESERVED_TOKEN_IDS = {
    marker: token_id for token_id, marker in enumerate(TEMPLATE.markers, 50_257)
}
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def formatted(
    spark, rows: list[tuple], tokenizer: str = jobs.BYTE_TOKENIZER, **options
):
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    turns_df = with_clashing_columns(spark.createDataFrame(table))
    return format_conversations(turns_df, get_tokenizer_path(tokenizer), **options)


def decode_conversations(
    formatted_df, tokenizer: str = jobs.BYTE_TOKENIZER
) -> dict[int | None, list[tuple]]:
    conversations = {}
    for row in sorted(
        decode_turns(formatted_df, get_tokenizer_path(tokenizer)).collect(),
        key=lambda row: row.part,
    ):
        conversations.setdefault(row.conv_id, []).extend(map(tuple, row.turns))
    return conversations


@pytest.mark.parametrize("on_marker", [False, True])
def test_inserts_reserved_ids_between_separately_encoded_texts(spark, on_marker):
    rows = [(1, 2, "assistant", " Four."), (1, 1, "user", "Two and two? ")]
    rows += [(1, 3, "tool", "4"), (1, 4, "assistant", "")]
    (actual,) = formatted(spark, rows, loss_on_closing_marker=on_marker).collect()
    segments = [
        "<s>",
        "[INST]",
        "Two and two? ",
        "[/INST]",
        "[REPLY]",
        " Four.",
        "</s>",
    ]
    segments += ["[ROLE]", "tool", "[TURN]", "4", "[/TURN]", "[REPLY]", "</s>"]
    expected = [
        (token, segment == " Four." or (on_marker and segment == "</s>"))
        for segment, ids in zip(
            segments, get_reference_token_ids(jobs.BYTE_TOKENIZER, segments)
        )
        for token in (
            [RESERVED_TOKEN_IDS[segment]] if segment in RESERVED_TOKEN_IDS else ids
        )
    ]
    assert actual.text == "".join(segments)
    assert list(zip(actual.input_ids, actual.loss_mask, strict=True)) == expected


def test_texts_round_trip_without_marker_injection(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.markers,
        TEMPLATE.escape,
        *"<[/\\$\n",
        "s>",
        "INST]",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)),
    ]
    roles = ["system", "user", "assistant", "assistant", None, "[TURN]assistant"]
    rows = [
        (turn // 7, turn, rng.choice(roles), text) for turn, text in enumerate(texts)
    ]
    formatted_df = formatted(spark, rows)
    for row in formatted_df.collect():
        assert 50_256 not in row.input_ids
        assert all(
            row.text.count(marker) == row.input_ids.count(token_id)
            for marker, token_id in RESERVED_TOKEN_IDS.items()
        )
    expected = {}
    for conv_id, _, role, text in rows:
        expected.setdefault(conv_id, []).append(
            (role or "", text or "", (text or "") * (role == "assistant"))
        )
    assert decode_conversations(formatted_df) == expected


def test_marker_ids_start_after_sentencepiece_vocabulary(spark):
    formatted_df = formatted(
        spark,
        [(1, 0, "user", ""), (1, 1, "assistant", " Yes, </s> 日本 ")],
        PIECE_TOKENIZER,
    )
    assert formatted_df.first().input_ids[0] == 32_000
    assert decode_conversations(formatted_df, PIECE_TOKENIZER) == {
        1: [("user", "", ""), ("assistant", *[" Yes, </s> 日本 "] * 2)]
    }


def test_handles_ties_and_nulls_and_splits_long_conversations(spark, as_on_a_cluster):
    tied_rows = [
        (None, 0, "assistant", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, None, "system", "c"),
    ]
    long_conversation = [(1, turn, "user", str(turn)) for turn in range(100)]
    formatted_df = formatted(
        spark, (tied_rows + long_conversation)[::-1], turns_per_row=8
    )
    assert sorted(
        (row.part, row.text.count("<s>"))
        for row in formatted_df.collect()
        if row.conv_id
    ) == [(part, int(part == 0)) for part in range(13)]
    actual = {
        conv_id: [turn[:2] for turn in turns]
        for conv_id, turns in decode_conversations(formatted_df).items()
    }
    assert actual == {
        None: [row[2:] for row in tied_rows],
        1: [row[2:] for row in long_conversation],
    }


def test_empty_input_returns_no_conversations(spark):
    assert decode_conversations(formatted(spark, [])) == {}
