"""Convert conversations to token ids and loss masks for fine-tuning.

Each text is tokenized separately, and the template markers are inserted between texts as reserved ids
above the vocabulary. As a result, no token crosses a boundary and no text can encode to a marker id.
Markers that occur within a text are also escaped, so the formatted string stays unambiguous for tools
that re-tokenize it.
"""

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerscore.llm.arrays import Ragged, lengths_to_offsets, split_text_batches
from ledgerscore.llm.documents import text_or_empty
from ledgerscore.llm.tasks import Batches
from ledgerscore.llm.tokenizing import create_worker_encoder
from ledgerscore.operators.running import with_row_number

# Longer conversations are split across rows so that no single row or task has to hold all of their turns.
TURNS_PER_ROW = 1_000


class ChatTemplate(NamedTuple):
    """The markers that delimit the turns of a conversation.

    `roles` lists the opening and closing marker for each role. For any other role, the role name is
    written between the first two markers of `other_role`. Markers must be at least two characters long,
    and `escape` must be a single character that does not occur in any marker.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    trained_role: str = "assistant"
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    @property
    def markers(self) -> list[str]:
        """All distinct markers, ordered by reserved id."""
        role_markers = (marker for _, *pair in self.roles for marker in pair)
        return list(dict.fromkeys([self.begin, *role_markers, *self.other_role]))

    def reserved_ids(self, vocabulary_size: int) -> dict[str, int]:
        """Map each marker to its reserved id. The model needs one extra embedding per marker."""
        return {
            marker: token_id
            for token_id, marker in enumerate(self.markers, vocabulary_size)
        }

    def escaped(self, text: Column) -> Column:
        """Insert `escape` after the first character of each marker, and double any existing `escape`."""
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return regexp_replace(
            text,
            "|".join([re.escape(self.escape), *marker_patterns]),
            f"$0\\{self.escape}",
        )

    def unescaped(self, text: str) -> str:
        """Reverse `escaped` and return the original text."""
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    loss_on_closing_marker: bool = False,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to (conv_id, part, text, input_ids, loss_mask).

    The loss mask covers the texts of the trained role, plus their closing markers if
    `loss_on_closing_marker` is set. Each conversation starts at `part` 0 and continues in additional
    parts if it exceeds `turns_per_row`.

    Every input row counts as a turn, including duplicates. Turns are ordered by `turn` with nulls last,
    and ties are broken by role and text. A null text or role is treated as empty, and rows with a null
    `conv_id` form a single conversation. Extra columns are ignored, and empty input gives empty output.
    """
    encoder = create_worker_encoder(
        turns_df.sparkSession, tokenizer_path, specials_as_text=True
    )

    def encode_batches(batches: Batches) -> Batches:
        first_reserved_id = encoder.get().vocabulary_size
        for batch in split_text_batches(batches):
            segments = batch["segments"].flatten()
            ids = encoder.get().encode(segments.field("content")).ending_in(0)
            marker_positions = ids.offsets[1:] - 1
            ids.values[marker_positions] = (
                first_reserved_id + segments.field("marker").to_numpy()
            )
            is_trained = segments.field("trained").to_numpy(zero_copy_only=False)
            mask_deltas = np.zeros(len(ids.values) + 1, np.int8)
            mask_deltas[ids.offsets[:-1][is_trained]] += 1
            mask_deltas[marker_positions[is_trained] + loss_on_closing_marker] -= 1
            row_offsets = ids.offsets[
                lengths_to_offsets(batch["segments"].value_lengths())
            ]
            output = batch.drop_columns("segments")
            output = output.append_column(
                "input_ids", Ragged(ids.values.view(np.int32), row_offsets).as_lists()
            )
            yield output.append_column(
                "loss_mask",
                Ragged(mask_deltas[:-1].cumsum() > 0, row_offsets).as_lists(),
            )

    markers = lit(template.markers)
    rendered = transform(
        "segments",
        lambda segment: concat(segment.content, get(markers, segment.marker)),
    )
    segments_df = _build_segments(turns_df, template, turns_per_row).withColumn(
        "text", array_join(rendered, "")
    )
    schema = "conv_id long, part long, text string, input_ids array<int>, loss_mask array<boolean>"
    return segments_df.mapInArrow(encode_batches, schema)


def _build_segments(
    turns_df: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Return (conv_id, part, segments), where each segment is escaped content followed by a marker."""

    def segment(
        marker: str, content_col: str | None = None, trained: bool = False
    ) -> Column:
        return struct(
            (template.escaped(col(content_col)) if content_col else lit("")).alias(
                "content"
            ),
            lit(template.markers.index(marker)).alias("marker"),
            lit(trained).alias("trained"),
        )

    opening, role_separator, closing = template.other_role
    turn_segments = array(
        segment(opening), segment(role_separator, "role"), segment(closing, "text")
    )
    for role, opening, closing in template.roles:
        role_segments = array(
            segment(opening),
            segment(closing, "text", trained=role == template.trained_role),
        )
        turn_segments = when(col("role") == role, role_segments).otherwise(
            turn_segments
        )
    prefix = F.slice(
        array(segment(template.begin)), 1, (col("position") == 1).cast("int")
    )

    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    cleaned_df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"), "turn", *text_cols
    )
    numbered_df = with_row_number(
        cleaned_df, ["conv_id"], [asc_nulls_last("turn"), "role", "text"], "position"
    )
    by_part = numbered_df.groupBy(
        "conv_id", floor((col("position") - 1) / turns_per_row).alias("part")
    )
    sorted_turns = sort_array(
        collect_list(
            struct("position", concat(prefix, turn_segments).alias("segments"))
        )
    )
    return by_part.agg(flatten(sorted_turns["segments"]).alias("segments"))


def decode_turns(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode the output of `format_conversations` to audit what a model will be trained on.

    The ids and masks are replaced by a `turns` array. Each turn has its `role`, its `text` and the
    `loss_text` covered by the loss mask, all unescaped. With a byte-level tokenizer, the round trip is
    lossless.
    """
    encoder = create_worker_encoder(
        formatted_df.sparkSession, tokenizer_path, specials_as_text=True
    )
    turn_type = pa.struct(dict.fromkeys(["role", "text", "loss_text"], pa.string()))

    def decode_texts(ids: Ragged) -> Iterator[str]:
        return map(template.unescaped, encoder.get().decode(ids))

    def decode_batches(batches: Batches) -> Batches:
        reserved_ids = template.reserved_ids(encoder.get().vocabulary_size)
        role_by_id = {
            reserved_ids[opening]: role for role, opening, _ in template.roles
        }
        for batch in split_text_batches(batches):
            ids, masks = (
                Ragged.of_lists(batch[name]) for name in ("input_ids", "loss_mask")
            )
            is_content = ids.values < reserved_ids[template.begin]
            marker_positions = np.flatnonzero(ids.values > reserved_ids[template.begin])
            segment_tokens = Ragged(ids.values, np.append(0, marker_positions + 1))
            texts = (
                decode_texts(segment_tokens.filter(is_content & mask))
                for mask in (True, masks.values)
            )
            segments = zip(ids.values[marker_positions].tolist(), *texts)
            segment_counts = np.diff(marker_positions.searchsorted(ids.offsets))
            turns = [
                list(_iter_turns(islice(segments, count), role_by_id))
                for count in segment_counts
            ]
            output = batch.drop_columns(["input_ids", "loss_mask"])
            yield output.append_column("turns", pa.array(turns, pa.list_(turn_type)))

    schema = "conv_id long, part long, text string, turns array<struct<role: string, text: string, loss_text: string>>"
    return formatted_df.select(
        "conv_id", "part", "text", "input_ids", "loss_mask"
    ).mapInArrow(decode_batches, schema)


def _iter_turns(
    segments: Iterator[tuple[int, str, str]], role_by_id: dict[int, str]
) -> Iterator[tuple[str, str, str]]:
    """Yield (role, text, loss text) per turn from (marker id, preceding text, preceding loss text) segments."""
    for opening_id, _, _ in segments:
        role = role_by_id[opening_id] if opening_id in role_by_id else next(segments)[1]
        yield role, *next(segments)[1:]
