"""Pack documents into training sequences without splitting those that fit (Ding et al., 2024).

Documents are tokenized and chunked without a shuffle. Chunks that fill a sequence need no packing. The rest
are hash-partitioned into groups of bounded size, and each group is packed by bin completion.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerscore.llm.arrays import Ragged, lengths_to_offsets, split_text_batches
from ledgerscore.llm.bin_completion import complete_bins
from ledgerscore.llm.documents import select_id_and_text
from ledgerscore.llm.tasks import Batches
from ledgerscore.llm.tokenizing import create_worker_encoder
from ledgerscore.sources.scratch import materialize

# Each group can end with one partially filled sequence, about one in 20,000 sequences at this group size.
CHUNKS_PER_GROUP = 50_000


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and return its chunks as (doc_id, piece, start, length, ids).

    Only documents longer than `capacity` are split. The first chunk holds the remainder, so all others
    are full. `start` is the chunk's token offset in the document, and `ids` holds little-endian unsigned
    32-bit integers. A null or empty text produces only `end_id`. Duplicate rows and null ids are chunked
    normally, extra columns are ignored, and empty input produces empty output.
    """
    encoder = create_worker_encoder(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            ids = encoder.get().encode(batch["text"]).ending_in(end_id)
            chunk_counts = -(-ids.lengths // capacity)
            doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            )
            starts = np.maximum(
                ids.lengths[doc_indices]
                - (chunk_counts[doc_indices] - chunk_indices) * capacity,
                0,
            )
            chunks = Ragged(
                ids.values,
                np.append(ids.offsets[doc_indices] + starts, len(ids.values)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": starts,
                    "length": chunks.lengths,
                    "ids": chunks.as_bytes().cast(pa.binary()),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, group_pieces: int = CHUNKS_PER_GROUP
) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` and an `offset` and aiming for the fewest sequences.

    Chunks in a sequence are contiguous from offset 0, longest first. Every row, including duplicates, is
    assigned once and keeps its other columns; existing `sequence_id` and `offset` columns are replaced.
    Sequence ids are arbitrary. Both columns are null when `length` is not between 1 and `capacity`.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    # Each chunk starts in its own sequence. Materialize the ids so they stay stable across task retries.
    initial_columns = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    with_ids = materialize(unassigned.withColumns(initial_columns))
    is_short = coalesce(col("length").between(1, capacity - 1), lit(False))
    short_chunks = with_ids.filter(is_short)
    group_key = pmod(
        xxhash64("sequence_id"), max(1, math.ceil(short_chunks.count() / group_pieces))
    )

    def pack_group(table: pa.Table) -> pa.Table:
        # Chunks map one-to-one to bin slots once both are sorted by length.
        table = table.sort_by([("length", "ascending"), ("sequence_id", "ascending")])
        bins = Ragged.of_rows(
            complete_bins(table["length"].to_pylist(), capacity), np.int64
        )
        table = table.take(np.argsort(np.argsort(bins.values, kind="stable")))
        bin_starts = bins.offsets[bins.owners()]
        token_offsets = lengths_to_offsets(bins.values)
        assigned = table.drop_columns(["sequence_id", "offset"])
        assigned = assigned.append_column(
            "sequence_id", table["sequence_id"].take(bin_starts)
        )
        return assigned.append_column(
            "offset", pa.array(token_offsets[:-1] - token_offsets[bin_starts])
        )

    full_chunk_columns = {
        name: when(col("length") == capacity, col(name)) for name in initial_columns
    }
    packed = short_chunks.groupBy(group_key).applyInArrow(pack_group, with_ids.schema)
    return packed.union(with_ids.filter(~is_short).withColumns(full_chunk_columns))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks, which must still have `ids`, into (sequence_id, doc_ids, lengths, ids).

    `lengths` gives the boundaries that attention must not cross.
    """
    chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
