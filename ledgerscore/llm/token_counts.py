"""Exact token counting without a shuffle, using a two-tier cache of per-word token lengths.

A word is a sequence of whole pre-tokens, as split by `tokenizing`. The first tier is a broadcast hash table
of the corpus's most frequent words. Misses fall back to the per-worker cache and then to the tokenizer.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerscore.llm.arrays import Ragged, split_text_batches
from ledgerscore.llm.documents import select_id_and_text
from ledgerscore.llm.tasks import Batches, WorkerSingleton, merge_summaries
from ledgerscore.llm.tokenizing import WordTable, create_worker_encoder

# Together these limits keep the broadcast under 12 MB.
FREQUENT_WORDS = 250_000
MAX_FREQUENT_WORD_BYTES = 32

_COUNTS = pa.schema({"word": pa.binary(), "count": pa.int64()})
_ROWS_HELD_PER_WORD = 4

# Partial word counts are large, so a task that merged many of them would become a straggler.
_TALLIES_PER_MERGE = 8


def get_frequent_word_lengths(
    documents: DataFrame, tokenizer_path: str, size: int = FREQUENT_WORDS
) -> pa.Table:
    """Return (word, length) for up to `size` frequent words in the corpus, with length measured in tokens.

    Each task tracks a bounded number of word counts, so the selection of rare words is approximate. This
    only affects token counting performance, and the table can be reused for another corpus.
    """
    encoder = create_worker_encoder(documents.sparkSession, tokenizer_path)

    def count_words(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            word_indices, words = encoder.get().split(batch["text"])
            word_counts = pa.record_batch(
                [words.cast(pa.binary()), np.bincount(word_indices.values)],
                schema=_COUNTS,
            )
            yield word_counts.filter(
                pc.less_equal(pc.binary_length(words), MAX_FREQUENT_WORD_BYTES)
            )

    def merge_and_add_lengths(batches: Batches) -> Batches:
        for batch in _merge_top_word_counts(
            (batch.select(_COUNTS.names) for batch in batches), size
        ):
            ids = encoder.get().word_ids(batch["word"].cast(pa.large_binary()))
            yield batch.append_column("length", pa.array(ids.lengths, pa.int32()))

    partition_counts = (
        select_id_and_text(documents)
        .select("text")
        .mapInArrow(
            lambda batches: _merge_top_word_counts(count_words(batches), size),
            "word binary, count long",
        )
    )
    summaries = partition_counts.selectExpr("*", "CAST(NULL AS INT) AS length")
    return merge_summaries(summaries, merge_and_add_lengths, _TALLIES_PER_MERGE).select(
        ["word", "length"]
    )


def _merge_top_word_counts(
    partial_counts: Iterable[pa.RecordBatch], size: int
) -> Batches:
    def aggregate_top_words(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches, _COUNTS).group_by(
            "word", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")]).rename_columns(_COUNTS.names)
        return totals.take(
            np.argsort(-totals["count"].to_numpy(), kind="stable")[:size]
        ).to_batches()

    buffer = []
    for batch in partial_counts:
        buffer.append(batch.cast(_COUNTS))
        if sum(map(len, buffer)) > _ROWS_HELD_PER_WORD * size:
            buffer = aggregate_top_words(buffer)
    yield from aggregate_top_words(buffer)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, frequent_words: pa.Table | None = None
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, matching the tokenizer library's count for the full text.

    No special tokens are added. A special token's string within a text is treated as that token by
    `tokenizers` and as plain text by `sentencepiece`. Null or empty texts have 0 bytes and 0 tokens.
    Duplicate rows and null ids are counted normally, extra columns are ignored, and empty input produces
    empty output. `frequent_words` must come from `get_frequent_word_lengths` with the same tokenizer. By
    default it is computed from `documents`.
    """
    spark = documents.sparkSession
    if frequent_words is None:
        frequent_words = get_frequent_word_lengths(documents, tokenizer_path)
    encoder = create_worker_encoder(spark, tokenizer_path)
    lookup = WorkerSingleton(spark, _TokenLengthLookup, frequent_words)

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            word_indices, words = encoder.get().split(batch["text"])
            lengths = lookup.get().lengths(words)
            is_miss = lengths < 0
            lengths[is_miss] = encoder.get().word_ids(words.filter(is_miss)).lengths
            counts = {
                "n_bytes": Ragged.of_bytes(batch["text"]).lengths,
                "n_tokens": word_indices.sums(lengths),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    return select_id_and_text(documents).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class _TokenLengthLookup:
    def __init__(self, frequent_words: pa.Table):
        self._table = WordTable()
        self._table.add(frequent_words["word"].combine_chunks().cast(pa.large_binary()))
        self._lengths = np.append(frequent_words["length"].to_numpy(), -1)

    def lengths(self, words: pa.Array) -> np.ndarray:
        """Return each word's length in tokens, or -1 if it is not in the frequent word table."""
        return self._lengths[self._table.find(words)]
