"""Store a corpus as a single stream of token ids in grammar-compressed shards with random access.

The output directory contains two Parquet tables.

- `shards` has one row per shard of whole documents, about a million tokens each. A row stores the
  document ids and lengths and the shard's Re-Pair grammar. The grammar's `rules`, their expansion lengths
  and its `symbols` are bit-packed integers.
- `parts` has one row per shard file, with its start offset in the stream. It is written last, so a
  directory without it is incomplete.

Bit-packed integers are stored as an 8-byte little-endian count followed by one bit plane for each bit
needed by the largest value, least significant first.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerscore.llm.arrays import Ragged, lengths_to_offsets, split_text_batches
from ledgerscore.llm.documents import select_id_and_text
from ledgerscore.llm.grammar import Grammar, compress
from ledgerscore.llm.tasks import Batches
from ledgerscore.llm.tokenizing import create_worker_encoder

SHARD_TEXT_BYTES = 3 * 2**20

_SHARD_SCHEMA = pa.schema(
    {
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "terminals": pa.int64(),
        "rules": pa.binary(),
        "rule_lengths": pa.binary(),
        "symbols": pa.binary(),
    }
)
_PART_SCHEMA = pa.schema({"part": pa.int32(), "part_start": pa.int64()})

# Shard rows are large. Small row groups limit memory usage on read and let readers skip most of a file.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Write the token ids of each full text, followed by `end_id`, in ascending `doc_id` order.

    A null or empty text produces only `end_id`, and a text exceeding the shard size gets its own shard.
    Null ids sort first. Rows with duplicate ids are all written, ordered by text hash. Extra columns are
    ignored, and empty input produces an empty stream. `path` must not already contain a stream.
    """
    spark = documents.sparkSession
    encoder = create_worker_encoder(spark, tokenizer_path)

    def encode_shards(batches: Batches) -> Batches:
        token_offset = 0
        for batch in split_text_batches(batches, shard_text_bytes):
            ids = encoder.get().encode(batch["text"]).ending_in(end_id)
            yield _encode_shard(batch["doc_id"], ids, token_offset)
            token_offset += len(ids.values)

    sort_keys = ("doc_id", "text_hash")
    hashed = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    ordered = (
        hashed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    compressed = ordered.mapInArrow(encode_shards, from_arrow_schema(_SHARD_SCHEMA))
    compressed.withColumn("part", spark_partition_id()).write.options(
        **_ROW_GROUP_OPTIONS
    ).parquet(f"{path}/shards")
    _compute_part_offsets(_read_shards(spark, path)).write.parquet(f"{path}/parts")


def _encode_shard(doc_ids: pa.Array, ids: Ragged, start_in_part: int) -> pa.RecordBatch:
    grammar = compress(ids.values)
    row = {
        "start_in_part": start_in_part,
        "n_tokens": len(ids.values),
        "doc_ids": doc_ids,
        "doc_lengths": ids.lengths,
        "terminals": grammar.terminals,
        "rules": _pack_integers(grammar.rules.ravel()),
        "rule_lengths": _pack_integers(grammar.rule_lengths),
        "symbols": _pack_integers(grammar.symbols),
    }
    return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)


def _compute_part_offsets(shards: DataFrame) -> DataFrame:
    """Compute each file's start offset in the stream. The file count is bounded by the shuffle partition count."""
    part_sizes = dict(sorted(shards.groupBy("part").sum("n_tokens").collect()))
    offsets = list(accumulate(part_sizes.values(), initial=0))[:-1]
    return shards.sparkSession.createDataFrame(
        pa.table([list(part_sizes), offsets], schema=_PART_SCHEMA)
    ).coalesce(1)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for every document.

    `start` is the document's offset in the stream, and `ids` holds little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Batches) -> Batches:
        for shard, grammar in _decode_grammars(batches):
            ids = Ragged(
                grammar.extract(0, shard["n_tokens"]),
                lengths_to_offsets(shard["doc_lengths"]),
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.as_bytes().cast(pa.binary()),
                }
            )

    return _read_shards_with_offsets(spark, path).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`) as one (start, ids) row per overlapping shard.

    Only the requested range is decoded, even within those shards.
    """

    def decode_spans(batches: Batches) -> Batches:
        for shard, grammar in _decode_grammars(batches):
            span_start = max(start, shard["start"])
            ids = grammar.extract(
                span_start - shard["start"],
                min(stop - shard["start"], shard["n_tokens"]),
            )
            yield pa.record_batch({"start": [span_start], "ids": [ids.tobytes()]})

    shard_stop = col("start") + col("n_tokens")
    overlaps = greatest("start", lit(start)) < least(shard_stop, lit(stop))
    shards = _read_shards_with_offsets(spark, path).where(overlaps)
    first_part, last_part = shards.agg(F.min("part"), F.max("part")).first()
    return shards.where(col("part").between(first_part, last_part)).mapInArrow(
        decode_spans, "start long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        from_arrow_schema(_SHARD_SCHEMA).add("part", "integer")
    ).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema(from_arrow_schema(_PART_SCHEMA)).parquet(f"{path}/parts")
    shards = _read_shards(spark, path).join(broadcast(parts), "part")
    return shards.withColumn("start", col("part_start") + col("start_in_part"))


def _decode_grammars(batches: Batches):
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            rules, lengths, symbols = (
                _unpack_integers(shard[name])
                for name in ("rules", "rule_lengths", "symbols")
            )
            yield shard, Grammar(
                shard["terminals"], rules.reshape(-1, 2), lengths, symbols
            )


def _pack_integers(values: np.ndarray) -> bytes:
    bit_positions = range(int(values.max(initial=0)).bit_length())
    planes = (
        np.packbits((values & np.uint32(1 << bit)) != 0).tobytes()
        for bit in bit_positions
    )
    return len(values).to_bytes(8, "little") + b"".join(planes)


def _unpack_integers(packed: bytes) -> np.ndarray:
    values = np.zeros(int.from_bytes(packed[:8], "little"), np.uint32)
    planes = np.frombuffer(packed, np.uint8)[8:].reshape(
        -1, max(1, (len(values) + 7) // 8)
    )
    for plane in planes[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=len(values))
    return values
