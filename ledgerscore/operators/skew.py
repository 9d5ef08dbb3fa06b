"""Hot key detection and skew-aware joins."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType

from ledgerscore.functions.columns import column
from ledgerscore.sources.scratch import materialize, materialize_with_metric

# Keys with a row count at or below this threshold are not worth splitting.
HOT_KEY_ROWS_SETTING = "spark.ledgerscore.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Each split of a hot key is smaller than an average shuffle partition by this factor.
PARTS_PER_PARTITION = 4

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20

PARTS = "_parts"

_log = logging.getLogger(__name__)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the key columns, stored as a mapping from key hash to number of splits."""

    keys: Sequence[str]
    parts: Mapping[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> "HotKeys":
        """Find keys whose row count exceeds both the hot key threshold and the target split size.

        The target number of splits bounds the number of hot keys, so the result is small for any input
        size. For pre-aggregated input, `weight` names the row count column.
        """
        spark = rows.sparkSession
        threshold = _get_hot_key_threshold(spark)
        target_splits = PARTS_PER_PARTITION * get_shuffle_partitions(spark)
        # The rollup adds a grand total row with a null hash.
        hashed = rows.select(
            _hash_keys(keys).alias("hash"),
            (col(weight) if weight else lit(1)).alias("rows"),
        )
        counts = hashed.rollup("hash").agg(F.sum("rows").alias("count"))
        candidates = counts.filter((col("count") > threshold) | col("hash").isNull())
        sizes = dict(candidates.orderBy(desc("count")).take(target_splits + 1))
        total_rows = sizes.pop(None, 0)
        rows_per_split = max(
            total_rows / target_splits, threshold / PARTS_PER_PARTITION
        )
        splits = {
            key: math.ceil(size / rows_per_split)
            for key, size in sizes.items()
            if size > rows_per_split
        }
        if splits:
            _log.info(
                "%d hot values of %s, split into %d parts",
                len(splits),
                keys,
                sum(splits.values()),
            )
        return cls(tuple(keys), splits)

    @classmethod
    def among_counts(
        cls, counts: DataFrame, keys: Sequence[str], weight: str, max_count: int | None
    ) -> "HotKeys":
        """Find hot keys in pre-aggregated counts, skipping the scan if `max_count` is within the threshold."""
        if (max_count or 0) <= _get_hot_key_threshold(counts.sparkSession):
            return cls(tuple(keys), {})
        return cls.find(counts, keys, weight)

    def __bool__(self) -> bool:
        return bool(self.parts)

    def holds(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return _hash_keys(self.keys).isin(list(self.parts))

    def with_parts(self, rows: DataFrame) -> DataFrame:
        """Add a column with the number of splits for each row's key (1 for non-skewed keys)."""
        if not self:
            return rows.withColumn(PARTS, lit(1).cast("long"))
        table = pa.table({"_hash": list(self.parts), PARTS: list(self.parts.values())})
        hot_keys_df = broadcast(rows.sparkSession.createDataFrame(table))
        join_condition = _hash_keys(self.keys) == col("_hash")
        return (
            rows.join(hot_keys_df, join_condition, "left")
            .drop("_hash")
            .fillna(1, PARTS)
        )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    `spread_by` names a column of `rows` that varies within a key. The salt is a hash of this column
    rather than a random value, so partitioning is deterministic across task retries. Pass `hot` to
    skip detection when the hot values of some of the join keys are already known.
    """
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    num_splits = col(PARTS)
    salted = hot.with_parts(rows).withColumn(
        "_salt", pmod(xxhash64(spread_by), num_splits)
    )
    replicated = hot.with_parts(lookup).withColumn(
        "_salt", explode(sequence(lit(0), num_splits - 1))
    )
    return (
        salted.drop(PARTS)
        .join(replicated.drop(PARTS), [*keys, "_salt"], how)
        .drop("_salt")
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> "Lookup":
        """Materialize `rows` and check it against `max_rows` and `MAX_BROADCAST_BYTES` (variable-width columns)."""
        var_cols = [
            field.name
            for field in rows.schema
            if not isinstance(field.dataType, NumericType | BooleanType)
        ]
        var_bytes = (
            octet_length(to_json(struct(*map(column, var_cols))))
            if var_cols
            else lit(0)
        )
        size_metrics = array(count("*"), zeroifnull(F.sum(var_bytes)))
        materialized, (row_count, size_bytes) = materialize_with_metric(
            rows, size_metrics
        )
        return cls(
            materialized, row_count <= max_rows and size_bytes <= MAX_BROADCAST_BYTES
        )

    def joined_to(
        self, rows: DataFrame, keys: Sequence[str], spread_by: str
    ) -> DataFrame:
        """Inner join `rows` to this table, using a broadcast join if it is small and `salted_join` otherwise."""
        if self.is_small:
            return rows.join(broadcast(self.rows), list(keys))
        return salted_join(materialize(rows), self.rows, keys, spread_by)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if it is within the row and byte limits."""
    lookup = Lookup.of(rows, max_rows)
    return broadcast(lookup.rows) if lookup.is_small else lookup.rows
