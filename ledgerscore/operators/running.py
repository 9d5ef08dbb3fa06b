"""Skew-tolerant running aggregates that do not require a key's rows to fit in one task.

A window sorts all rows of a key in a single task, which becomes a straggler when one wallet holds
a third of the ledger. Here, non-skewed keys use a plain window, while hot keys are range
partitioned into consecutive blocks. Each block is windowed separately and then combined with the
aggregate of the preceding blocks, joined from a table with one row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from ledgerscore.functions.columns import aliased
from ledgerscore.operators.skew import HotKeys
from ledgerscore.sources.scratch import materialize

Frame = tuple[int, int]

CUMULATIVE_FRAME: Frame = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME: Frame = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME: Frame = (Window.unboundedPreceding, Window.unboundedFollowing)

_BLOCK_COL = "_block"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function to combine two partial results."""

    value: Column | str
    frame: Frame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column | str, frame: Frame = CUMULATIVE_FRAME) -> WindowAggregate:
    """Define the sum of the frame's non-null values, or null if there are none."""
    return WindowAggregate(value, frame, F.sum, lambda a, b: coalesce(a + b, a, b))


def min_of(value: Column | str, frame: Frame = CUMULATIVE_FRAME) -> WindowAggregate:
    """Define the minimum of the frame's non-null values."""
    return WindowAggregate(value, frame, F.min, least)


def max_of(value: Column | str, frame: Frame = CUMULATIVE_FRAME) -> WindowAggregate:
    """Define the maximum of the frame's non-null values."""
    return WindowAggregate(value, frame, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *passes: Mapping[str, WindowAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each pass's aggregates as columns, partitioned by `keys` and sorted by `order_by`.

    A later pass may reference columns from an earlier one. `order_by` should be unique within a key,
    since tied rows stay in one block. With no keys, all rows form one sequence. Pass `hot` to skip
    hot key detection when the hot values for a subset of the keys are already known.
    """
    hot = HotKeys.find(df, keys) if hot is None else hot
    if not hot:
        for aggregates in passes:
            df = df.withColumns(_build_window_columns(aggregates, keys, order_by))
        return df
    df = _assign_blocks(df, keys, order_by, hot)
    for aggregates in passes:
        df = _aggregate_across_blocks(df, keys, order_by, aggregates)
    return df.drop(_BLOCK_COL)


def _build_window_columns(
    aggregates: Mapping[str, WindowAggregate],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        name: spec.aggregate(spec.value).over(window.rowsBetween(*spec.frame))
        for name, spec in aggregates.items()
    }


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], hot: HotKeys
) -> DataFrame:
    """Assign ordered block IDs to rows with hot keys; all other rows get a null block ID."""
    # Materialize so later passes read only these columns instead of recomputing them.
    df = materialize(df)
    non_skewed = df.filter(~hot.holds()).withColumn(_BLOCK_COL, lit(None).cast("int"))
    skewed = df.filter(hot.holds()).repartitionByRange(
        sum(hot.parts.values()), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize to keep block IDs stable across both reads.
    return non_skewed.union(
        materialize(skewed.withColumn(_BLOCK_COL, spark_partition_id()))
    )


def _aggregate_across_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    def merge_partials(name: str, spec: WindowAggregate) -> Column:
        combine = coalesce if spec.frame == UNBOUNDED_FRAME else spec.combine
        return combine(col("_carried")[name], col(name))

    same_block = struct(*keys, _BLOCK_COL) == col("_block_id")
    return (
        df.withColumns(_build_window_columns(aggregates, [*keys, _BLOCK_COL], order_by))
        .join(broadcast(_carried(df, keys, aggregates)), same_block, "left")
        .withColumns(
            {name: merge_partials(name, spec) for name, spec in aggregates.items()}
        )
        .drop("_block_id", "_carried")
    )


def _carried(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute the carry-in aggregates for each block of a key that spans multiple blocks.

    Only a block's first and last keys can span blocks, so there are at most two rows per block.
    The block count is bounded by the number of shuffle partitions, so the result is safe to broadcast.
    """
    per_block = (
        df.filter(col(_BLOCK_COL).isNotNull())
        .groupBy(*keys, _BLOCK_COL)
        .agg(
            *aliased(
                {name: spec.aggregate(spec.value) for name, spec in aggregates.items()}
            )
        )
        .withColumns(
            _build_window_columns(
                {"_blocks": sum_of(lit(1), UNBOUNDED_FRAME)}, keys, [_BLOCK_COL]
            )
        )
    )
    carry_aggregates = {
        name: replace(
            spec,
            value=name,
            frame=UNBOUNDED_FRAME if spec.frame == UNBOUNDED_FRAME else PRECEDING_FRAME,
        )
        for name, spec in aggregates.items()
    }
    return per_block.filter(col("_blocks") > 1).select(
        struct(*keys, _BLOCK_COL).alias("_block_id"),
        struct(
            *aliased(_build_window_columns(carry_aggregates, keys, [_BLOCK_COL]))
        ).alias("_carried"),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number, partitioned by `keys` and sorted by `order_by`."""
    return with_running_aggregates(df, keys, order_by, {output_col: sum_of(lit(1))})
