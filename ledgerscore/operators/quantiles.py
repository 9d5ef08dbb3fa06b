"""Exact order statistics, computed with a distributed sort of each group's distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    floor,
    percentile_approx,
    stddev_samp,
    when,
)

from ledgerscore.functions.columns import aliased
from ledgerscore.functions.numbers import finite_or_null
from ledgerscore.operators.running import (
    UNBOUNDED_FRAME,
    with_running_aggregates,
    sum_of,
)
from ledgerscore.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values with their `count`, `last_rank` and `group_size`.

    Ranks are 1-based, and a value's occurrences occupy the `count` ranks ending at `last_rank`.
    """
    counts = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    aggregates = {
        "last_rank": sum_of("count"),
        "group_size": sum_of("count", UNBOUNDED_FRAME),
    }
    return with_running_aggregates(counts, keys, [value_col], aggregates)


def exact_quantile(value_col: str, quantile: float) -> Column:
    """Build an aggregate that computes a linearly interpolated quantile from `rank_values` output."""

    def position(group_size: Column) -> Column:
        return (group_size - 1) * quantile

    def value_at(index: Column) -> Column:
        return F.min(when(col("last_rank") > index, col(value_col).cast("double")))

    target_position = position(col("group_size"))
    lower = value_at(floor(target_position))
    upper = value_at(ceil(target_position))
    return lower + (upper - lower) * (position(F.max("group_size")) % 1)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group. Unlike `percentile`, a group need not fit in one task."""
    quantile_exprs = {
        name: exact_quantile(value_col, quantile)
        for name, quantile in quantiles.items()
    }
    return rank_values(df, keys, value_col).groupBy(*keys).agg(*aliased(quantile_exprs))


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count `n` and approximate quantiles per group in one pass, without interpolation."""
    percentiles = percentile_approx(value_col, list(quantiles.values()), RANK_ACCURACY)
    return df.groupBy(*keys).agg(
        count(value_col).alias("n"),
        *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
    )


def describe(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each group's finite values."""
    finite = df.select(*keys, finite_or_null(col(value_col)).alias(value_col))
    stats = finite.groupBy(*keys).agg(
        count_if(col(value_col).isNull()).alias("non_finite"),
        count(value_col).alias("n"),
        avg(value_col).alias("mean"),
        stddev_samp(value_col).alias("std"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    summary = stats.join(
        exact_quantiles(finite, keys, value_col, QUARTILES), list(keys), "left"
    )
    return summary.select(
        *keys, "non_finite", "n", "mean", "std", "min", *QUARTILES, "max"
    )
