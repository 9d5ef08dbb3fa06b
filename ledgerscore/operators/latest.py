"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from ledgerscore.functions.columns import column


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Uses an aggregate rather than a window, so partial aggregation reduces each key to one row per
    task before the shuffle.
    """
    value_cols = [column(name) for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(max_by(struct(*value_cols), order_by).alias("_row"))
    return latest.select(*keys, "_row.*")
