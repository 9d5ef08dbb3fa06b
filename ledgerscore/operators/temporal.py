"""Point-in-time operators. Both use a single sorted pass over merged events to avoid a range join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    floor,
    inline,
    lit,
    struct,
    when,
)

from ledgerscore.operators.running import (
    WindowAggregate,
    max_of,
    with_running_aggregates,
    sum_of,
)

# Flag for `with_lookback_features` aggregates: true once per fact, when it enters the window.
ENTERED_COL = "_entered"


def with_lookback_features(
    df: DataFrame,
    key: str,
    *,
    asks: Column,
    facts: Column,
    span: int,
    same_second: bool,
    history: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Return the rows matching `asks`, with per-key features as of each row's `timestamp`.

    `recent` counts the key's rows matching `facts` in the preceding `span` seconds, including the
    current second if `same_second` is set. The `history` aggregates cover all earlier facts and
    must only use values where `ENTERED_COL` is true. Requires a unique `seq` column.
    """
    timestamp = col("timestamp")

    def build_event(condition: Column, delay: int, delta: int) -> Column:
        return when(
            condition,
            struct((timestamp + delay).alias("_at"), lit(delta).alias("_change")),
        )

    entry_event = build_event(facts, 0 if same_second else 1, 1)
    exit_event = build_event(facts, span + 1, -1)
    events = df.select(
        "*", inline(array(build_event(asks, 0, 0), entry_event, exit_event))
    )
    events = events.filter(col("_at").isNotNull()).withColumn(
        ENTERED_COL, col("_change") == 1
    )
    is_query = col("_change") == 0
    aggregated = with_running_aggregates(
        events,
        [key],
        ["_at", is_query, "seq"],
        {"recent": sum_of("_change"), **history},
    )
    return aggregated.filter(is_query).drop("_at", "_change", ENTERED_COL)


def as_of_join(
    df: DataFrame,
    quotes: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    max_age: int,
) -> DataFrame:
    """Add `value_col` to each row from the latest quote for its key that is 0 to `max_age` seconds old.

    `quotes` must have one row per key and time, and `df` a unique `seq`. Rows are grouped into time
    buckets of `max_age` seconds, and each quote is replicated to its own bucket and the next. This
    preserves parallelism for low-cardinality keys such as asset symbols.
    """
    time_bucket = floor(col(time_col) / max_age)
    replicated_quotes = quotes.select(
        key,
        time_col,
        explode(array(time_bucket, time_bucket + 1)).alias("_period"),
        struct(time_col, value_col).alias("_quote"),
    )
    events = df.withColumn("_period", time_bucket).unionByName(
        replicated_quotes, allowMissingColumns=True
    )
    order_by = [time_col, asc_nulls_first("seq")]
    matched = with_running_aggregates(
        events, [key, "_period"], order_by, {"_latest": max_of("_quote")}
    )
    is_fresh = col(time_col) - col("_latest")[time_col] <= max_age
    return matched.filter(col("seq").isNotNull()).select(
        *df.columns, when(is_fresh, col("_latest")[value_col]).alias(value_col)
    )
