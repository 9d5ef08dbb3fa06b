"""Data quality checks for issues that scoring would otherwise silently ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    when,
)

from ledgerscore.functions.numbers import (
    finite_or_null,
    is_positive_finite,
    parse_number,
)
from ledgerscore.functions.text import MISSING, canonical_address, is_valid_address
from ledgerscore.functions.times import DAY, day_label, day_number
from ledgerscore.ledger.cleaning import VALUE_COLUMNS, clean, flatten, with_store_keys
from ledgerscore.operators.skew import salted_join
from ledgerscore.operators.temporal import as_of_join
from ledgerscore.scoring.features import TRANSACTION_COUNT
from ledgerscore.sources.scratch import materialize

# Maximum relative deviation from the feed price before a price is considered implausible.
PRICE_TOLERANCE = 0.2


def daily_quality_issues(export_df: DataFrame) -> DataFrame:
    """Count, per UTC day, the export rows that scoring drops, values at zero or double-counts."""
    raw_columns = {f"_{name}_text": col(name).cast("string") for name in VALUE_COLUMNS}
    ledger_df = clean(flatten(with_store_keys(export_df)).withColumns(raw_columns))
    # Valid day numbers are never negative, so -1 is a safe join key for unknown days.
    ledger_df = ledger_df.withColumn(
        "day", coalesce(day_number(col("timestamp")), lit(-1))
    )
    amount, price = map(col, raw_columns)

    def is_invalid_number(text: Column) -> Column:
        return text.isNotNull() & finite_or_null(parse_number(text)).isNull()

    issue_conditions = {
        "no_wallet": col("user").isNull(),
        "no_type": col("type") == MISSING,
        "missing_value": amount.isNull() | price.isNull(),
        "bad_value": is_invalid_number(amount) | is_invalid_number(price),
        "negative_value": col("amountUSD") < 0,
    }
    daily_counts_df = ledger_df.groupBy("day").agg(
        count("*").alias("n_rows"),
        count("store_id").alias("with_id"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    # Daily duplicates are rows with an id minus ids first seen that day, which avoids a row-level join.
    first_seen_df = (
        ledger_df.filter(col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(min_by("day", "seq").alias("day"))
        .groupBy("day")
        .agg(count("*").alias("originals"))
    )
    day = when(col("day") >= 0, day_label(col("day"))).otherwise("unknown")
    duplicate_count = col("with_id") - coalesce("originals", lit(0))
    audit_df = daily_counts_df.join(first_seen_df, "day", "left")
    return audit_df.select(
        day.alias("day"), "n_rows", *issue_conditions, duplicate_count.alias("repeats")
    )


def find_suspect_addresses(scored_df: DataFrame) -> DataFrame:
    """Return scored wallets whose address is invalid or shares its canonical form with other `spellings`."""
    wallets_df = scored_df.select("user", TRANSACTION_COUNT, "credit_score").withColumn(
        "canonical", canonical_address(col("user"))
    )
    variant_counts_df = wallets_df.groupBy("canonical").agg(
        count("*").alias("spellings")
    )
    suspect_df = variant_counts_df.withColumn(
        "valid", is_valid_address(col("canonical"))
    ).filter(~col("valid") | (col("spellings") > 1))
    matched_df = salted_join(
        wallets_df, materialize(suspect_df), ["canonical"], spread_by="user"
    )
    return matched_df.select(
        "user", "canonical", "valid", "spellings", TRANSACTION_COUNT, "credit_score"
    )


def filter_valid_ticks(ticks_df: DataFrame) -> DataFrame:
    """Return the price feed ticks that have a symbol, a time and a positive, finite price."""
    return ticks_df.dropna(subset=["symbol", "tick_time"]).filter(
        is_positive_finite(col("price_usd"))
    )


def check_prices(
    ledger_df: DataFrame, ticks_df: DataFrame, max_age: int = DAY
) -> DataFrame:
    """Compare each transaction's price with the as-of feed price, filling missing prices from the feed."""
    quotes_df = (
        filter_valid_ticks(ticks_df)
        .groupBy(
            col("symbol").alias("assetSymbol"), col("tick_time").alias("timestamp")
        )
        .agg(max_by("price_usd", "tick_id").alias("feed_price"))
    )
    transactions_df = ledger_df.dropna(subset=["assetSymbol", "timestamp"]).select(
        "seq", "assetSymbol", "timestamp", "assetPriceUSD"
    )
    priced_df = as_of_join(
        transactions_df, quotes_df, "assetSymbol", "timestamp", "feed_price", max_age
    )
    tx_price = col("assetPriceUSD")
    feed_price = col("feed_price")
    status = (
        when(
            ~is_positive_finite(tx_price),
            when(feed_price.isNull(), "missing").otherwise("filled"),
        )
        .when(feed_price.isNull(), "unchecked")
        .when(F.abs(tx_price - feed_price) > PRICE_TOLERANCE * feed_price, "deviates")
        .otherwise("ok")
    )
    price = when(is_positive_finite(tx_price), tx_price).otherwise(feed_price)
    return priced_df.select(
        "seq", feed_price, price.alias("price"), status.alias("status")
    )
