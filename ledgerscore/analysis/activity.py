"""Protocol-wide activity metrics: volume, active wallets and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from ledgerscore.functions.numbers import finite_or_zero, is_positive_finite
from ledgerscore.functions.times import (
    HOUR,
    day_label,
    day_number,
    month_label,
    month_number,
)
from ledgerscore.ledger.cleaning import dated_rows
from ledgerscore.operators.quantiles import approximate_quantiles

# 2 ** 14 HyperLogLog registers keep the standard error of distinct wallet counts below 1%.
SKETCH_BITS = 14
TRAILING_DAYS = 30


def cube(ledger: DataFrame) -> DataFrame:
    """Aggregate transactions, exact distinct wallets and volume over all grouping sets of month, network and type.

    `level` is a bitmask of the rolled-up dimensions: month = 4, network = 2, type = 1. Spark's `cube`
    would shuffle every wallet eight times for the distinct count. Instead, pre-aggregated rows are
    repartitioned by wallet once, then expanded and counted within each partition.
    """
    month = month_number(col("timestamp")).alias("month")
    base_totals = ledger.groupBy("user", month, "network", "type").agg(
        *_txn_volume_aggregates()
    )
    labelled = base_totals.withColumn("month", month_label(col("month"))).repartition(
        "user"
    )
    expanded = labelled.withColumn("level", explode(sequence(lit(0), lit(7))))
    dimension_bits = {"month": 4, "network": 2, "type": 1}

    def dimension_label(name: str) -> Column:
        is_rolled_up = col("level").bitwiseAND(dimension_bits[name]) > 0
        return (
            when(is_rolled_up, "all")
            .otherwise(coalesce(name, lit("unknown")))
            .alias(name)
        )

    txns, volume = (F.sum(name).alias(name) for name in ("txns", "volume_usd"))
    per_wallet = expanded.groupBy(
        "user", "level", *map(dimension_label, dimension_bits)
    ).agg(txns, volume)
    return per_wallet.groupBy("level", *dimension_bits).agg(
        txns, count("user").alias("wallets"), volume
    )


def hourly_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate transaction count and volume by UTC hour and type. Supports batch and streaming input."""
    timestamp = col("timestamp")
    by_hour = ledger.filter(timestamp.isNotNull()).groupBy(
        (timestamp - timestamp % HOUR).alias("hour_start"), "type"
    )
    return by_hour.agg(*_txn_volume_aggregates())


def _txn_volume_aggregates() -> list[Column]:
    return [
        count("*").alias("txns"),
        F.sum(finite_or_zero(col("amountUSD"))).alias("volume_usd"),
    ]


def retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly cohort retention: the count and share of `active` wallets by months since first activity."""
    month = month_number(col("timestamp")).alias("month")
    active_months = dated_rows(ledger).select("user", month).distinct()
    # Both windows stay small: each partition has at most one row per month.
    counts = (
        active_months.withColumn(
            "start", F.min("month").over(Window.partitionBy("user"))
        )
        .groupBy("start", (col("month") - col("start")).alias("months_since"))
        .agg(count("*").alias("active"))
    )
    cohort_size = F.max("active").over(Window.partitionBy("start"))
    return counts.select(
        month_label(col("start")).alias("cohort"),
        "months_since",
        "active",
        (col("active") / cohort_size).alias("retention"),
    )


def active_wallet_estimates(ledger: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct wallet counts with HyperLogLog.

    Only one sketch per day and task is shuffled, rather than the wallet addresses.
    """
    # Hash addresses first because the sketch ignores empty strings.
    daily = (
        dated_rows(ledger)
        .groupBy(day_number(col("timestamp")).alias("day"))
        .agg(
            count("*").alias("txns"),
            hll_sketch_agg(xxhash64("user"), SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = col("later") == 0
    trailing = (
        daily.withColumn("later", explode(sequence(lit(0), lit(TRAILING_DAYS - 1))))
        .groupBy((col("day") + col("later")).alias("day"))
        .agg(
            F.max(when(is_same_day, col("txns"))).alias("txns"),
            hll_union_agg(when(is_same_day, col("sketch"))).alias("own"),
            hll_union_agg("sketch").alias("recent"),
        )
        .filter(col("txns").isNotNull())
    )

    def estimate_distinct(sketch_col: str) -> Column:
        # A merged sketch estimates from its registers only, so the self-union removes any dependence on row order.
        return hll_sketch_estimate(hll_union(sketch_col, sketch_col))

    return trailing.select(
        day_label(col("day")).alias("day"),
        "txns",
        estimate_distinct("own").alias("wallets_1d"),
        estimate_distinct("recent").alias("wallets_30d"),
    )


def value_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of positive transaction values by type and asset."""
    usd = col("amountUSD")
    values = ledger.filter(col("assetSymbol").isNotNull()).select(
        "type", "assetSymbol", when(is_positive_finite(usd), usd).alias("value")
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = approximate_quantiles(
        values, ["type", "assetSymbol"], "value", probabilities
    )
    return quantiles.filter(col("n") > 0)


def heavy_hitters(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the exact `txns` of wallets that account for at least `min_share` of the rows with a non-null user.

    The first pass finds candidates with a fixed number of counters; the second counts those candidates exactly.
    """
    users = ledger.select("user").filter(col("user").isNotNull())
    candidates = users.freqItems(["user"], min_share / 2).first()[0]
    candidate_user = when(col("user").isin(candidates), col("user"))
    counts = users.groupBy(candidate_user.alias("user")).agg(count("*").alias("txns"))
    shares = counts.withColumn(
        "share", col("txns") / F.sum("txns").over(Window.partitionBy())
    )
    return shares.filter(col("user").isNotNull() & (col("share") >= min_share)).drop(
        "share"
    )
