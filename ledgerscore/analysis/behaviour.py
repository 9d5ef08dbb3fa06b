"""Per-wallet behaviour over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    product,
    sqrt,
    when,
)

from ledgerscore.functions.columns import aliased
from ledgerscore.functions.numbers import finite_or_zero, smoothed_ratio
from ledgerscore.functions.times import DAY, WEEK, days_between
from ledgerscore.ledger.cleaning import BORROW, LIQUIDATION, REPAY, dated_rows
from ledgerscore.operators.quantiles import exact_quantile, rank_values
from ledgerscore.operators.running import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    WindowAggregate,
    max_of,
    min_of,
    with_running_aggregates,
    sum_of,
)
from ledgerscore.operators.temporal import ENTERED_COL, with_lookback_features
from ledgerscore.scoring.features import (
    build_features_from_totals,
    merge_totals_exprs,
    aggregate_wallet_totals,
)
from ledgerscore.scoring.model import score_population
from ledgerscore.sources.scratch import materialize

# Inter-arrival statistics require this many distinct timestamps. A wallet is flagged as automated
# if the coefficient of variation of its gaps is below the threshold.
MIN_DISTINCT_TIMESTAMPS = 20
BOT_VARIATION_THRESHOLD = 0.25

SESSION_GAP = 1_800


def borrow_histories(ledger: DataFrame) -> DataFrame:
    """Compute point-in-time wallet features for each borrow, using only strictly earlier timestamps."""
    events = dated_rows(ledger).select(
        "seq",
        "user",
        "timestamp",
        "type",
        finite_or_zero(col("amountUSD")).alias("usd"),
    )

    def sum_prior(
        value: Column | int, event_type: str | None = None
    ) -> WindowAggregate:
        is_included = (
            col(ENTERED_COL)
            if event_type is None
            else col(ENTERED_COL) & (col("type") == event_type)
        )
        return sum_of(when(is_included, value).otherwise(0))

    borrows = with_lookback_features(
        events,
        "user",
        asks=col("type") == BORROW,
        facts=lit(True),
        span=30 * DAY,
        same_second=False,
        history={
            "prior_txns": sum_prior(1),
            "prior_liquidations": sum_prior(1, LIQUIDATION),
            "repaid": sum_prior(col("usd"), REPAY),
            "borrowed": sum_prior(col("usd"), BORROW),
            "first": min_of("timestamp"),
        },
    )
    return borrows.select(
        "seq",
        "user",
        "prior_txns",
        "prior_liquidations",
        col("recent").alias("txns_30d"),
        days_between(col("first"), col("timestamp")).alias("age_days"),
        smoothed_ratio(col("repaid"), col("borrowed")).alias("prior_repay_ratio"),
    )


def liquidations_after_borrowing(
    events: DataFrame, lookback_seconds: int = WEEK
) -> DataFrame:
    """Return liquidations that occur at most `lookback_seconds` after a borrow by the same wallet."""
    liquidations = with_lookback_features(
        events,
        "user",
        asks=col("type") == LIQUIDATION,
        facts=col("type") == BORROW,
        span=lookback_seconds,
        same_second=True,
        history={"last_borrow": max_of(when(col(ENTERED_COL), col("timestamp")))},
    )
    return liquidations.filter(col("recent") > 0).select(
        "seq",
        "user",
        "timestamp",
        col("recent").alias("recent_borrows"),
        (col("timestamp") - col("last_borrow")).alias("seconds_since_borrow"),
    )


def interarrival_stats(ledger: DataFrame) -> DataFrame:
    """Compute statistics on the gaps between distinct timestamps for each wallet with enough activity."""
    events = materialize(dated_rows(ledger).select("user", "timestamp", "seq"))
    gap = col("timestamp") - col("previous")
    with_gap_totals = with_running_aggregates(
        events,
        ["user"],
        ["timestamp", "seq"],
        {"previous": max_of("timestamp", PRECEDING_FRAME)},
        {
            "gaps": sum_of((gap > 0).cast("int"), UNBOUNDED_FRAME),
            "span": sum_of(gap, UNBOUNDED_FRAME),
        },
    )
    gaps = with_gap_totals.filter(
        (gap > 0) & (col("gaps") + 1 >= MIN_DISTINCT_TIMESTAMPS)
    ).select("user", (col("span") / col("gaps")).alias("mean_gap"), gap.alias("gap"))
    sum_squared_deviations = F.sum(
        col("count") * F.pow(col("gap") / col("mean_gap") - 1, 2)
    )
    return (
        rank_values(gaps, ["user", "mean_gap"], "gap")
        .groupBy("user", "mean_gap")
        .agg(
            (F.sum("count") + 1).alias("moments"),
            exact_quantile("gap", 0.5).alias("median_gap"),
            sqrt(sum_squared_deviations / F.sum("count")).alias("gap_variation"),
        )
        .drop("mean_gap")
        .withColumn("automated", col("gap_variation") < BOT_VARIATION_THRESHOLD)
    )


def single_row_sessions(ledger: DataFrame) -> DataFrame:
    """Convert each timestamped row to a single-event session, as input for `merge_sessions`."""
    return dated_rows(ledger).select(
        "user",
        col("timestamp").alias("session_start"),
        col("timestamp").alias("session_end"),
        lit(1).cast("long").alias("txns"),
        (col("type") == BORROW).cast("long").alias("borrows"),
        "seq",
    )


def merge_sessions(
    sessions: DataFrame, max_gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Merge each wallet's sessions that are at most `max_gap_seconds` apart."""
    continues_session = col("session_start") - col("reached") <= max_gap_seconds
    new_session_start = when(continues_session, None).otherwise(col("session_start"))
    sessionized = with_running_aggregates(
        sessions,
        ["user"],
        ["session_start", "seq"],
        {"reached": max_of("session_end", PRECEDING_FRAME)},
        {"opened": max_of(new_session_start)},
    )
    return sessionized.groupBy("user", col("opened").alias("session_start")).agg(
        F.max("session_end").alias("session_end"),
        F.sum("txns").alias("txns"),
        F.sum("borrows").alias("borrows"),
    )


def round_trips(ledger: DataFrame) -> DataFrame:
    """Score the wallets that make round trips, both with and without those trips.

    A round trip is a borrow and a repayment of the same asset in one on-chain transaction.
    Rows are pre-aggregated per candidate trip, then re-aggregated with and without the actual trips,
    so the ledger is scanned once and never joined.
    """
    is_eligible = col("type").isin(BORROW, REPAY) & col("assetSymbol").isNotNull()
    trip_keys = [
        when(is_eligible, col(name)).alias(name) for name in ("txHash", "assetSymbol")
    ]
    is_trip = col("txHash").isNotNull() & (col(BORROW) > 0) & (col(REPAY) > 0)
    merge_exprs = aliased(merge_totals_exprs())
    partial_totals = materialize(
        aggregate_wallet_totals(ledger, by=trip_keys)
        .groupBy("user", is_trip.alias("is_trip"))
        .agg(count("*").alias("round_trips"), *merge_exprs)
    )

    def compute_scores(totals: DataFrame, score_col: str) -> DataFrame:
        scored = score_population(build_features_from_totals(totals))
        return scored.select("user", col("credit_score").alias(score_col))

    standard_scores = compute_scores(
        materialize(partial_totals.groupBy("user").agg(*merge_exprs)), "credit_score"
    )
    scores_without_trips = compute_scores(
        partial_totals.filter(~col("is_trip")), "score_without"
    )
    trip_counts = partial_totals.filter("is_trip").select("user", "round_trips")
    return trip_counts.join(standard_scores, "user").join(
        scores_without_trips, "user", "left"
    )


def survival_curve(ledger: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of borrowers not yet liquidated, by `day` since first borrow."""
    dated_ledger = dated_rows(ledger)
    time = col("timestamp")
    is_borrow = col("type") == BORROW
    events = materialize(
        dated_ledger.filter(col("type").isin(BORROW, LIQUIDATION)).select(
            "user", time, "type", "seq"
        )
    )
    with_first_borrow = with_running_aggregates(
        events,
        ["user"],
        [time, "seq"],
        {"start": min_of(when(is_borrow, time), UNBOUNDED_FRAME)},
    )
    borrowers = (
        with_first_borrow.filter(time >= col("start"))
        .groupBy("user", "start")
        .agg(F.min(when(~is_borrow, time)).alias("liquidated_at"))
    )
    end_time = coalesce("liquidated_at", lit(dated_ledger.agg(F.max(time)).first()[0]))
    daily_counts = borrowers.groupBy(
        days_between(col("start"), end_time).alias("day")
    ).agg(
        count("liquidated_at").alias("liquidated"),
        count_if(col("liquidated_at").isNull()).alias("censored"),
    )
    # These unpartitioned windows stay small: the input has at most one row per day.
    at_risk = F.sum(col("liquidated") + col("censored")).over(
        Window.orderBy(desc("day"))
    )
    survival = product(1 - col("liquidated") / col("at_risk")).over(
        Window.orderBy("day")
    )
    return daily_counts.withColumn("at_risk", at_risk).select(
        "day", "at_risk", "liquidated", "censored", survival.alias("survival")
    )
