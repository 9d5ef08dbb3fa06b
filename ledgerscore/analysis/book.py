"""Loan book reports: daily protocol balances and loan outcomes by monthly vintage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    last,
    lead,
    lit,
    map_from_arrays,
    max_by,
    sort_array,
    struct,
    try_divide,
)

from ledgerscore.analysis.positions import COLLATERAL, DEBT, UNITS_TYPE, balances
from ledgerscore.analysis.quality import filter_valid_ticks
from ledgerscore.functions.bands import band_name
from ledgerscore.functions.columns import aliased, constant_array
from ledgerscore.functions.numbers import to_whole_tokens, sum_where
from ledgerscore.functions.times import (
    DAY,
    day_label,
    day_number,
    month_label,
    month_number,
)
from ledgerscore.operators.skew import broadcast_if_small
from ledgerscore.scoring.history import ScoreHistory
from ledgerscore.sources.scratch import materialize_with_metric

HORIZON_DAYS = (7, 30, 90)


def daily_book(movements: DataFrame, ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each asset's end-of-day holder counts, units and value for every day with a movement in any asset.

    A movement changes the book total by the same delta as its own account. Deltas are therefore summed
    per day and accumulated as running totals, which avoids repeating accounts on their inactive days.
    """
    after = col("balance")
    before = col("balance_before")
    holders_delta = (after > 0).cast("long") - (before > 0).cast("long")
    units_delta = after - before
    delta_exprs = {
        "depositors": sum_where(col("side") == COLLATERAL, holders_delta),
        "borrowers": sum_where(col("side") == DEBT, holders_delta),
        "collateral_units": sum_where(col("side") == COLLATERAL, units_delta).cast(
            UNITS_TYPE
        ),
        "debt_units": sum_where(col("side") == DEBT, units_delta).cast(UNITS_TYPE),
    }
    daily = (
        balances(movements)
        .groupBy("symbol", day_number(col("timestamp")).alias("day"))
        .agg(*aliased(delta_exprs))
    )
    # This list and the per-asset windows below stay small: they have at most one entry per day.
    daily, active_days = materialize_with_metric(daily, sort_array(collect_set("day")))

    asset_window = Window.partitionBy("symbol").orderBy("day")
    window_exprs = {name: F.sum(name).over(asset_window) for name in delta_exprs}
    window_exprs |= {
        "price": last("price", ignorenulls=True).over(asset_window),
        "until": lead("day").over(asset_window),
    }
    snapshots = daily.join(
        _closing_prices(ticks, active_days), ["symbol", "day"], "full"
    ).withColumns(window_exprs)

    def is_effective_on(day: Column) -> Column:
        return (day >= col("day")) & coalesce(day < col("until"), lit(True))

    def to_usd(units_col: str) -> Column:
        return to_whole_tokens(col(units_col), col("decimals")) * col("price")

    enriched = snapshots.dropna(subset="depositors").join(
        broadcast_if_small(assets), "symbol", "left"
    )
    return enriched.withColumn(
        "day", explode(F.filter(constant_array(active_days, "int"), is_effective_on))
    ).select(
        day_label(col("day")).alias("day"),
        "symbol",
        *delta_exprs,
        "price",
        to_usd("collateral_units").alias("collateral_usd"),
        to_usd("debt_units").alias("debt_usd"),
        try_divide(col("debt_units").cast("double"), "collateral_units").alias(
            "utilisation"
        ),
    )


def _closing_prices(ticks: DataFrame, days: Sequence[int]) -> DataFrame:
    """Return each asset's daily closing `price`. Ticks before the earliest of `days` are assigned to that day."""
    start = min(days, default=0) * DAY
    end = (max(days, default=0) + 1) * DAY
    day = day_number(greatest("tick_time", lit(start))).alias("day")
    closing_price = max_by("price_usd", struct("tick_time", "tick_id")).alias("price")
    return (
        filter_valid_ticks(ticks)
        .filter(col("tick_time") < end)
        .groupBy("symbol", day)
        .agg(closing_price)
    )


def vintages(
    loans: DataFrame, history: ScoreHistory, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Aggregate `loan_outcomes` by origination month, the borrower's prior score band and horizon in days.

    A loan is included for a horizon only if the ledger covers that whole period. A loan with any
    liquidation within the horizon counts as `liquidated`, even if it was also cleared.
    """
    horizon_end = col("timestamp") + col("horizon_days").cast("long") * DAY
    is_liquidated, is_cleared = (
        (col(name) <= horizon_end).eqNullSafe(True)
        for name in ("liquidated_at", "cleared_at")
    )
    count_exprs = {
        "loans": count("*"),
        "liquidated": count_if(is_liquidated),
        "repaid": count_if(~is_liquidated & is_cleared),
        "still_open": count_if(~is_liquidated & ~is_cleared),
    }
    per_wallet = (
        loans.withColumn("horizon_days", explode(lit(list(horizons))))
        .filter(horizon_end <= lit(history.last_second()))
        .groupBy(
            "user",
            month_label(month_number(col("timestamp"))).alias("vintage"),
            "horizon_days",
        )
        .agg(*aliased(count_exprs))
    )
    prior_months = history.months[:-1]
    next_months = history.months[1:]
    next_month_map = map_from_arrays(
        constant_array(prior_months, "string"), constant_array(next_months, "string")
    )
    bands = history.snapshots(prior_months).select(
        "user",
        next_month_map[col("month")].alias("vintage"),
        band_name(col("credit_score")).alias("band"),
    )
    return (
        per_wallet.join(bands, ["user", "vintage"], "left")
        .groupBy("vintage", coalesce("band", lit("New")).alias("band"), "horizon_days")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("liquidation_rate", col("liquidated") / col("loans"))
    )
