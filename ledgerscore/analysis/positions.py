"""Debt and collateral positions in exact base units, and their USD valuation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from ledgerscore.analysis.quality import filter_valid_ticks
from ledgerscore.functions.bands import THREE_BANDS, band_name
from ledgerscore.functions.columns import explode_rows, column, constant_table
from ledgerscore.functions.numbers import (
    finite_or_zero,
    to_whole_tokens,
    is_positive_finite,
    parse_number,
    sum_where,
)
from ledgerscore.ledger.cleaning import (
    BORROW,
    DEPOSIT,
    LIQUIDATION,
    REDEEM,
    REPAY,
    clean,
    dated_rows,
    flatten,
)
from ledgerscore.operators.running import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    max_of,
    min_of,
    with_running_aggregates,
    sum_of,
)
from ledgerscore.operators.skew import HotKeys, broadcast_if_small
from ledgerscore.sources.scratch import materialize

UNITS_TYPE = "decimal(38, 0)"
DEBT, COLLATERAL = "debt", "collateral"

# Price multiplier applied to non-stablecoin assets in the stress test.
STRESSED_PRICE_SHARE = 0.7

# Side -> (transaction type that increases it, type that decreases it, liquidation leg).
_SIDES = {
    DEBT: (BORROW, REPAY, "principal"),
    COLLATERAL: (DEPOSIT, REDEEM, "collateral"),
}
_ACCOUNT_KEYS = ("user", "side", "symbol")
_ORDER_COLUMNS = ("timestamp", "seq")


def movements(export_df: DataFrame) -> DataFrame:
    """Convert export rows into signed balance changes (`delta`) per account.

    An account is a wallet's debt or collateral in one asset. Amounts are parsed from strings
    because a double would lose precision.
    """
    ledger_df = dated_rows(
        clean(flatten(export_df).withColumn("_units", col("amount").cast("string")))
    )
    tx_type = col("type")

    def build_movement(
        side: str, increase_type: str, decrease_type: str, leg: str
    ) -> dict[str, Column | str]:
        def resolve_field(column_name: str, leg_field: str) -> Column:
            liquidation_case = when(
                tx_type == LIQUIDATION, column(f"{leg}.{leg_field}")
            )
            return liquidation_case.when(
                tx_type.isin(increase_type, decrease_type), col(column_name)
            )

        return {
            "side": side,
            "symbol": resolve_field("assetSymbol", "symbol"),
            "digits": resolve_field("_units", "amount"),
            "adds": tx_type == increase_type,
        }

    side_rows = explode_rows(
        build_movement(side, *spec) for side, spec in _SIDES.items()
    )
    units = col("digits").try_cast(UNITS_TYPE)
    delta = when(col("adds"), units).otherwise(-units)
    return (
        ledger_df.select(
            "user",
            *_ORDER_COLUMNS,
            (tx_type == LIQUIDATION).alias("liquidates"),
            side_rows,
        )
        .filter(col("symbol").isNotNull() & col("digits").rlike(r"^\d{1,30}\z"))
        .select(*_ACCOUNT_KEYS, *_ORDER_COLUMNS, delta.alias("delta"), "liquidates")
    )


def _find_hot_wallets(movements_df: DataFrame) -> HotKeys:
    # Key by wallet rather than account, so hot rows can be split off before being exploded into movements.
    return HotKeys.find(movements_df, ["user"])


def _balance(net: Column, min_net: Column) -> Column:
    # A balance floored at zero equals the running sum minus its running minimum, if that is negative.
    return (net - least(min_net, lit(0))).cast(UNITS_TYPE)


def balances(movements_df: DataFrame) -> DataFrame:
    """Add the account's `balance_before` and resulting `balance` to each movement, both floored at zero."""
    passes = {"net": sum_of("delta")}, {"lowest": min_of("net", PRECEDING_FRAME)}
    running_df = with_running_aggregates(
        movements_df,
        _ACCOUNT_KEYS,
        _ORDER_COLUMNS,
        *passes,
        hot=_find_hot_wallets(movements_df),
    )
    return running_df.select(
        *movements_df.columns,
        _balance_after().alias("balance"),
        _balance_before().alias("balance_before"),
    )


def _balance_after() -> Column:
    return _balance(col("net"), least("lowest", "net"))


def _balance_before() -> Column:
    return _balance(col("net") - col("delta"), col("lowest"))


def open_positions(movements_df: DataFrame) -> DataFrame:
    """Return the accounts whose final `balance` is positive."""
    running_df = with_running_aggregates(
        movements_df,
        _ACCOUNT_KEYS,
        _ORDER_COLUMNS,
        {"net": sum_of("delta")},
        hot=_find_hot_wallets(movements_df),
    )
    balances_df = running_df.groupBy(*_ACCOUNT_KEYS).agg(
        _balance(F.sum("delta"), F.min("net")).alias("balance")
    )
    return balances_df.filter(col("balance") > 0)


def match_repayments(movements_df: DataFrame) -> DataFrame:
    """Match repayments to loans in FIFO order, returning each loan's outstanding units or closing movement.

    A loan is closed by the first payment at which the account's cumulative amount paid reaches the cumulative
    amount borrowed through that loan, so sorting loans and payments by those totals matches them.
    """
    delta = col("delta")
    is_loan = delta > 0
    totals_df, hot_keys = _debt_totals(movements_df)
    cumulative_units = when(is_loan, col("lent")).otherwise(col("paid"))
    cumulative_df = totals_df.select(
        *_ACCOUNT_KEYS, *_ORDER_COLUMNS, delta, cumulative_units.alias("mark")
    )
    matched_df = with_running_aggregates(
        cumulative_df,
        _ACCOUNT_KEYS,
        [desc("mark"), is_loan, "seq"],
        {
            "closer": min_of(when(~is_loan, struct(*_ORDER_COLUMNS))),
            "paid_in_all": max_of(when(~is_loan, col("mark")), UNBOUNDED_FRAME),
        },
        hot=hot_keys,
    )
    unpaid = col("mark") - coalesce("paid_in_all", lit(0))
    return matched_df.filter(is_loan).select(
        "seq",
        "user",
        "symbol",
        delta.alias("units"),
        least(delta, greatest(unpaid, lit(0))).cast(UNITS_TYPE).alias("open_units"),
        col("closer.seq").alias("closed_seq"),
        (col("closer.timestamp") - col("timestamp")).alias("seconds_to_close"),
    )


def loan_outcomes(movements_df: DataFrame) -> DataFrame:
    """Return each loan's `user` and `timestamp`, with its `cleared_at` and `liquidated_at` times, if any.

    `liquidated_at` is the time of the first liquidation to repay part of the loan: the first whose cumulative
    amount paid exceeds the amount borrowed before the loan, unless the loan was already fully repaid.
    """
    movements_df = materialize(movements_df.filter(col("side") == DEBT))
    totals_df, hot_keys = _debt_totals(movements_df)
    is_loan = col("delta") > 0
    events_df = totals_df.filter(
        is_loan | (col("liquidates") & (col("paid") > col("paid_before")))
    )
    cumulative_df = events_df.withColumn(
        "mark", when(is_loan, col("lent") - col("delta")).otherwise(col("paid"))
    )
    first_liquidation = min_of(when(~is_loan, struct(*_ORDER_COLUMNS, "paid_before")))
    matched_df = with_running_aggregates(
        cumulative_df,
        _ACCOUNT_KEYS,
        [desc("mark"), ~is_loan, "seq"],
        {"first": first_liquidation},
        hot=hot_keys,
    )
    liquidated_at = when(col("first.paid_before") < col("lent"), col("first.timestamp"))
    loans_df = matched_df.filter(is_loan).select(
        "seq", "timestamp", liquidated_at.alias("liquidated_at")
    )
    cleared_at = (col("timestamp") + col("seconds_to_close")).alias("cleared_at")
    return loans_df.join(match_repayments(movements_df), "seq").select(
        "user", "timestamp", cleared_at, "liquidated_at"
    )


def _debt_totals(movements_df: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return debt movements with running account totals (`lent`, `paid`, `paid_before` for payments) and hot keys."""
    delta = col("delta")
    debt_df = movements_df.filter((col("side") == DEBT) & (delta != 0))
    hot_keys = _find_hot_wallets(debt_df)
    passes = {"net": sum_of(delta), "lent": sum_of(when(delta > 0, delta))}, {
        "lowest": min_of("net", PRECEDING_FRAME)
    }
    paid_columns = {
        "paid": col("lent") - _balance_after(),
        "paid_before": col("lent") - _balance_before(),
    }
    return (
        with_running_aggregates(
            debt_df, _ACCOUNT_KEYS, _ORDER_COLUMNS, *passes, hot=hot_keys
        ).withColumns(paid_columns),
        hot_keys,
    )


def health(
    positions_df: DataFrame, ticks_df: DataFrame, assets_df: DataFrame
) -> DataFrame:
    """Value each wallet's positions at the latest prices. A wallet with `health` below 1 can be liquidated."""
    latest_price = max_by("price_usd", struct("tick_time", "tick_id")).alias("price")
    priced_assets_df = (
        filter_valid_ticks(ticks_df)
        .groupBy("symbol")
        .agg(latest_price)
        .join(assets_df, "symbol")
    )
    market_value = to_whole_tokens(col("balance"), col("decimals")) * col("price")
    valued_df = positions_df.join(
        broadcast_if_small(priced_assets_df), "symbol", "left"
    ).withColumn("usd", market_value)
    usd = col("usd")
    stressed_usd = when(col("is_stable"), usd).otherwise(usd * STRESSED_PRICE_SHARE)

    def sum_side(side: str, value: Column) -> Column:
        return sum_where(col("side") == side, value)

    def compute_health_factor(value: Column) -> Column:
        adjusted_value = value * finite_or_zero(col("liquidation_threshold"))
        return try_divide(sum_side(COLLATERAL, adjusted_value), sum_side(DEBT, value))

    return valued_df.groupBy("user").agg(
        sum_side(COLLATERAL, usd).alias("collateral_usd"),
        sum_side(DEBT, usd).alias("debt_usd"),
        count_if(usd.isNull()).alias("unpriced"),
        compute_health_factor(usd).alias("health"),
        compute_health_factor(stressed_usd).alias("stressed_health"),
    )


def exposure(health_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Aggregate outstanding debt per risk band: total, amount at risk and Herfindahl concentration."""
    debt = col("debt_usd")
    wallet_bands_df = scores_df.select(
        "user", band_name(col("credit_score")).alias("band")
    )
    all_bands_df = constant_table(
        scores_df.sparkSession, [{"band": band.name} for band in THREE_BANDS]
    )
    borrowers_df = health_df.filter(debt > 0).join(wallet_bands_df, "user")
    return (
        borrowers_df.unionByName(all_bands_df, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            count("user").alias("borrowers"),
            sum_where(debt > 0, debt).alias("debt_usd"),
            sum_where(col("health") < 1, debt).alias("unhealthy_debt_usd"),
            sum_where(col("stressed_health") < 1, debt).alias("stressed_debt_usd"),
            try_divide(F.sum(debt * debt), F.pow(F.sum(debt), 2)).alias(
                "concentration"
            ),
        )
    )


def value_liquidations(ledger_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Sum each wallet's seized collateral and cleared debt in USD, over liquidations that can be `valued`."""
    decimals_df = broadcast_if_small(assets_df.select("symbol", "decimals"))
    liquidations_df = ledger_df.filter(
        (col("type") == LIQUIDATION) & col("user").isNotNull()
    )
    for leg, name in (("collateral", "seized"), ("principal", "cleared")):
        amount, price = (
            parse_number(column(f"{leg}.{field}")) for field in ("amount", "priceUSD")
        )
        is_valid = is_positive_finite(amount) & is_positive_finite(price)
        liquidations_df = (
            liquidations_df.join(
                decimals_df, column(f"{leg}.symbol") == col("symbol"), "left"
            )
            .withColumn(
                name, when(is_valid, to_whole_tokens(amount, col("decimals")) * price)
            )
            .drop("symbol", "decimals")
        )
    is_valued = col("seized").isNotNull() & col("cleared").isNotNull()
    return liquidations_df.groupBy("user").agg(
        count("*").alias("liquidations"),
        count_distinct("liquidatorId").alias("liquidators"),
        count_if(is_valued).alias("valued"),
        sum_where(is_valued, col("seized")).alias("seized_usd"),
        sum_where(is_valued, col("cleared")).alias("cleared_usd"),
    )
