"""DuckDB reference queries for the debt and collateral jobs."""

from ledgerscore.plans.shared_sql import (
    LEDGER_CTE,
    TICKS_CTE,
    WALLETS_CTE,
    band,
    finite_or_zero,
    number,
    query,
    scoring_cte,
    format_utc,
)

_BALANCES_CTE = """legs AS (
        SELECT seq, "user", timestamp,
            CASE WHEN type IN ('Borrow', 'Repay') THEN 'debt' ELSE 'collateral' END AS side,
            assetSymbol AS symbol, actionData.amount AS digits,
            CASE WHEN type IN ('Borrow', 'Deposit') THEN 1 ELSE -1 END AS direction
        FROM dated WHERE type IN ('Borrow', 'Repay', 'Deposit', 'RedeemUnderlying')
        UNION ALL SELECT seq, "user", timestamp, 'debt', actionData.principal.symbol,
            actionData.principal.amount, -1 FROM dated WHERE type = 'LiquidationCall'
        UNION ALL SELECT seq, "user", timestamp, 'collateral', actionData.collateral.symbol,
            actionData.collateral.amount, -1 FROM dated WHERE type = 'LiquidationCall'),
    nets AS (
        SELECT *, direction * digits::HUGEINT AS delta, sum(delta) OVER account AS net,
            sum(greatest(delta, 0)) OVER account AS added, row_number() OVER account AS step
        FROM legs WHERE symbol IS NOT NULL AND regexp_full_match(digits, '[0-9]{1,30}')
        WINDOW account AS (PARTITION BY "user", side, symbol ORDER BY timestamp, seq)),
    balances AS (
        SELECT *, net - least(0, min(net) OVER (PARTITION BY "user", side, symbol ORDER BY step))
            AS balance FROM nets)"""

_HEALTH_CTE = f"""{_BALANCES_CTE}, {TICKS_CTE},
    prices AS (
        SELECT symbol, last(price_usd ORDER BY tick_time, tick_id) AS price FROM ticks GROUP BY ALL),
    held AS (
        SELECT "user", side, balance::DOUBLE / pow(10, decimals) * price AS usd,
            usd * CASE WHEN is_stable THEN 1 ELSE 0.7 END AS stressed,
            {finite_or_zero("liquidation_threshold")} AS threshold
        FROM (SELECT "user", side, symbol, last(balance ORDER BY step) AS balance
              FROM balances GROUP BY ALL)
        LEFT JOIN reserve_assets USING (symbol) LEFT JOIN prices USING (symbol) WHERE balance > 0),
    healths AS (
        SELECT "user", coalesce(sum(usd) FILTER (side = 'collateral'), 0) AS collateral_usd,
            coalesce(sum(usd) FILTER (side = 'debt'), 0) AS debt_usd,
            count(*) - count(usd) AS unpriced,
            coalesce(sum(usd * threshold) FILTER (side = 'collateral'), 0)
                / nullif(debt_usd, 0) AS health,
            coalesce(sum(stressed * threshold) FILTER (side = 'collateral'), 0)
                / nullif(sum(stressed) FILTER (side = 'debt'), 0) AS stressed_health
        FROM held GROUP BY "user")"""


def _leg_value(leg: str) -> str:
    amount, price = (
        number(f"actionData.{leg}.{field}") for field in ("amount", "priceUSD")
    )
    decimals = (
        f"(SELECT decimals FROM reserve_assets WHERE symbol = actionData.{leg}.symbol)"
    )
    return f"""CASE WHEN {finite_or_zero(amount)} > 0 AND {finite_or_zero(price)} > 0
        THEN {amount} / pow(10, {decimals}) * {price} END"""


RUNNING_BALANCES = query(
    LEDGER_CTE,
    _BALANCES_CTE,
    """SELECT seq, side, "user", symbol, delta::DECIMAL(38, 0) AS delta,
        balance::DECIMAL(38, 0) AS balance FROM balances""",
)

REPAYMENT_MATCHING = query(
    LEDGER_CTE,
    _BALANCES_CTE,
    """SELECT loan.seq, "user", symbol, loan.delta::DECIMAL(38, 0) AS units,
        least(loan.delta, greatest(loan.added - max(later.added - later.balance), 0))::DECIMAL(38, 0)
            AS open_units,
        arg_min(later.seq, later.step) FILTER (later.added - later.balance >= loan.added)
            AS closed_seq,
        min(later.timestamp - loan.timestamp) FILTER (later.added - later.balance >= loan.added)
            AS seconds_to_close
    FROM balances loan JOIN balances later USING ("user", side, symbol)
    WHERE side = 'debt' AND loan.delta > 0 AND later.step >= loan.step
    GROUP BY loan.seq, "user", symbol, loan.delta, loan.added""",
)

WALLET_HEALTH = query(LEDGER_CTE, _HEALTH_CTE, "SELECT * FROM healths")

EXPOSURE_BY_BAND = query(
    WALLETS_CTE,
    _HEALTH_CTE,
    f"""debtors AS (
        SELECT healths.*, {band("credit_score")} AS band,
            debt_usd / sum(debt_usd) OVER (PARTITION BY band) AS share
        FROM healths JOIN wallets USING ("user") WHERE debt_usd > 0)""",
    """SELECT band, count("user") AS borrowers, coalesce(sum(debt_usd), 0) AS debt_usd,
        coalesce(sum(debt_usd) FILTER (health < 1), 0) AS unhealthy_debt_usd,
        coalesce(sum(debt_usd) FILTER (stressed_health < 1), 0) AS stressed_debt_usd,
        sum(share * share) AS concentration
    FROM (SELECT unnest(['High Risk', 'Medium Risk', 'Low Risk']) AS band)
    LEFT JOIN debtors USING (band) GROUP BY band""",
)

LIQUIDATION_LOSSES = query(
    LEDGER_CTE,
    f"""calls AS (
        SELECT "user", actionData.liquidatorId, {_leg_value("collateral")} AS seized,
            {_leg_value("principal")} AS cleared
        FROM ledger WHERE type = 'LiquidationCall' AND "user" IS NOT NULL)""",
    """SELECT "user", count(*) AS liquidations, count(DISTINCT liquidatorId) AS liquidators,
        count(seized + cleared) AS valued,
        coalesce(sum(seized) FILTER (cleared IS NOT NULL), 0) AS seized_usd,
        coalesce(sum(cleared) FILTER (seized IS NOT NULL), 0) AS cleared_usd
    FROM calls GROUP BY ALL""",
)

LOAN_VINTAGES = query(
    LEDGER_CTE,
    _BALANCES_CTE,
    f"""so_far AS (
        SELECT month, dated.* FROM (SELECT DISTINCT {format_utc("timestamp", "%Y-%m")} AS month FROM dated)
        JOIN dated ON {format_utc("timestamp", "%Y-%m")} <= month)""",
    scoring_cte("history", "so_far", by="month"),
    f"""debts AS (
        SELECT *, added - balance AS paid,
            lag(added - balance, 1, 0) OVER (PARTITION BY "user", symbol ORDER BY step) AS paid_before
        FROM balances JOIN (SELECT seq, type FROM ledger) USING (seq) WHERE side = 'debt'),
    outcomes AS (
        SELECT loan.seq, loan."user", {format_utc("loan.timestamp", "%Y-%m")} AS vintage, horizon_days,
            bool_or(later.type = 'LiquidationCall' AND least(later.paid, loan.added)
                > greatest(later.paid_before, loan.added - loan.delta)) AS was_liquidated,
            max(later.paid) >= loan.added AS was_paid
        FROM debts loan JOIN debts later USING ("user", symbol), (VALUES (7), (30), (90)) h(horizon_days)
        WHERE loan.delta > 0 AND later.timestamp <= loan.timestamp + horizon_days * 86400
            AND loan.timestamp + horizon_days * 86400 <= (SELECT max(timestamp) FROM ledger)
        GROUP BY loan.seq, loan."user", vintage, horizon_days, loan.added),
    banded AS (
        SELECT *, (SELECT arg_max(credit_score, month) FROM history
                   WHERE history."user" = outcomes."user" AND month < vintage) AS score
        FROM outcomes)""",
    f"""SELECT vintage, coalesce({band("score")}, 'New') AS band, horizon_days, count(*) AS loans,
        count(*) FILTER (was_liquidated) AS liquidated,
        count(*) FILTER (was_paid AND NOT was_liquidated) AS repaid,
        count(*) FILTER (NOT was_paid AND NOT was_liquidated) AS still_open,
        avg(was_liquidated::INTEGER) AS liquidation_rate
    FROM banded GROUP BY 1, 2, 3""",
)

DAILY_RESERVE_BOOK = query(
    LEDGER_CTE,
    _BALANCES_CTE,
    TICKS_CTE,
    """closing AS (
        SELECT midnight, "user", side, symbol, arg_max(balance, step) AS balance
        FROM (SELECT DISTINCT (timestamp // 86400 + 1) * 86400 AS midnight FROM balances)
        JOIN balances ON timestamp < midnight GROUP BY ALL),
    book AS (
        SELECT midnight, symbol, count(*) FILTER (side = 'collateral' AND balance > 0) AS depositors,
            count(*) FILTER (side = 'debt' AND balance > 0) AS borrowers,
            coalesce(sum(balance) FILTER (side = 'collateral'), 0)::DECIMAL(38, 0) AS collateral_units,
            coalesce(sum(balance) FILTER (side = 'debt'), 0)::DECIMAL(38, 0) AS debt_units
        FROM closing GROUP BY midnight, symbol),
    priced AS (
        SELECT *, (SELECT last(price_usd ORDER BY tick_time, tick_id) FROM ticks
                   WHERE ticks.symbol = book.symbol AND tick_time < midnight) AS price
        FROM book)""",
    f"""SELECT {format_utc("(midnight - 1)", "%Y-%m-%d")} AS day, symbol, depositors, borrowers, collateral_units,
        debt_units, price, collateral_units::DOUBLE / pow(10, decimals) * price AS collateral_usd,
        debt_units::DOUBLE / pow(10, decimals) * price AS debt_usd,
        debt_units::DOUBLE / nullif(collateral_units, 0)::DOUBLE AS utilisation
    FROM priced LEFT JOIN reserve_assets USING (symbol)""",
)
