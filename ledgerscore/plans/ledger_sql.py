"""DuckDB reference queries for the jobs that build, profile and audit the ledger."""

from collections.abc import Mapping

from ledgerscore.plans.shared_sql import (
    LEDGER_CTE,
    MERGED_CTE,
    TICKS_CTE,
    WALLETS_CTE,
    number,
    query,
    format_utc,
)

_LEG_FIELDS = [
    f"{leg}.{field}"
    for leg in ("collateral", "principal")
    for field in ("symbol", "amount", "priceUSD")
]
_PAYLOAD_FIELDS = "type amount assetSymbol assetPriceUSD counterpartyId liquidatorId action memo".split()
_TOP_LEVEL_FIELDS = (
    "_id.$oid userWallet network txHash action createdAt.$date updatedAt.$date".split()
)


def profile(source: str, column_types: Mapping[str, str]) -> str:
    """Build a query that returns the declared type, non-null count and row count per dotted column name."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type,
            count("{name.replace(".", '"."')}") AS non_null, count(*) AS n_rows FROM {source}"""
        for name, data_type in column_types.items()
    )


def _is_invalid_number(text: str) -> str:
    return f"({text} IS NOT NULL AND NOT coalesce(isfinite({number(text)}), false))"


CLEAN_LEDGER = query(
    LEDGER_CTE,
    """SELECT seq, id, "user", network, type, original_action, timestamp, assetSymbol, amount,
        assetPriceUSD, amountUSD, createdAt, updatedAt FROM ledger""",
)

MERGE_TXN_CHANGES = query(MERGED_CTE, "SELECT * FROM merged")

PREVIEW_LEDGER = query(
    LEDGER_CTE, 'SELECT seq, "user", type, amountUSD FROM ledger ORDER BY seq LIMIT 20'
)

LEDGER_SUMMARY = query(
    LEDGER_CTE,
    """SELECT count(*) AS n_rows, count(*) - count("user") AS rows_without_wallet,
        count(DISTINCT "user") AS n_wallets, count(DISTINCT type) AS n_types,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM ledger""",
)

RAW_COLUMN_PROFILE = profile(
    "wallet_txns",
    dict.fromkeys(
        [
            *_TOP_LEVEL_FIELDS,
            *(f"actionData.{name}" for name in _PAYLOAD_FIELDS + _LEG_FIELDS),
        ],
        "string",
    )
    | {"seq": "bigint", "timestamp": "bigint", "actionData.route": "array<string>"},
)

DAILY_QUALITY_AUDIT = query(
    LEDGER_CTE,
    f"""SELECT coalesce({format_utc("timestamp", "%Y-%m-%d")}, 'unknown') AS day, count(*) AS n_rows,
        count(*) FILTER ("user" IS NULL) AS no_wallet, count(*) FILTER (type = 'nan') AS no_type,
        count(*) FILTER (actionData.amount IS NULL OR actionData.assetPriceUSD IS NULL)
            AS missing_value,
        count(*) FILTER ({_is_invalid_number("actionData.amount")}
            OR {_is_invalid_number("actionData.assetPriceUSD")}) AS bad_value,
        count(*) FILTER (amountUSD < 0) AS negative_value,
        count(*) FILTER (store_id IS NOT NULL AND seq > first_seq) AS repeats
    FROM (SELECT *, min(seq) OVER (PARTITION BY store_id) AS first_seq FROM ledger) GROUP BY 1""",
)

WALLET_SPELLINGS = query(
    WALLETS_CTE,
    """forms AS (
        SELECT *, translate(regexp_replace("user", '^ +| +$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical FROM wallets)""",
    """SELECT "user", canonical, regexp_full_match(canonical, '0x[0-9a-f]{40}') AS valid,
        count(*) OVER (PARTITION BY canonical) AS spellings, transaction_count, credit_score
    FROM forms QUALIFY NOT valid OR spellings > 1""",
)

REPRICE_LEDGER = query(
    LEDGER_CTE,
    TICKS_CTE,
    "quotes AS (SELECT symbol, tick_time, arg_max(price_usd, tick_id) AS quote FROM ticks GROUP BY ALL)",
    """priced AS (
        SELECT seq, CASE WHEN timestamp - tick_time <= 86400 THEN quote END AS feed_price,
            CASE WHEN isfinite(assetPriceUSD) AND assetPriceUSD > 0 THEN assetPriceUSD END AS own
        FROM ledger ASOF LEFT JOIN quotes ON assetSymbol = symbol AND timestamp >= tick_time
        WHERE assetSymbol IS NOT NULL AND timestamp IS NOT NULL)""",
    """SELECT seq, feed_price, coalesce(own, feed_price) AS price,
        CASE WHEN price IS NULL THEN 'missing' WHEN own IS NULL THEN 'filled'
             WHEN feed_price IS NULL THEN 'unchecked'
             WHEN abs(own - feed_price) > 0.2 * feed_price THEN 'deviates' ELSE 'ok' END AS status
    FROM priced""",
)
