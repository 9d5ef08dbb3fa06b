"""DuckDB SQL equivalents of the intermediate pipeline stages, from export to report."""

from ledgerscore.plans import ledger_sql
from ledgerscore.plans.reports_sql import (
    FEATURE_NAMES,
    SUMMARIES_CTE,
    describe_features_sql,
)
from ledgerscore.plans.shared_sql import (
    INPUT_COLUMNS,
    LEDGER_CTE,
    TRANSACTION_TYPES,
    WALLETS_CTE,
    WEIGHTS,
    finite_or_zero,
    unpivot_features,
    number,
    query,
)
from ledgerscore.plans.variants_sql import roles


def _select_from_ledger(columns: str) -> str:
    return query(LEDGER_CTE, f"SELECT seq, {columns} FROM ledger")


def _select_from_wallets(columns: str, source: str = "wallets") -> str:
    return query(WALLETS_CTE, f'SELECT "user", {columns} FROM {source}')


_DATE_COLUMNS = "first_transaction_date, last_transaction_date"
_LEDGER_STRING_COLUMNS = (
    "id user network type original_action assetSymbol createdAt updatedAt".split()
)

TABLE_SHAPE = """SELECT count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE wallet_txns))::INTEGER AS n_columns FROM wallet_txns"""

PREVIEW_ROWS = """SELECT seq, userWallet, timestamp, action, actionData.type, actionData.amount,
    actionData.assetPriceUSD FROM wallet_txns ORDER BY seq LIMIT 5"""

ACTION_COUNTS = "SELECT action, count(*) AS n FROM wallet_txns WHERE action IS NOT NULL GROUP BY ALL"

PROFILE_DATASET = query(
    LEDGER_CTE,
    f"""SELECT 'shape' AS section, unnest(['rows', 'columns']) AS item,
        unnest([n_rows, n_columns]) AS n FROM ({TABLE_SHAPE})
    UNION ALL SELECT 'non_null', column_name, non_null FROM ({ledger_sql.RAW_COLUMN_PROFILE})
    UNION ALL SELECT 'action', * FROM ({ACTION_COUNTS})
    UNION ALL SELECT 'type', type, count(*) FROM ledger GROUP BY type""",
)

UNWRAP_OBJECT_ID = _select_from_ledger("id")
UNWRAP_DATES = _select_from_ledger("createdAt, updatedAt")
DEDUPE_COLUMNS = "SELECT seq, action FROM wallet_txns"
CANONICAL_NAMES = _select_from_ledger('"user", original_action, id')

REQUIRE_COLUMNS = query(
    """named AS (
        SELECT userWallet AS "user", timestamp, action AS original_action, actionData.type,
            actionData.amount, actionData.assetPriceUSD FROM wallet_txns)""",
    ledger_sql.profile(
        "named",
        dict.fromkeys(
            ["user", "amount", "assetPriceUSD", "type", "original_action"], "string"
        )
        | {"timestamp": "bigint"},
    ),
)

RESOLVE_TYPE = _select_from_ledger("type, original_action")

COERCE_NUMERIC = f"""SELECT seq, {number("actionData.amount")} AS amount,
    {number("actionData.assetPriceUSD")} AS assetPriceUSD FROM wallet_txns"""

FILL_MISSING = _select_from_ledger("amount, assetPriceUSD")
AMOUNT_USD = _select_from_ledger("amount, assetPriceUSD, amountUSD")
PARSE_TIMESTAMP = _select_from_ledger("timestamp")

COLUMN_PROFILE = query(
    LEDGER_CTE,
    ledger_sql.profile(
        "ledger",
        dict.fromkeys(_LEDGER_STRING_COLUMNS, "string")
        | dict.fromkeys(["seq", "timestamp"], "bigint")
        | dict.fromkeys(["amount", "assetPriceUSD", "amountUSD"], "double"),
    ),
)

DISTINCT_TYPES = query(LEDGER_CTE, "SELECT DISTINCT type FROM ledger")
DISTINCT_WALLETS = "SELECT count(DISTINCT userWallet) AS n_wallets FROM wallet_txns"

WALLET_TOTALS = _select_from_wallets(
    f"transaction_count, {_DATE_COLUMNS}, total_volume_usd"
)
WALLET_AGE_DAYS = _select_from_wallets(f"{_DATE_COLUMNS}, wallet_age_days")
PIVOT_TYPE_COUNTS = _select_from_wallets(", ".join(TRANSACTION_TYPES))
PIVOT_TYPE_VOLUMES = _select_from_wallets(
    ", ".join(f"{txn_type}_total_usd" for txn_type in TRANSACTION_TYPES)
)

JOIN_FEATURE_BLOCKS = query(
    WALLETS_CTE,
    "SELECT * EXCLUDE (repay_to_borrow_ratio, redeem_to_deposit_ratio) FROM wallets_features",
)

REPAY_TO_BORROW_RATIO = _select_from_wallets(
    "Repay_total_usd, Borrow_total_usd, repay_to_borrow_ratio"
)
REDEEM_TO_DEPOSIT_RATIO = _select_from_wallets(
    "RedeemUnderlying_total_usd, Deposit_total_usd, redeem_to_deposit_ratio"
)
DESCRIBE_FEATURES = query(
    WALLETS_CTE,
    describe_features_sql(unpivot_features("wallets_features", FEATURE_NAMES)),
)

SELECT_ROLE_COLUMNS = query(LEDGER_CTE, roles("ledger"), "SELECT * FROM by_role")
SELECT_MODEL_INPUTS = _select_from_wallets(
    ", ".join(f"{name}::DOUBLE AS {name}" for name in WEIGHTS)
)
ZERO_NON_FINITE = _select_from_wallets(
    ", ".join(f"{finite_or_zero(name)} AS {name}" for name in WEIGHTS)
)
LOG_MONETARY = _select_from_wallets(INPUT_COLUMNS, "wallets_prepared")
MINMAX_FEATURES = _select_from_wallets(INPUT_COLUMNS, "wallets_scaled")
WEIGHTED_SCORE = _select_from_wallets("raw_score", "wallets_scaled")
RESCALE_SCORES = _select_from_wallets("scaled_score", "wallets_scaled")
TRUNCATE_SCORE = _select_from_wallets("scaled_score, credit_score", "wallets_scaled")

JOIN_SCORES = query(WALLETS_CTE, "SELECT * FROM wallets")
FILTER_SCORE_BAND = _select_from_wallets(
    "credit_score", "wallets WHERE credit_score BETWEEN 200 AND 799"
)
SCORE_OVERVIEW = query(SUMMARIES_CTE, "SELECT * FROM overview")
SCORE_HISTOGRAM = query(
    SUMMARIES_CTE,
    "SELECT band::INTEGER AS bin_lo, bin_lo + 50 AS bin_hi, wallets FROM bins",
)
RISK_BANDS_3 = query(SUMMARIES_CTE, "SELECT * FROM bands")
ORDER_BY_WALLET = _select_from_wallets("credit_score", 'wallets ORDER BY "user"')
SINK_SCORES_CSV = _select_from_wallets("credit_score")
