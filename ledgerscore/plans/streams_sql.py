"""DuckDB SQL equivalents of each streaming job's output after all input has been processed."""

from ledgerscore.plans import scores_sql
from ledgerscore.plans.exports_sql import INGESTED_LINES_CTE
from ledgerscore.plans.shared_sql import (
    LEDGER_CTE,
    MERGED_CTE,
    WALLETS_CTE,
    band,
    features,
    finite_or_zero,
    ledger,
    query,
)

STREAM_INGEST_LINES = query(
    INGESTED_LINES_CTE,
    f"""SELECT file_name, status, count(*) AS lines, sum({finite_or_zero("amountUSD")}) AS volume_usd
    FROM ingested GROUP BY ALL""",
)

STREAM_DROP_REPEATS = query(
    LEDGER_CTE,
    """SELECT seq, id, "user", type, timestamp, amountUSD FROM ledger
    QUALIFY store_id IS NULL OR seq = min(seq) OVER (PARTITION BY store_id, store_version)""",
)

STREAM_APPLY_CHANGES = query(
    MERGED_CTE,
    features("totals", "merged"),
    """SELECT "user", transaction_count, LiquidationCall, total_volume_usd, first_transaction_date,
        last_transaction_date FROM totals""",
)

STREAM_WALLET_FEATURES = scores_sql.WALLET_FEATURES

STREAM_CREDIT_SCORES = query(
    WALLETS_CTE,
    f'SELECT "user", credit_score, {band("credit_score")} AS band FROM wallets',
)

STREAM_HOURLY_ACTIVITY = query(
    LEDGER_CTE,
    f"""SELECT timestamp // 3600 * 3600 AS hour_start, type, count(*) AS txns,
        sum({finite_or_zero("amountUSD")}) AS volume_usd
    FROM ledger WHERE timestamp IS NOT NULL GROUP BY ALL""",
)

STREAM_WALLET_SESSIONS = query(
    LEDGER_CTE,
    """gaps AS (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY "user" ORDER BY timestamp) AS gap
        FROM dated)""",
    """numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY "user" ORDER BY timestamp) AS burst
        FROM gaps)""",
    """SELECT "user", min(timestamp) AS session_start, max(timestamp) AS session_end,
        count(*) AS txns, count(*) FILTER (type = 'Borrow') AS borrows
    FROM numbered GROUP BY "user", burst""",
)

STREAM_LIQUIDATION_ALERTS = query(
    LEDGER_CTE,
    """SELECT seizure.seq, "user", seizure.timestamp, count(*) AS recent_borrows,
        min(seizure.timestamp - loan.timestamp) AS seconds_since_borrow
    FROM dated seizure JOIN dated loan USING ("user")
    WHERE seizure.type = 'LiquidationCall' AND loan.type = 'Borrow'
        AND seizure.timestamp - loan.timestamp BETWEEN 0 AND 604800
    GROUP BY ALL""",
)

STREAM_RISKY_BORROWS = query(
    WALLETS_CTE,
    ledger("changes", "txn_changes"),
    """SELECT DISTINCT change_seq, "user", timestamp, amountUSD, credit_score,
        CASE WHEN credit_score IS NULL THEN 'unscored' ELSE 'low_score' END AS reason
    FROM changes LEFT JOIN wallets USING ("user")
    WHERE op = 'insert' AND type = 'Borrow' AND "user" IS NOT NULL
        AND coalesce(credit_score, 0) < 500""",
)
