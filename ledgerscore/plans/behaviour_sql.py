"""DuckDB reference queries for the protocol usage jobs that have exact results."""

from ledgerscore.plans.shared_sql import (
    LEDGER_CTE,
    WALLETS_CTE,
    finite_or_zero,
    query,
    scoring_cte,
    format_utc,
)

ACTIVITY_CUBE = query(
    LEDGER_CTE,
    f"""facts AS (
        SELECT coalesce({format_utc("timestamp", "%Y-%m")}, 'unknown') AS m,
            coalesce(network, 'unknown') AS n, type AS t, "user", amountUSD FROM ledger)""",
    f"""SELECT grouping(m, n, t)::INTEGER AS level, coalesce(m, 'all') AS month,
        coalesce(n, 'all') AS network, coalesce(t, 'all') AS type, count(*) AS txns,
        count(DISTINCT "user") AS wallets, sum({finite_or_zero("amountUSD")}) AS volume_usd
    FROM facts GROUP BY CUBE (m, n, t) HAVING count(*) > 0""",
)

COHORT_RETENTION = query(
    LEDGER_CTE,
    """visits AS (
        SELECT "user", date_trunc('month', make_timestamp(timestamp * 1000000)) AS month,
            min(month) OVER (PARTITION BY "user") AS start FROM dated)""",
    """counts AS (
        SELECT strftime(start, '%Y-%m') AS cohort,
            date_diff('month', start, month)::INTEGER AS months_since,
            count(DISTINCT "user") AS active FROM visits GROUP BY ALL)""",
    """SELECT *, active / first(active) OVER (PARTITION BY cohort ORDER BY months_since) AS retention
    FROM counts""",
)

HEAVY_WALLETS = """SELECT userWallet AS "user", count(*) AS txns FROM wallet_txns
    WHERE userWallet IS NOT NULL GROUP BY userWallet QUALIFY txns / sum(txns) OVER () >= 0.01"""

HISTORY_AT_BORROW = query(
    LEDGER_CTE,
    f"""SELECT seq, "user", count(*) OVER earlier AS prior_txns,
        count(*) FILTER (type = 'LiquidationCall') OVER earlier AS prior_liquidations,
        count(*) OVER (PARTITION BY "user" ORDER BY timestamp
            RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING) AS txns_30d,
        coalesce((timestamp - min(timestamp) OVER earlier) // 86400, 0) AS age_days,
        coalesce(sum(usd) FILTER (type = 'Repay') OVER earlier, 0)
            / nullif(coalesce(sum(usd) FILTER (type = 'Borrow') OVER earlier, 0) + 1, 0)
            AS prior_repay_ratio
    FROM (SELECT *, {finite_or_zero("amountUSD")} AS usd FROM dated)
    WINDOW earlier AS (PARTITION BY "user" ORDER BY timestamp
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY type = 'Borrow'""",
)

AUTOMATED_WALLETS = query(
    WALLETS_CTE,
    """gaps AS (
        SELECT "user", timestamp - lag(timestamp) OVER (PARTITION BY "user" ORDER BY timestamp) AS gap
        FROM (SELECT DISTINCT "user", timestamp FROM dated))""",
    """SELECT "user", count(*) AS moments, median(gap) AS median_gap,
        stddev_pop(gap) / avg(gap) AS gap_variation, gap_variation < 0.25 AS automated, credit_score
    FROM gaps JOIN wallets USING ("user") GROUP BY "user", credit_score HAVING count(*) >= 20""",
)

ROUND_TRIP_BORROWERS = query(
    WALLETS_CTE,
    """trips AS (
        SELECT "user", txHash, assetSymbol FROM ledger
        WHERE "user" IS NOT NULL AND txHash IS NOT NULL AND assetSymbol IS NOT NULL
        GROUP BY ALL HAVING bool_or(type = 'Borrow') AND bool_or(type = 'Repay'))""",
    """remaining AS (
        SELECT * FROM ledger WHERE seq NOT IN (
            SELECT seq FROM ledger JOIN trips USING ("user", txHash, assetSymbol)
            WHERE type IN ('Borrow', 'Repay')))""",
    scoring_cte("without_trips", "remaining"),
    """SELECT "user", count(*) AS round_trips, wallets.credit_score,
        without_trips.credit_score AS score_without
    FROM trips JOIN wallets USING ("user") LEFT JOIN without_trips USING ("user") GROUP BY ALL""",
)

LIQUIDATION_SURVIVAL = query(
    LEDGER_CTE,
    """starts AS (
        SELECT "user", min(timestamp) AS start FROM dated WHERE type = 'Borrow' GROUP BY "user")""",
    """lives AS (
        SELECT start, min(timestamp) FILTER (type = 'LiquidationCall' AND timestamp >= start) AS ended
        FROM starts JOIN dated USING ("user") GROUP BY "user", start)""",
    """days AS (
        SELECT (coalesce(ended, (SELECT max(timestamp) FROM dated)) - start) // 86400 AS day,
            count(ended) AS liquidated, count(*) - count(ended) AS censored FROM lives GROUP BY 1)""",
    """SELECT day, at_risk, liquidated, censored,
        product(1 - liquidated / at_risk) OVER (ORDER BY day) AS survival
    FROM (SELECT *, sum(liquidated + censored) OVER (ORDER BY day DESC)::BIGINT AS at_risk FROM days)""",
)
