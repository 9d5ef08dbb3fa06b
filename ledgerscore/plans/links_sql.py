"""DuckDB reference queries for the linked wallet jobs, using exhaustive search on small graphs."""

from ledgerscore.plans.shared_sql import WALLETS_CTE, query, scoring_cte

_GRAPH_CTE = f"""{WALLETS_CTE},
    named AS (
        SELECT "user" AS a, actionData.counterpartyId AS b FROM ledger
        WHERE a <> b AND b IN (SELECT "user" FROM wallets)),
    neighbours AS (SELECT DISTINCT unnest([a, b]) AS a, unnest([b, a]) AS b FROM named),
    links AS (
        SELECT * FROM neighbours
        QUALIFY count(*) OVER (PARTITION BY a) <= 20 AND count(*) OVER (PARTITION BY b) <= 20),
    reachable ("user", other) AS (
        SELECT "user", "user" FROM wallets
        UNION SELECT "user", b FROM reachable JOIN links ON a = other),
    members AS (
        SELECT "user", min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL)"""

LINKED_WALLET_GROUPS = query(_GRAPH_CTE, "SELECT * FROM members")

LINKED_GROUP_SCORES = query(
    _GRAPH_CTE,
    """pooled AS (
        SELECT group_id AS "user", type, timestamp, amountUSD
        FROM ledger JOIN members USING ("user"))""",
    scoring_cte("pools", "pooled"),
    """SELECT group_id, group_size, pools.transaction_count, pools.credit_score,
        min(wallets.credit_score) AS worst_member_score
    FROM members JOIN wallets USING ("user") JOIN pools ON pools."user" = group_id GROUP BY ALL""",
)

LIQUIDATION_DISTANCE = query(
    _GRAPH_CTE,
    """walks ("user", source, hops) AS (
        SELECT "user", "user", 0 FROM wallets WHERE LiquidationCall > 0
        UNION SELECT b, source, hops + 1
        FROM walks JOIN members USING ("user") JOIN links ON a = "user" WHERE hops < group_size)""",
    """SELECT "user", min(hops) AS hops, first(source ORDER BY hops, source) AS nearest
    FROM members LEFT JOIN walks USING ("user") GROUP BY ALL""",
)

NEIGHBOUR_BLENDED_SCORES = query(
    _GRAPH_CTE,
    """sweeps ("user", blended, step) AS (
        SELECT "user", credit_score::DOUBLE, 0 FROM wallets
        UNION ALL SELECT b, 0.5 * credit_score + 0.5 * avg(blended), step + 1
        FROM sweeps JOIN neighbours ON a = sweeps."user" JOIN wallets ON wallets."user" = b
        WHERE step < 60 GROUP BY b, credit_score, step)""",
    """SELECT "user", (SELECT count(*) FROM neighbours WHERE a = wallets."user") AS neighbours,
        credit_score, coalesce(blended, credit_score) AS blended_score
    FROM wallets LEFT JOIN (SELECT * FROM sweeps WHERE step = 60) USING ("user")""",
)
