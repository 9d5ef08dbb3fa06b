"""DuckDB reference queries for the jobs that compute, explain and refresh the standard scores."""

from ledgerscore.plans.shared_sql import (
    INPUT_COLUMNS,
    LEDGER_CTE,
    MERGED_CTE,
    WALLETS_CTE,
    WEIGHT_BY_INDEX,
    band,
    finite_or_zero,
    unpivot_features,
    nan_to_null,
    fitted_scoring_cte,
    query,
    scoring_cte,
    format_utc,
)

_SNAPSHOTS_CTE = f"""{LEDGER_CTE},
    months AS (
        SELECT month, lag(month) OVER (ORDER BY month) AS earlier
        FROM (SELECT DISTINCT {format_utc("timestamp", "%Y-%m")} AS month FROM dated)),
    known AS (SELECT * FROM months JOIN dated ON {format_utc("timestamp", "%Y-%m")} <= month),
    {scoring_cte("snapshots", "known", by="month")}"""

CREDIT_SCORES = query(WALLETS_CTE, 'SELECT "user", credit_score FROM wallets')

WALLET_FEATURES = query(WALLETS_CTE, "SELECT * FROM wallets_features")

WALLET_TYPE_PIVOT = query(
    LEDGER_CTE,
    'owned AS (SELECT * FROM ledger WHERE "user" IS NOT NULL)',
    """cells AS (
        SELECT "user", unnest((SELECT list(DISTINCT type) FROM owned)) AS type
        FROM (SELECT DISTINCT "user" FROM owned))""",
    f"""SELECT "user", type, count(seq) AS n, {nan_to_null("coalesce(sum(amountUSD), 0)")} AS total_usd
    FROM cells LEFT JOIN owned USING ("user", type) GROUP BY ALL""",
)

SCALED_MODEL_INPUTS = query(
    WALLETS_CTE, f'SELECT "user", {INPUT_COLUMNS}, raw_score FROM wallets_scaled'
)

RAW_SCORE_STATS = query(
    WALLETS_CTE,
    """SELECT count(*) AS wallets, min(raw_score) AS min_raw, max(raw_score) AS max_raw,
        avg(raw_score) AS mean_raw FROM wallets_scaled""",
)

SCORE_REASONS = query(
    WALLETS_CTE,
    f"""parts AS (
        SELECT *, {WEIGHT_BY_INDEX} AS weight,
            CASE WHEN weight > 0 THEN weight * (1 - value) ELSE -weight * value END AS shortfall
        FROM {unpivot_features("wallets_scaled")})""",
    """SELECT "user", feature, weight * value + 0 AS contribution, shortfall,
        row_number() OVER (PARTITION BY "user" ORDER BY round(shortfall, 9) DESC, place)::INTEGER
            AS reason_rank
    FROM parts""",
)

SCORE_RANKS = query(
    WALLETS_CTE,
    """SELECT "user", credit_score, rank() OVER (ORDER BY credit_score DESC) AS score_rank,
        100 * cume_dist() OVER (ORDER BY credit_score) AS percentile,
        row_number() OVER (ORDER BY credit_score DESC, "user") AS position,
        ((position - 1) * 10 // count(*) OVER () + 1)::INTEGER AS decile
    FROM wallets""",
)

TOP_RISKY_BORROWERS = query(
    WALLETS_CTE,
    f"""borrowers AS (
        SELECT network, "user", credit_score, count(*) AS borrows,
            sum({finite_or_zero("amountUSD")}) AS borrowed_usd
        FROM ledger JOIN wallets USING ("user")
        WHERE type = 'Borrow' AND network IS NOT NULL AND credit_score < 500 GROUP BY ALL)""",
    """SELECT network,
        row_number() OVER (PARTITION BY network ORDER BY borrowed_usd DESC, "user")::INTEGER AS place,
        "user", credit_score, borrows, borrowed_usd
    FROM borrowers WHERE borrowed_usd > 0 QUALIFY place <= 25""",
)

REFRESH_SCORES = query(
    MERGED_CTE,
    scoring_cte("earlier", "exported"),
    scoring_cte("later", "merged"),
    """SELECT "user", earlier.credit_score AS old_score, later.credit_score AS new_score,
        coalesce(later.transaction_count, 0) AS transaction_count,
        CASE WHEN old_score IS NULL THEN 'new' WHEN new_score IS NULL THEN 'gone'
             WHEN old_score = new_score THEN 'same' ELSE 'changed' END AS status
    FROM earlier FULL JOIN later USING ("user")""",
)

SCORE_MOVEMENT_CAUSES = query(
    MERGED_CTE,
    scoring_cte("earlier", "exported"),
    scoring_cte("later", "merged"),
    fitted_scoring_cte("rated", "later_prepared", "earlier"),
    """SELECT "user", earlier.credit_score AS old_score, later.credit_score AS new_score,
        rated.credit_score - old_score AS own_change, new_score - rated.credit_score AS scale_change
    FROM earlier JOIN later USING ("user") JOIN rated USING ("user")""",
)

BACKFILL_SCORE_SNAPSHOTS = query(
    _SNAPSHOTS_CTE,
    'SELECT month, "user", transaction_count, credit_score FROM snapshots',
)

BAND_MIGRATION = query(
    _SNAPSHOTS_CTE,
    f"""moves AS (
        SELECT later.month, coalesce({band("prior.credit_score")}, 'New') AS from_band,
            {band("later.credit_score")} AS to_band, count(*) AS wallets
        FROM snapshots later JOIN months USING (month)
        LEFT JOIN snapshots prior ON prior.month = earlier AND prior."user" = later."user"
        WHERE earlier IS NOT NULL GROUP BY ALL)""",
    "SELECT *, wallets / sum(wallets) OVER (PARTITION BY month, from_band) AS share FROM moves",
)

SCORE_DRIFT = query(
    _SNAPSHOTS_CTE,
    """shares AS (
        SELECT month, earlier, bin, count(*) AS wallets, avg(credit_score) AS mean_score,
            (count(*) FILTER (least(credit_score // 50, 19) = bin) + 0.5) / (count(*) + 10) AS share
        FROM (SELECT *, unnest(range(20)) AS bin FROM months) JOIN snapshots USING (month)
        GROUP BY month, earlier, bin)""",
    """SELECT a.month, a.wallets, min(a.mean_score) AS mean_score,
        sum((a.share - b.share) * ln(a.share / b.share)) AS psi
    FROM shares a LEFT JOIN shares b ON b.month = a.earlier AND b.bin = a.bin GROUP BY ALL""",
)
