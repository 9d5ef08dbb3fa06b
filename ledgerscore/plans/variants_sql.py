"""DuckDB SQL equivalents of the scoring variant jobs."""

from ledgerscore.plans.exports_sql import INGESTED_LINES_CTE
from ledgerscore.plans.shared_sql import (
    INPUTS_SUBQUERY,
    LEDGER_CTE,
    MERGED_CTE,
    WALLETS_CTE,
    WEIGHT_BY_INDEX,
    WEIGHTS,
    band,
    features,
    finite_or_zero,
    unpivot_features,
    min_max_scale,
    nan_to_null,
    fitted_scoring_cte,
    prepared_inputs_cte,
    query,
    scaled,
    scoring_cte,
)


def roles(source: str) -> str:
    """Build CTEs that infer roles from a ledger's transaction types and aggregate wallet totals per role."""

    def role_total_sql(role: str) -> str:
        return f"coalesce(sum(amountUSD) FILTER (type = (SELECT {role} FROM roles)), 0)"

    return f"""kinds AS (
        SELECT type, CASE WHEN type ILIKE '%repay%' THEN 'repay'
                          WHEN type ILIKE '%borrow%' THEN 'borrow'
                          WHEN type ILIKE '%redeem%' THEN 'redeem'
                          WHEN type ILIKE '%deposit%' THEN 'deposit' END AS part
        FROM {source} WHERE "user" IS NOT NULL),
    roles AS (
        SELECT max(type) FILTER (part = 'repay') AS repay, max(type) FILTER (part = 'borrow') AS borrow,
            max(type) FILTER (part = 'redeem') AS redeem,
            max(type) FILTER (part = 'deposit') AS deposit,
            min(type) FILTER (type ILIKE '%liquidation%') AS liquidation,
            min(type) FILTER (type ILIKE '%deposit%') AS first_deposit
        FROM kinds),
    by_role AS (
        SELECT "user", {nan_to_null(role_total_sql("repay"))} AS repay, {nan_to_null(role_total_sql("borrow"))} AS borrow,
            {nan_to_null(role_total_sql("redeem"))} AS redeem, {nan_to_null(role_total_sql("deposit"))} AS deposit,
            count(*) FILTER (type = (SELECT liquidation FROM roles))::DOUBLE AS scored_liquidation,
            {nan_to_null(role_total_sql("first_deposit"))} AS scored_deposit
        FROM {source} WHERE "user" IS NOT NULL GROUP BY "user")"""


def _role_ratio_sql(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN (SELECT roles.{numerator} IS NULL OR roles.{denominator} IS NULL FROM roles) THEN 0
        ELSE {nan_to_null(f"by_role.{numerator} / nullif(by_role.{denominator} + 1, 0)")} END"""


SCORE_WITH_SAVED_BOUNDS = query(
    WALLETS_CTE,
    INGESTED_LINES_CTE,
    features("arrivals", "good"),
    prepared_inputs_cte("arrivals_prepared", "arrivals"),
    fitted_scoring_cte("rated", "arrivals_prepared", "wallets"),
    'SELECT *, "user" IN (SELECT "user" FROM wallets) AS known FROM rated',
)

SCORES_FROM_ACTIONS = query(
    WALLETS_CTE,
    "actions AS (SELECT * REPLACE (coalesce(original_action, 'nan') AS type) FROM ledger)",
    roles("actions"),
    f"""inputs AS (
        SELECT "user", wallet_age_days, transaction_count, total_volume_usd,
            scored_liquidation AS LiquidationCall, scored_deposit AS Deposit_total_usd,
            {_role_ratio_sql("repay", "borrow")} AS repay_to_borrow_ratio,
            {_role_ratio_sql("redeem", "deposit")} AS redeem_to_deposit_ratio
        FROM wallets_features JOIN by_role USING ("user"))""",
    prepared_inputs_cte("inputs_prepared", "inputs"),
    scaled("inputs_scaled", "inputs_prepared"),
    """SELECT "user", inputs.transaction_count, inputs.repay_to_borrow_ratio,
        redeem_to_deposit_ratio, credit_score FROM inputs JOIN inputs_scaled USING ("user")""",
)

SCORES_BY_NETWORK = query(
    LEDGER_CTE,
    "placed AS (SELECT * FROM ledger WHERE network IS NOT NULL)",
    scoring_cte("wallets", "placed", by="network"),
    'SELECT network, "user", transaction_count, credit_score FROM wallets',
)

SCORES_BY_WEIGHT_SET = query(
    WALLETS_CTE,
    f"""sums AS (
        SELECT set_name, "user", sum({finite_or_zero("weight")} * value ORDER BY place) AS raw
        FROM weight_sets JOIN {unpivot_features("wallets_scaled")} USING (feature) GROUP BY ALL)""",
    """cells AS (
        SELECT "user", credit_score AS standard,
            unnest((SELECT list(DISTINCT set_name) FROM weight_sets)) AS set_name FROM wallets)""",
    f"""SELECT set_name, "user",
        floor({min_max_scale("coalesce(raw, 0)", "PARTITION BY set_name")} * 1000)::INTEGER AS credit_score,
        credit_score - standard AS score_change
    FROM cells LEFT JOIN sums USING (set_name, "user")""",
)

INPUT_ABLATION = query(
    WALLETS_CTE,
    f"""sums AS (
        SELECT omitted, "user", sum({WEIGHT_BY_INDEX} * value ORDER BY place) AS raw
        FROM (SELECT *, unnest({list(WEIGHTS)}) AS omitted FROM {unpivot_features("wallets_scaled")})
        WHERE feature <> omitted GROUP BY ALL)""",
    f"""rescored AS (
        SELECT *, floor({min_max_scale("raw", "PARTITION BY omitted")} * 1000)::INTEGER AS score FROM sums)""",
    f"""SELECT feature, avg(abs(score - credit_score)) AS mean_abs_change,
        max(abs(score - credit_score)) AS max_abs_change,
        count(*) FILTER ({band("score")} <> {band("credit_score")}) AS band_changes
    FROM rescored JOIN wallets USING ("user") RIGHT JOIN {INPUTS_SUBQUERY} ON feature = omitted
    GROUP BY feature""",
)

SCORES_WITHOUT_REPEATS = query(
    MERGED_CTE,
    scoring_cte("wallets", "ledger"),
    scoring_cte("kept", "exported"),
    """SELECT "user", wallets.transaction_count - coalesce(kept.transaction_count, 0) AS dropped,
        wallets.credit_score, kept.credit_score AS deduplicated_score
    FROM wallets LEFT JOIN kept USING ("user")""",
)

SCORES_IN_REAL_USD = query(
    LEDGER_CTE,
    """converted AS (
        SELECT * REPLACE (amountUSD / pow(10, decimals) AS amountUSD)
        FROM ledger LEFT JOIN reserve_assets ON symbol = assetSymbol)""",
    scoring_cte("wallets", "converted"),
    """SELECT "user", total_volume_usd,
        count(*) FILTER (symbol IS NULL AND amount <> 0) AS unconverted, credit_score
    FROM wallets JOIN converted USING ("user") GROUP BY ALL""",
)

SCORES_WINSORIZED = query(
    WALLETS_CTE,
    'clipped AS (SELECT "user", {} FROM wallets_prepared)'.format(
        ", ".join(f"""least(greatest({name}, quantile_cont({name}, 0.01) OVER ()),
                quantile_cont({name}, 0.99) OVER ()) AS {name}""" for name in WEIGHTS)
    ),
    scaled("rescored", "clipped"),
    """SELECT "user", rescored.credit_score,
        rescored.credit_score - wallets.credit_score AS score_change
    FROM rescored JOIN wallets USING ("user")""",
)

SCORES_RECENCY_WEIGHTED = query(
    LEDGER_CTE,
    "faded AS (SELECT *, pow(0.5, (max(timestamp) OVER () - timestamp) / 2592000) AS w FROM dated)",
    scoring_cte("wallets", "faded", weight="w"),
    'SELECT "user", transaction_count AS weighted_count, credit_score FROM wallets',
)

SCORES_BY_ADDRESS = query(
    LEDGER_CTE,
    """respelled AS (
        SELECT lower(trim("user")) AS "user", ledger."user" AS spelling, type, timestamp, amountUSD
        FROM ledger WHERE regexp_full_match(ledger."user", ' *0[xX][0-9a-fA-F]{40} *'))""",
    scoring_cte("wallets", "respelled"),
    """SELECT "user" AS address, count(DISTINCT spelling) AS spellings, transaction_count, credit_score
    FROM wallets JOIN respelled USING ("user") GROUP BY ALL""",
)
