"""DuckDB reference queries for the score reporting and validation jobs."""

from ledgerscore.plans.shared_sql import (
    INPUTS_SUBQUERY,
    LABELLED_CTE,
    LEDGER_CTE,
    STATISTICS,
    TRANSACTION_TYPES,
    WALLETS_CTE,
    band,
    unpivot_features,
    nan_to_null,
    query,
    scoring_cte,
)

FEATURE_NAMES = ", ".join(
    [
        "transaction_count, first_transaction_date, last_transaction_date, total_volume_usd",
        "wallet_age_days, repay_to_borrow_ratio, redeem_to_deposit_ratio",
        *(f"{txn_type}, {txn_type}_total_usd" for txn_type in TRANSACTION_TYPES),
    ]
)


def _count_by_band(ranges_sql: str) -> str:
    return f"""SELECT band, count(credit_score) AS wallets,
        100 * count(credit_score) / nullif((SELECT count(*) FROM wallets), 0) AS pct
    FROM ({ranges_sql}) AS ranges (band, low, high)
    LEFT JOIN wallets ON credit_score BETWEEN low AND high GROUP BY band"""


def describe_features_sql(source: str, by: str = "") -> str:
    """Build SQL that summarises a long-format table's finite values, with a null `std` for dates."""
    return f"""SELECT * REPLACE (CASE WHEN column_name NOT LIKE '%_date' THEN std END AS std) FROM (
        SELECT {by and by + ","} feature AS column_name, {STATISTICS}
        FROM (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM {source})
        GROUP BY ALL)"""


SUMMARIES_CTE = f"""{WALLETS_CTE},
    overview AS (
        SELECT count(*) AS wallets, avg(credit_score) AS mean, median(credit_score) AS median,
            stddev_samp(credit_score) AS std, min(credit_score) AS min, max(credit_score) AS max
        FROM wallets),
    bins AS ({_count_by_band("SELECT i, i, i + 49 + (i = 950)::INTEGER FROM range(0, 1000, 50) r (i)")}),
    bands AS ({
    _count_by_band("VALUES ('High Risk', 0, 199), ('Medium Risk', 200, 799), ('Low Risk', 800, 1000)")
})"""

SCORE_REPORT = query(
    SUMMARIES_CTE,
    """SELECT 'overview' AS section, 'all' AS item,
        unnest(['wallets', 'mean', 'median', 'std', 'min', 'max']) AS metric,
        unnest([wallets, mean, median, std, min, max]::DOUBLE[]) AS value FROM overview
    UNION ALL SELECT 'histogram', band::VARCHAR, 'wallets', wallets FROM bins
    UNION ALL SELECT 'band', band, unnest(['wallets', 'pct']), unnest([wallets, pct]) FROM bands""",
)

RISK_BANDS_4 = query(
    WALLETS_CTE,
    _count_by_band("""VALUES ('High Risk', 0, 199), ('Medium-High Risk', 200, 499),
                  ('Medium Risk', 500, 799), ('Low Risk', 800, 999)"""),
)

HIGH_RISK_WALLETS = query(WALLETS_CTE, "SELECT * FROM wallets WHERE credit_score < 200")

DESCRIBE_COHORTS = query(
    WALLETS_CTE,
    f"""cells AS (
        SELECT {band("credit_score")} AS band, feature, value
        FROM wallets JOIN {unpivot_features("wallets", FEATURE_NAMES + ", credit_score")} USING ("user")
        WHERE band <> 'Medium Risk')""",
    describe_features_sql("cells", by="band"),
)

DESCRIBE_MODEL_INPUTS = query(
    WALLETS_CTE,
    f"""SELECT feature, count(wallet) - count(value) AS non_finite, {STATISTICS}
    FROM {INPUTS_SUBQUERY} LEFT JOIN (
        SELECT feature, "user" AS wallet, CASE WHEN isfinite(value) THEN value END AS value
        FROM {unpivot_features("wallets_features")}) USING (feature)
    GROUP BY feature""",
)

INPUT_CORRELATIONS = query(
    WALLETS_CTE,
    f"""ranked AS (
        SELECT *, rank() OVER (PARTITION BY feature ORDER BY round(value, 9))
            + (count(*) OVER (PARTITION BY feature, round(value, 9)) - 1) / 2 AS mean_rank
        FROM {unpivot_features("wallets_prepared")})""",
    f"""SELECT x.feature AS feature_a, y.feature AS feature_b,
        {nan_to_null("corr(a.value, b.value)")} AS pearson,
        {nan_to_null("corr(a.mean_rank, b.mean_rank)")} AS spearman
    FROM {INPUTS_SUBQUERY} x JOIN {INPUTS_SUBQUERY} y ON x.place < y.place
    LEFT JOIN ranked a ON a.feature = x.feature
    LEFT JOIN ranked b ON b.feature = y.feature AND a."user" = b."user" GROUP BY ALL""",
)

SCORE_BACKTEST = query(
    LEDGER_CTE,
    "past AS (SELECT * FROM dated WHERE timestamp < 1714521600)",
    """future AS (
        SELECT "user", bool_or(type = 'LiquidationCall') AS liquidated
        FROM dated WHERE timestamp >= 1714521600 GROUP BY "user")""",
    scoring_cte("then_scored", "past"),
    """SELECT (least(credit_score // 100, 9) * 100)::INTEGER AS bin_lo, count(*) AS wallets,
        count(liquidated) AS active_later, count(*) FILTER (liquidated) AS liquidated_later,
        liquidated_later / nullif(active_later, 0) AS liquidation_rate
    FROM then_scored LEFT JOIN future USING ("user") GROUP BY 1""",
)

SCORE_DISCRIMINATION = query(
    LABELLED_CTE,
    """classes AS (
        SELECT credit_score, label, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
        FROM labelled GROUP BY credit_score, label)""",
    """SELECT count(*) AS labelled, count(*) FILTER (label = 1) AS defaults,
        (SELECT sum(bad.share * good.share * (1 + sign(good.credit_score - bad.credit_score)) / 2)
         FROM classes bad JOIN classes good ON bad.label = good.label + 1) AS auc,
        (SELECT sum(bad.share * good.share * sign(good.credit_score - bad.credit_score))
         FROM classes bad JOIN classes good ON bad.label = good.label + 1) AS gini,
        CASE WHEN count(DISTINCT label) = 2 THEN (SELECT max(abs(gap)) FROM (
            SELECT sum(share * (2 * label - 1)) OVER (ORDER BY credit_score) AS gap FROM classes))
        END AS ks
    FROM labelled""",
)

INPUT_INFORMATION_VALUE = query(
    LABELLED_CTE,
    f"""placed AS (
        SELECT feature, label, (10 * (rank() OVER (PARTITION BY feature ORDER BY round(value, 9)) - 1)
            // count(*) OVER (PARTITION BY feature) + 1)::INTEGER AS bin
        FROM labelled JOIN {unpivot_features("wallets_prepared")} USING ("user"))""",
    """binned AS (
        SELECT feature, bin, count(*) FILTER (label = 0) AS goods, count(*) FILTER (label = 1) AS bads
        FROM placed GROUP BY ALL)""",
    """shares AS (
        SELECT *, (goods + 0.5) / nullif(sum(goods) OVER (PARTITION BY feature), 0) AS g,
            (bads + 0.5) / nullif(sum(bads) OVER (PARTITION BY feature), 0) AS b FROM binned)""",
    """SELECT feature, bin, goods, bads, ln(g / b) AS woe,
        sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value FROM shares""",
)

APPROVAL_THRESHOLDS = query(
    LABELLED_CTE,
    """decisions AS (
        SELECT *, credit_score >= min_score AS approves
        FROM (SELECT "user", credit_score, unnest(range(0, 1000, 50))::INTEGER AS min_score FROM wallets)
        LEFT JOIN labelled USING ("user", credit_score))""",
    """SELECT min_score, count(*) FILTER (approves) AS approved, approved / count(*) AS approval_rate,
        avg(label) FILTER (approves) AS default_rate,
        avg((NOT approves)::INTEGER) FILTER (label = 1) AS defaults_avoided
    FROM decisions GROUP BY min_score""",
)
