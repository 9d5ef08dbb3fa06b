"""DuckDB reference query for score calibration, the only model with a closed-form solution."""

from ledgerscore.plans.shared_sql import LABELLED_CTE, query

# Min-max formula for non-increasing isotonic regression: for each range start at or below a score,
# take the maximum default rate over ranges containing that score, then take the minimum over starts.
SCORE_CALIBRATION = query(
    LABELLED_CTE,
    """points AS (
        SELECT credit_score, count(*) AS wallets, sum(label)::BIGINT AS defaults
        FROM labelled GROUP BY credit_score)""",
    """ranges AS (
        SELECT starts.credit_score AS start, ends.*,
            sum(ends.defaults) OVER span / sum(ends.wallets) OVER span AS rate
        FROM points starts JOIN points ends ON starts.credit_score <= ends.credit_score
        WINDOW span AS (PARTITION BY starts.credit_score ORDER BY ends.credit_score))""",
    """SELECT credit_score, wallets, defaults, min(highest) AS default_probability
    FROM (SELECT *, max(rate) OVER (PARTITION BY start ORDER BY credit_score DESC) AS highest
          FROM ranges)
    GROUP BY ALL""",
)
