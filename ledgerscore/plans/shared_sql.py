"""Common table expressions for the DuckDB restatements of the jobs.

The SQL aims to be obviously right on small data. It uses the joins and whole-table windows that the
jobs avoid, and takes no constant from them.
"""


def query(*parts: str) -> str:
    """A statement from common table expressions followed by a final SELECT."""
    *tables, select = parts
    return f"WITH RECURSIVE {', '.join(tables)} {select}"


def number(text: str) -> str:
    """The text as a double, null unless it is an ASCII decimal or an infinity."""
    pattern = r"(?i)^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\s\v]*$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"


def nan_to_null(value: str) -> str:
    """The value, or null for NaN."""
    return f"nullif({value}, 'NaN'::DOUBLE)"


def finite_or_zero(value: str) -> str:
    """The value, or 0 unless it is finite."""
    return f"(CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE ELSE 0 END)"


def usd(amount: str, price: str) -> str:
    """The product of two texts, each 0 unless it is a number."""
    return nan_to_null(f"coalesce({number(amount)}, 0) * coalesce({number(price)}, 0)")


def format_utc(seconds: str, pattern: str) -> str:
    """Epoch seconds as UTC text."""
    return f"strftime(make_timestamp({seconds} * 1000000), '{pattern}')"


def min_max_scale(value: str, partition: str = "") -> str:
    """The value scaled to 0..1 over its partition, 0 if it is constant there."""
    low, high = (f"{extreme}({value}) OVER ({partition})" for extreme in ("min", "max"))
    return f"coalesce(({value} - {low}) / nullif({high} - {low}, 0), 0)"


def band(score: str) -> str:
    """The name of a score's risk band."""
    return f"""CASE WHEN {score} < 200 THEN 'High Risk' WHEN {score} < 800 THEN 'Medium Risk'
                    WHEN {score} <= 1000 THEN 'Low Risk' END"""


TRANSACTION_TYPES = (
    "Borrow",
    "Deposit",
    "LiquidationCall",
    "RedeemUnderlying",
    "Repay",
)

WEIGHTS = {
    "wallet_age_days": 0.15,
    "transaction_count": 0.10,
    "total_volume_usd": 0.15,
    "repay_to_borrow_ratio": 0.25,
    "LiquidationCall": -0.35,
    "Deposit_total_usd": 0.20,
}
INPUT_COLUMNS = ", ".join(WEIGHTS)
WEIGHT_BY_INDEX = f"{list(WEIGHTS.values())}[place + 1]::DOUBLE"
INPUTS_SUBQUERY = (
    f"(SELECT unnest({list(WEIGHTS)}) AS feature, unnest(range(6)) AS place)"
)

STATISTICS = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max"""


def ledger(name: str, source: str) -> str:
    """The cleaned rows of a table of nested records."""
    return f"""{name} AS (
        SELECT * EXCLUDE (_id, userWallet, action, timestamp, createdAt, updatedAt),
            _id."$oid" AS store_id, updatedAt."$date" AS store_version,
            coalesce(_id."$oid", 'nan') AS id, userWallet AS "user",
            coalesce(actionData.type, 'nan') AS type, action AS original_action,
            CASE WHEN timestamp BETWEEN 0 AND 253402300799 THEN timestamp END AS timestamp,
            actionData.assetSymbol,
            coalesce({number("actionData.amount")}, 0) AS amount,
            coalesce({number("actionData.assetPriceUSD")}, 0) AS assetPriceUSD,
            {usd("actionData.amount", "actionData.assetPriceUSD")} AS amountUSD,
            coalesce(createdAt."$date", 'nan') AS createdAt,
            coalesce(updatedAt."$date", 'nan') AS updatedAt
        FROM {source})"""


def features(name: str, source: str, by: str = "", weight: str = "") -> str:
    """The features of each wallet of a ledger, separately for each value of column `by`."""
    keys, partition = (f'{by}, "user"', f"PARTITION BY {by}") if by else ('"user"', "")

    def count(where: str) -> str:
        total = f"coalesce(sum({weight or 1}) FILTER ({where}), 0)"
        return total if weight else f"{total}::BIGINT"

    def volume(where: str) -> str:
        return nan_to_null(
            f"coalesce(sum(amountUSD * {weight or 1}) FILTER ({where}), 0)"
        )

    def ratio(top: str, bottom: str) -> str:
        return f"""CASE WHEN bool_or(list_contains(types, '{top}')) OVER ({partition})
                     AND bool_or(list_contains(types, '{bottom}')) OVER ({partition})
            THEN {nan_to_null(f"{top}_total_usd / nullif({bottom}_total_usd + 1, 0)")} ELSE 0 END"""

    counts = (
        f"""{count(f"type = '{kind}'")} AS {kind}""" for kind in TRANSACTION_TYPES
    )
    volumes = (
        f"""{volume(f"type = '{kind}'")} AS {kind}_total_usd"""
        for kind in TRANSACTION_TYPES
    )
    return f"""{name} AS (
        SELECT * EXCLUDE (types), {ratio("Repay", "Borrow")} AS repay_to_borrow_ratio,
            {ratio("RedeemUnderlying", "Deposit")} AS redeem_to_deposit_ratio
        FROM (
            SELECT {keys}, {count("true")} AS transaction_count,
                min(timestamp) AS first_transaction_date, max(timestamp) AS last_transaction_date,
                {volume("true")} AS total_volume_usd,
                coalesce((max(timestamp) - min(timestamp)) // 86400, 0) AS wallet_age_days,
                {", ".join(counts)}, {", ".join(volumes)}, list(DISTINCT type) AS types
            FROM {source} WHERE "user" IS NOT NULL GROUP BY {keys}))"""


def prepared_inputs_cte(name: str, source: str) -> str:
    """Features with the six inputs zeroed where not finite, and money logged."""
    values = {feature: finite_or_zero(feature) for feature in WEIGHTS}
    for money in ("total_volume_usd", "Deposit_total_usd"):
        values[money] = (
            f"CASE WHEN {values[money]} > -1 THEN ln(1 + {values[money]}) ELSE 0 END"
        )
    replaced = ", ".join(f"{value} AS {feature}" for feature, value in values.items())
    return f"{name} AS (SELECT * REPLACE ({replaced}) FROM {source})"


def scaled(name: str, source: str, by: str = "") -> str:
    """Prepared inputs scaled to 0..1, with the raw, stretched and final score."""
    keys, partition = (f'{by}, "user"', f"PARTITION BY {by}") if by else ('"user"', "")
    inputs = ", ".join(
        f"{min_max_scale(feature, partition)} AS {feature}" for feature in WEIGHTS
    )
    raw = " + ".join(
        f"{feature} * ({weight})::DOUBLE" for feature, weight in WEIGHTS.items()
    )
    return f"""{name} AS (
        SELECT *, {min_max_scale("raw_score", partition)} * 1000 AS scaled_score,
            floor(scaled_score)::INTEGER AS credit_score
        FROM (SELECT *, {raw} AS raw_score FROM (SELECT {keys}, {inputs} FROM {source})))"""


def scoring_cte(name: str, source: str, by: str = "", weight: str = "") -> str:
    """The features and score of a ledger's wallets, and the steps to them as `<name>_<step>`."""
    keys = f'{by}, "user"' if by else '"user"'
    return f"""{features(f"{name}_features", source, by, weight)},
        {prepared_inputs_cte(f"{name}_prepared", f"{name}_features")},
        {scaled(f"{name}_scaled", f"{name}_prepared", by)},
        {name} AS (SELECT f.*, credit_score FROM {name}_features f JOIN {name}_scaled USING ({keys}))"""


def fitted_scoring_cte(name: str, source: str, fitted: str) -> str:
    """The scores of a table of prepared inputs within the bounds of the wallets `fitted`."""

    def clipped(value: str, low: str, high: str) -> str:
        return f"least(greatest(coalesce(({value} - {low}) / nullif({high} - {low}, 0), 0), 0), 1)"

    return f"""{name}_bounds AS (
        SELECT feature, min(value) AS low, max(value) AS high
        FROM {unpivot_features(f"{fitted}_prepared")} GROUP BY feature),
    {name}_sums AS (
        SELECT "user", sum({WEIGHT_BY_INDEX} * {clipped("value", "low", "high")} ORDER BY place) AS raw,
            (SELECT min(raw_score) FROM {fitted}_scaled) AS worst,
            (SELECT max(raw_score) FROM {fitted}_scaled) AS best
        FROM {unpivot_features(source)} LEFT JOIN {name}_bounds USING (feature) GROUP BY "user"),
    {name} AS (
        SELECT "user", floor({clipped("raw", "worst", "best")} * 1000)::INTEGER AS credit_score
        FROM {name}_sums)"""


def unpivot_features(source: str, columns: str = INPUT_COLUMNS) -> str:
    """A subquery with one row of (user, feature, place, value) per wallet and listed column."""
    cells = (
        f"""SELECT "user", '{name}' AS feature, {place} AS place, {name}::DOUBLE AS value
            FROM {source}"""
        for place, name in enumerate(columns.split(", "))
    )
    return f"({' UNION ALL '.join(cells)})"


LEDGER_CTE = f"""{ledger("ledger", "wallet_txns")},
    dated AS (SELECT * FROM ledger WHERE "user" IS NOT NULL AND timestamp IS NOT NULL)"""

WALLETS_CTE = f"{LEDGER_CTE}, {scoring_cte('wallets', 'ledger')}"

LABELLED_CTE = f"""{WALLETS_CTE}, labelled AS (
    SELECT "user", credit_score, max(defaulted) AS label
    FROM wallets JOIN wallet_outcomes ON wallet = "user" AND defaulted IN (0, 1) GROUP BY ALL)"""

MERGED_CTE = f"""{LEDGER_CTE}, {ledger("changes", "txn_changes")},
    exported AS (
        SELECT * FROM ledger
        QUALIFY store_id IS NULL OR seq = max(seq) OVER (PARTITION BY store_id)),
    decisive AS (
        SELECT * FROM changes WHERE op IN ('insert', 'update', 'delete') AND store_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY change_seq DESC) = 1),
    merged AS (
        SELECT 'export' AS origin, seq AS source_seq, id, "user", type, timestamp, amountUSD
        FROM exported ANTI JOIN decisive USING (store_id)
        UNION ALL
        SELECT 'change', change_seq, id, "user", type, timestamp, amountUSD
        FROM decisive WHERE op <> 'delete')"""

TICKS_CTE = """ticks AS (
    SELECT * FROM price_ticks
    WHERE symbol IS NOT NULL AND tick_time IS NOT NULL AND isfinite(price_usd) AND price_usd > 0)"""
