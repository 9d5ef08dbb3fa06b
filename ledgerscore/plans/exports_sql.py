"""DuckDB reference queries for the raw JSON export jobs.

DuckDB's JSON reader accepts trailing commas and NaN and keeps the first of any duplicate keys, so these
queries are only valid for exports without them. Those cases are tested against Python's parser.
"""

from ledgerscore.plans.shared_sql import (
    TRANSACTION_TYPES,
    ledger,
    query,
    scoring_cte,
    usd,
)


def _parse_epoch_seconds(text: str) -> str:
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    iso_pattern = (
        rf"\d{{4}}-\d\d-\d\dT{hh_mm_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{hh_mm_pattern})?"
    )
    offset = f"({text}[-5:-4]::BIGINT * 3600 + {text}[-2:]::BIGINT * 60)"
    seconds = rf"""CASE
        WHEN regexp_full_match({text}, '\d+') THEN TRY_CAST({text} AS BIGINT)
        WHEN regexp_full_match({text}, '{iso_pattern}')
        THEN epoch(TRY_CAST({text}[1:19] AS TIMESTAMP))::BIGINT
            - CASE {text}[-6] WHEN '+' THEN {offset} WHEN '-' THEN -{offset} ELSE 0 END END"""
    return f"CASE WHEN {seconds} BETWEEN 0 AND 253402300799 THEN {seconds} END"


def _unwrap_extended_json(value: str, wrapper: str) -> str:
    return f"""coalesce(CASE WHEN json_exists({value}, '/{wrapper}') THEN ({value} ->> '/{wrapper}')
                             ELSE ({value} ->> '$') END, 'nan')"""


def _file_field_json(key: str) -> str:
    return f"""(CASE WHEN list_contains(top_keys, '{key}') THEN (record -> '/{key}')
                     ELSE (record -> '/actionData/{key}') END)"""


def _file_field_text(key: str) -> str:
    return f"({_file_field_json(key)} ->> '$')"


def _line_field_text(key: str) -> str:
    return f"""(CASE WHEN json_exists(record, '/{key}') THEN (record ->> '/{key}')
                     ELSE (record ->> '/actionData/{key}') END)"""


_FILES_CTE = f"""arrays AS (
        SELECT file_id, CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'ARRAY'
                             THEN json_extract(content, '$[*]') END AS elements
        FROM export_files),
    readable AS (
        SELECT * FROM arrays
        WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0),
    layouts AS (
        SELECT file_id, len(elements) AS n_records,
            list_distinct(flatten(list_transform(elements, lambda e: json_keys(e)))) AS top_keys,
            list_distinct(top_keys || flatten(
                list_transform(elements, lambda e: json_keys(e, '/actionData')))) AS all_keys
        FROM readable),
    records AS (
        SELECT * FROM layouts JOIN (
            SELECT file_id, unnest(elements) AS record,
                (generate_subscripts(elements, 1) - 1)::INTEGER AS position
            FROM readable) USING (file_id)),
    verdicts AS (
        SELECT file_id, CASE
            WHEN n_records IS NULL THEN 'unreadable'
            WHEN NOT list_has_any(all_keys, ['type', 'action']) THEN 'no_type'
            WHEN NOT list_has_all(all_keys, ['amount', 'assetPriceUSD']) THEN 'no_amount_or_price'
            WHEN NOT list_has_any(all_keys, ['userWallet', 'user']) THEN 'no_wallet'
            WHEN NOT list_contains(all_keys, 'timestamp') THEN 'no_timestamp'
            WHEN file_id IN (
                SELECT file_id FROM (SELECT file_id, {_file_field_text("timestamp")} AS t FROM records)
                WHERE t IS NOT NULL AND {_parse_epoch_seconds("t")} IS NULL) THEN 'bad_timestamp'
            ELSE 'ok' END AS status, n_records
        FROM export_files LEFT JOIN layouts USING (file_id)),
    loaded AS (
        SELECT file_id, position,
            CASE WHEN list_contains(all_keys, '_id') THEN {_unwrap_extended_json(_file_field_json("_id"), "$oid")}
                 ELSE position::VARCHAR END AS id,
            CASE WHEN list_contains(all_keys, 'userWallet') THEN {_file_field_text("userWallet")}
                 ELSE {_file_field_text("user")} END AS "user",
            coalesce(CASE WHEN list_contains(all_keys, 'type') THEN {_file_field_text("type")}
                          ELSE {_file_field_text("action")} END, 'nan') AS type,
            {_parse_epoch_seconds("t")} AS timestamp,
            {usd(_file_field_text("amount"), _file_field_text("assetPriceUSD"))} AS amountUSD
        FROM (SELECT *, {_file_field_text("timestamp")} AS t FROM records)
        WHERE file_id IN (SELECT file_id FROM verdicts WHERE status = 'ok'))"""

_LINES_CTE = """lines AS (
    SELECT line_id, file_name,
        CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN line::JSON END AS record
    FROM export_lines)"""

INGESTED_LINES_CTE = f"""{_LINES_CTE},
    checked AS (
        SELECT *, coalesce((record ->> '/userWallet'), (record ->> '/user')) AS wallet,
            (record ->> '/timestamp') AS t, {_parse_epoch_seconds("t")} AS seconds,
            CASE WHEN record IS NULL THEN 'malformed' WHEN wallet IS NULL THEN 'no_wallet'
                 WHEN t IS NOT NULL AND seconds IS NULL THEN 'bad_timestamp' ELSE 'ok' END AS status
        FROM lines),
    good AS (
        SELECT line_id, {_unwrap_extended_json("(record -> '/_id')", "$oid")} AS id, wallet AS "user",
            coalesce({_line_field_text("type")}, 'nan') AS type, seconds AS timestamp,
            {usd(_line_field_text("amount"), _line_field_text("assetPriceUSD"))} AS amountUSD
        FROM checked WHERE status = 'ok'),
    ingested AS (
        SELECT * FROM (SELECT line_id, file_name, status FROM checked) LEFT JOIN good USING (line_id))"""

_LEAVES_CTE = f"""{_LINES_CTE},
    nodes AS (
        SELECT line_id, NULL::VARCHAR AS column_name, (record -> '/actionData') AS node FROM lines
        UNION ALL
        SELECT line_id, concat_ws('.', column_name, member.key), member.value
        FROM nodes, json_each(node) AS member WHERE json_type(node) = 'OBJECT'),
    leaves AS (
        SELECT line_id, file_name, column_name, node,
            CASE json_type(node) WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
                                 WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind
        FROM nodes JOIN lines USING (line_id)
        WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
            AND NOT list_contains(json_keys(record), column_name))"""

VALIDATE_EXPORT_FILES = query(_FILES_CTE, "SELECT * FROM verdicts")

LOAD_EXPORT_FILES = query(_FILES_CTE, "SELECT * FROM loaded")

SCORE_EXPORT_FILES = query(
    _FILES_CTE,
    f"""respelled AS (
        SELECT loaded.* REPLACE (coalesce(standard, type) AS type)
        FROM loaded LEFT JOIN (SELECT unnest({list(TRANSACTION_TYPES)}) AS standard)
            ON lower(standard) = lower(type))""",
    scoring_cte("wallets", "respelled"),
    'SELECT "user", credit_score FROM wallets',
)

PROFILE_EXPORT_FILES = query(
    _FILES_CTE,
    "fields AS (SELECT member.key, member.type FROM records, json_each(record) AS member)",
    """SELECT 'shape' AS section, 'files' AS item, count(*) AS n FROM readable
    UNION ALL SELECT 'shape', 'unreadable_files', count(*) FROM verdicts WHERE n_records IS NULL
    UNION ALL SELECT 'shape', 'rows', count(*) FROM records
    UNION ALL SELECT 'shape', 'columns', count(DISTINCT key) FROM fields
    UNION ALL SELECT 'non_null', key, count(*) FILTER (type <> 'NULL') FROM fields GROUP BY key
    UNION ALL SELECT 'action', (record ->> '/action') AS item, count(*) FROM records
        WHERE item IS NOT NULL GROUP BY item
    UNION ALL SELECT 'type', coalesce((record ->> '/actionData/type'), 'nan') AS item, count(*)
        FROM records GROUP BY item""",
)

INGEST_EXPORT_LINES = query(
    INGESTED_LINES_CTE, "SELECT * EXCLUDE (file_name) FROM ingested"
)

UNWRAP_STORE_FIELDS = query(
    _LINES_CTE,
    f"""SELECT line_id, {_unwrap_extended_json("(record -> '/_id')", "$oid")} AS id,
        {_unwrap_extended_json("(record -> '/createdAt')", "$date")} AS createdAt,
        {_unwrap_extended_json("(record -> '/updatedAt')", "$date")} AS updatedAt
    FROM lines WHERE record IS NOT NULL""",
)

FLATTEN_PAYLOAD = query(
    _LEAVES_CTE,
    """SELECT line_id, column_name, kind,
        CASE WHEN kind IN ('text', 'boolean') THEN (node ->> '$') END AS text_value,
        CASE kind WHEN 'number' THEN (node ->> '$')::DOUBLE
                  WHEN 'list' THEN json_array_length(node)::DOUBLE END AS number_value
    FROM leaves""",
)

PAYLOAD_SCHEMA_DRIFT = query(
    _LEAVES_CTE,
    """SELECT column_name, kind, count(*) AS lines, count(DISTINCT file_name) AS files,
        min(file_name) AS first_file, max(file_name) AS last_file,
        count(*) OVER (PARTITION BY column_name) > 1 AS mixed
    FROM leaves GROUP BY column_name, kind""",
)

CONSOLIDATE_EXPORTS = query(
    ledger("ledger", "wallet_txns"),
    ledger("changes", "txn_changes"),
    _FILES_CTE,
    INGESTED_LINES_CTE,
    f"""versions AS (
        SELECT 1 AS source, seq AS place, 0 AS position, 'insert' AS op, id, "user", type, timestamp, amountUSD
        FROM ledger
        UNION ALL SELECT 2, file_id, position, 'insert', id, "user", type, timestamp, amountUSD
        FROM (SELECT * REPLACE (CASE WHEN list_contains(all_keys, '_id') THEN id ELSE 'nan' END AS id)
              FROM loaded JOIN layouts USING (file_id))
        UNION ALL SELECT 3, line_id, 0, 'insert', id, "user", type, timestamp, amountUSD FROM good
        UNION ALL SELECT 4, change_seq, 0, op, id, "user", type, timestamp, amountUSD
        FROM changes WHERE op IN ('insert', 'update', 'delete') AND id <> 'nan'),
    survivors AS (
        SELECT versions.* REPLACE (coalesce(standard, type) AS type)
        FROM versions LEFT JOIN (SELECT unnest({list(TRANSACTION_TYPES)}) AS standard) ON lower(standard) = lower(type)
        QUALIFY op <> 'delete' AND (id = 'nan'
            OR row_number() OVER (PARTITION BY id ORDER BY source DESC, place DESC, position DESC) = 1))""",
    scoring_cte("wallets", "survivors"),
    """SELECT "user", count(*) FILTER (source = 1) AS from_table, count(*) FILTER (source = 2) AS from_files,
        count(*) FILTER (source = 3) AS from_lines, count(*) FILTER (source = 4) AS from_changes, credit_score
    FROM survivors JOIN wallets USING ("user") GROUP BY "user", credit_score""",
)

REPLAY_QUARANTINE = query(
    INGESTED_LINES_CTE,
    f"""recovered AS (
        SELECT line_id, unit, {_unwrap_extended_json("(record -> '/_id')", "$oid")} AS id, wallet AS "user",
            coalesce({_line_field_text("type")}, 'nan') AS type,
            (TRY_CAST(t AS HUGEINT) // ticks)::BIGINT AS timestamp,
            {usd(_line_field_text("amount"), _line_field_text("assetPriceUSD"))} AS amountUSD
        FROM checked, (VALUES ('ms', 1000), ('us', 1000000), ('ns', 1000000000)) units(unit, ticks)
        WHERE status = 'bad_timestamp' AND regexp_full_match(t, '[0-9]+')
            AND TRY_CAST(t AS HUGEINT) // ticks <= 9223372036
        QUALIFY ticks = min(ticks) OVER (PARTITION BY line_id))""",
    """SELECT line_id, status AS old_status, CASE WHEN unit IS NULL THEN status ELSE 'recovered' END AS status,
        recovered.* EXCLUDE (line_id)
    FROM checked LEFT JOIN recovered USING (line_id) WHERE checked.status <> 'ok'""",
)
