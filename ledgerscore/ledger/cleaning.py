"""Flatten and clean nested transaction records into the ledger. No step shuffles or drops rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get_json_object,
    lit,
    monotonically_increasing_id,
    nullif,
    timestamp_diff,
    to_json,
    unix_micros,
    uuid,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerscore.functions import json_values as J
from ledgerscore.functions.columns import column, deduplicate_names, leaf_fields
from ledgerscore.functions.numbers import parse_number, usd_value, zero_if_missing
from ledgerscore.functions.text import text_or_missing
from ledgerscore.functions.times import (
    parse_epoch_seconds,
    ticks_to_seconds,
    valid_seconds,
)
from ledgerscore.ledger.payload import infer_flat_schema, payload_leaves
from ledgerscore.ledger.records import PAYLOAD, STORE_WRAPPERS, parse_line_records
from ledgerscore.sources.inputs import read_table

# Fields always extracted from a JSON string payload, even if no record contains them.
_STANDARD_PAYLOAD_FIELDS = (
    *(
        "type",
        "amount",
        "assetSymbol",
        "assetPriceUSD",
        "counterpartyId",
        "liquidatorId",
    ),
    *(
        f"{leg}.{part}"
        for leg in ("collateral", "principal")
        for part in ("symbol", "amount", "priceUSD")
    ),
)

# Maps export column names to ledger column names.
LEDGER_NAMES = {"userWallet": "user", "action": "original_action", "_id": "id"}

VALUE_COLUMNS = ("amount", "assetPriceUSD")

# An export must contain at least one column from each group.
REQUIRED_COLUMNS = (
    ("user",),
    ("timestamp",),
    ("amount",),
    ("assetPriceUSD",),
    ("type", "original_action"),
)

STANDARD_COLUMNS = (
    "seq",
    "id",
    "user",
    "network",
    "type",
    "original_action",
    "timestamp",
    "assetSymbol",
    "amount",
    "assetPriceUSD",
    "amountUSD",
    "createdAt",
    "updatedAt",
)

# Transaction columns required for scoring.
CORE_COLUMNS = ("id", "user", "type", "timestamp", "amountUSD")

# The protocol's transaction types. Other types may occur and count only toward wallet totals.
BORROW = "Borrow"
DEPOSIT = "Deposit"
LIQUIDATION = "LiquidationCall"
REDEEM = "RedeemUnderlying"
REPAY = "Repay"
STANDARD_TYPES = (BORROW, DEPOSIT, LIQUIDATION, REDEEM, REPAY)


class MissingColumnsError(ValueError):
    """Raised when an export is missing columns required for scoring."""


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `wallet_txns` from `data_dir` and return the cleaned ledger."""
    return clean(read_table(spark, data_dir, "wallet_txns"))


def clean(
    raw_df: DataFrame, time_unit: str = "s", payload_fields: Sequence[str] | None = None
) -> DataFrame:
    """Convert batch or streaming records to ledger rows, passing through any extra fields."""
    renamed_df = rename_ledger_columns(
        flatten(unwrap_store_values(raw_df), payload_fields)
    )
    require_columns(renamed_df)
    enriched_df = with_usd_value(fill_values(parse_values(resolve_type(renamed_df))))
    return ensure_row_id(with_epoch_seconds(enriched_df, time_unit))


def dated_rows(ledger_df: DataFrame) -> DataFrame:
    """Drop rows with a missing wallet or timestamp."""
    return ledger_df.dropna(subset=["user", "timestamp"])


def store_value(raw_df: DataFrame, name: str) -> Column:
    """Extract a store metadata field as a string, unwrapping it if needed; null if missing."""
    data_type = raw_df.schema[name].dataType
    wrapper_key = STORE_WRAPPERS[name]
    if isinstance(data_type, StructType):
        struct_json = nullif(to_json(name), lit("{}"))
        if wrapper_key not in data_type.names:
            return struct_json
        unwrapped = column(name, wrapper_key).cast("string")
        return unwrapped if len(data_type) == 1 else coalesce(unwrapped, struct_json)
    # If a field is wrapped in only some records, Spark infers it as a JSON string.
    text = col(name).cast("string")
    return coalesce(
        when(text.startswith("{"), get_json_object(text, f"$.{wrapper_key}")), text
    )


def with_store_keys(raw_df: DataFrame) -> DataFrame:
    """Add `store_id` and `store_version`, using null for missing values instead of the ledger's placeholder."""
    source_columns = {"store_id": "_id", "store_version": "updatedAt"}
    null_string = lit(None).cast("string")
    return raw_df.withColumns(
        {
            new: store_value(raw_df, old) if old in raw_df.columns else null_string
            for new, old in source_columns.items()
        }
    )


def unwrap_store_values(raw_df: DataFrame) -> DataFrame:
    """Unwrap the store's id and date columns, where present, into strings."""
    store_columns = [name for name in STORE_WRAPPERS if name in raw_df.columns]
    return raw_df.withColumns(
        {name: text_or_missing(store_value(raw_df, name)) for name in store_columns}
    )


def flatten(
    raw_df: DataFrame, payload_fields: Sequence[str] | None = None
) -> DataFrame:
    """Flatten the payload into top-level columns, using dotted names for nested fields.

    Existing top-level columns take precedence on name collisions. A JSON string payload yields string
    columns: the standard fields plus any found in the data, which requires an extra scan.
    Pass `payload_fields` to list the additional fields explicitly; this is required for streams.
    """
    if PAYLOAD not in raw_df.columns:
        return raw_df
    if isinstance(raw_df.schema[PAYLOAD].dataType, StringType):
        return _flatten_text(
            raw_df,
            _text_payload_fields(raw_df) if payload_fields is None else payload_fields,
        )
    payload_type = raw_df.schema[PAYLOAD].dataType
    if not isinstance(payload_type, StructType):
        raise ValueError(
            f"{PAYLOAD} must be an object, not {payload_type.simpleString()}"
        )
    paths = {name: (name,) for name in raw_df.columns if name != PAYLOAD}
    for path, _ in leaf_fields(payload_type):
        paths.setdefault(".".join(path), (PAYLOAD, *path))
    return raw_df.select(*(column(*path) for path in paths.values())).toDF(
        *deduplicate_names(paths)
    )


def _text_payload_fields(raw_df: DataFrame) -> list[str]:
    if raw_df.isStreaming:
        raise ValueError(
            f"a stream with {PAYLOAD} as JSON text needs its payload_fields stated"
        )
    lines_df = raw_df.select(
        concat(lit(f'{{"{PAYLOAD}":'), PAYLOAD, lit("}")).alias("line")
    )
    return infer_flat_schema(payload_leaves(parse_line_records(lines_df))).names


def _flatten_text(raw_df: DataFrame, payload_fields: Sequence[str]) -> DataFrame:
    columns = {name: column(name) for name in raw_df.columns if name != PAYLOAD}
    for name in (*_STANDARD_PAYLOAD_FIELDS, *payload_fields):
        columns.setdefault(name, J.as_text(J.get_path(col(PAYLOAD), name)))
    return (
        J.with_object(raw_df, PAYLOAD, PAYLOAD)
        .select(*columns.values())
        .toDF(*deduplicate_names(columns))
    )


def rename_ledger_columns(df: DataFrame) -> DataFrame:
    """Rename the wallet, action and id columns to their ledger names, replacing any conflicting columns."""
    renames = {old: new for old, new in LEDGER_NAMES.items() if old in df.columns}
    return df.drop(*renames.values()).withColumnsRenamed(renames)


def require_columns(df: DataFrame) -> list[str]:
    """Return the required columns present, or raise `MissingColumnsError` listing all missing ones."""
    display_names = {new: f"{new} ({old})" for old, new in LEDGER_NAMES.items()}
    missing = [
        " or ".join(display_names.get(name, name) for name in group)
        for group in REQUIRED_COLUMNS
        if set(group).isdisjoint(df.columns)
    ]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    return [name for group in REQUIRED_COLUMNS for name in group if name in df.columns]


def resolve_type(df: DataFrame) -> DataFrame:
    """Populate `type` as a string, falling back to `original_action` only if there is no `type` column."""
    source_col = "type" if "type" in df.columns else "original_action"
    return df.withColumn("type", text_or_missing(col(source_col)))


def parse_values(df: DataFrame) -> DataFrame:
    """Parse amount and price as doubles; non-numeric strings become null."""

    def to_double(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return col(name).cast("double")
        return parse_number(col(name).cast("string"))

    return df.withColumns({name: to_double(name) for name in VALUE_COLUMNS})


def fill_values(df: DataFrame) -> DataFrame:
    """Fill missing amounts and prices with 0 so that the transaction is still counted."""
    return df.withColumns({name: zero_if_missing(col(name)) for name in VALUE_COLUMNS})


def with_usd_value(df: DataFrame) -> DataFrame:
    """Add `amountUSD`. Amounts stay in base units, so it is not scaled by token decimals."""
    return df.withColumn("amountUSD", usd_value(*map(col, VALUE_COLUMNS)))


def with_epoch_seconds(df: DataFrame, unit: str = "s") -> DataFrame:
    """Convert `timestamp` to epoch seconds; null if invalid or outside the years 1970 to 9999."""
    seconds = _epoch_seconds(col("timestamp"), df.schema["timestamp"].dataType, unit)
    return df.withColumn("timestamp", valid_seconds(seconds))


def _epoch_seconds(timestamp: Column, data_type: DataType, unit: str) -> Column:
    if isinstance(data_type, StringType):
        return parse_epoch_seconds(timestamp, unit)
    if isinstance(data_type, TimestampType):
        return ticks_to_seconds(unix_micros(timestamp), "us")
    if isinstance(data_type, TimestampNTZType | DateType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        micros = timestamp_diff("MICROSECOND", epoch, timestamp.cast("timestamp_ntz"))
        return ticks_to_seconds(micros, "us")
    return ticks_to_seconds(timestamp.try_cast("long"), unit)


def ensure_row_id(df: DataFrame) -> DataFrame:
    """Generate a unique `id` for each row if the column does not exist."""
    if "id" in df.columns:
        return df
    generated_id = (
        uuid() if df.isStreaming else monotonically_increasing_id().cast("string")
    )
    return df.withColumn("id", generated_id)
