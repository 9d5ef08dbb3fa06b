"""Validate and load JSON export files, each containing an array of records.

The input is a DataFrame of (file_id, file_name, content). Older files use different layouts, so the
layout is detected per file. A small file is parsed, validated and exploded into records within its
own row, without a shuffle. That first scan only flags large files. If there are any, they are then
split into chunks and the per-chunk validation results are merged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    every,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from ledgerscore.functions import json_values as J
from ledgerscore.functions.columns import aliased, constant_array, deduplicate_names
from ledgerscore.functions.text import text_or_missing
from ledgerscore.functions.times import parse_epoch_seconds, valid_seconds
from ledgerscore.ledger.cleaning import CORE_COLUMNS, LEDGER_NAMES
from ledgerscore.ledger.payload import infer_flat_schema, payload_leaves
from ledgerscore.ledger.pieces import split_into_chunks, is_large
from ledgerscore.ledger.records import (
    OK,
    PAYLOAD,
    STORE_WRAPPERS,
    amount_usd,
    payload_of,
    store_text,
)
from ledgerscore.sources.scratch import materialize, materialize_with_metric

VALIDATION_ERRORS = {
    "unreadable": "is not one well-formed JSON array of objects",
    "no_type": "has neither type nor action",
    "no_amount_or_price": "lacks amount or assetPriceUSD",
    "no_wallet": "has neither userWallet nor user",
    "no_timestamp": "lacks timestamp",
    "bad_timestamp": "has an invalid timestamp",
}

# Default extra fields included in the ledger alongside its core columns.
_DETAIL_COLUMNS = (
    "network",
    "txHash",
    "action",
    "assetSymbol",
    "counterpartyId",
    "liquidatorId",
)
DETAIL_FIELDS = StructType(
    [StructField(name, StringType()) for name in _DETAIL_COLUMNS]
)
NO_FIELDS = StructType()

_VALIDATION_COLUMNS = ("file_id", "file_name", "status", "n_records", "content")
_CORE_KEYS = ("_id", "userWallet", "user", "type", "timestamp")
_MAX_FILES_IN_ERROR = 10


class InvalidExportError(ValueError):
    """Raised in strict mode when export files fail validation."""


@dataclass(frozen=True)
class ParsedExport:
    """Per-file validation results (see `check_files`) and the ledger built from the valid files."""

    verdicts: DataFrame
    ledger: DataFrame


class _Layout:
    """Resolves each key per file: from the top level if any record has it there, else from the payload.

    The `layout` column has one entry per key: true for top level, false for payload, null if absent.
    Numeric timestamps are interpreted in `time_unit`.
    """

    def __init__(self, extra_keys: Sequence[str] = (), time_unit: str = "s"):
        self.time_unit = time_unit
        self.keys = [*_CORE_KEYS, "action", "amount", "assetPriceUSD", *extra_keys]

    def found_in(self, parsed: DataFrame) -> DataFrame:
        def locate_key(key: Column) -> Column:
            is_top_level = when(array_contains("top_keys", key), True)
            return is_top_level.when(array_contains("payload_keys", key), False)

        observed_keys = struct(
            J.distinct_keys(col("records")).alias("top_keys"),
            J.distinct_keys(col("payloads")).alias("payload_keys"),
        )
        locations = transform(constant_array(self.keys, "string"), locate_key)
        return parsed.select("*", inline(F.array(observed_keys))).withColumn(
            "layout", locations
        )

    def at_top(self, key: str) -> Column:
        return get("layout", self.keys.index(key))

    def has(self, key: str) -> Column:
        return self.at_top(key).isNotNull()

    def value(self, key: str) -> Column:
        top_level = J.get_member(col("parts.records"), key)
        nested = J.get_member(col("parts.payloads"), key)
        return when(self.at_top(key), top_level).otherwise(nested)

    def value_or(self, key: str, fallback: Column) -> Column:
        return when(self.has(key), self.value(key)).otherwise(fallback)


def check_files(files: DataFrame, time_unit: str = "s") -> DataFrame:
    """Return each file's `status` and `n_records`, keeping `content` only for invalid files read as one row."""
    results, has_large_files = materialize_with_metric(
        validate_small_files(files, time_unit), _any_null("status")
    )
    if not has_large_files:
        return results
    chunk_results = _validate_chunks(
        split_into_chunks(_filter_large_files(files)), _Layout(time_unit=time_unit)
    )
    return results.dropna(subset="status").union(
        _large_file_results(files, chunk_results)
    )


def validate_small_files(files: DataFrame, time_unit: str = "s") -> DataFrame:
    """Apply the `check_files` validation as a projection, leaving `status` null for large files."""
    return _validate_whole_files(files, _Layout(time_unit=time_unit)).select(
        *_VALIDATION_COLUMNS
    )


def invalid_files(results: DataFrame) -> DataFrame:
    """Return the files that failed validation, unchanged, with their status."""
    return results.filter(col("status") != OK)


def require_valid_files(invalid_df: DataFrame) -> None:
    """Raise `InvalidExportError` if any files are invalid, listing the first few and their errors."""
    examples = (
        invalid_df.select("file_name", "status")
        .orderBy("file_name")
        .take(_MAX_FILES_IN_ERROR)
    )
    if examples:
        details = "; ".join(
            f"{name} {VALIDATION_ERRORS[status]}" for name, status in examples
        )
        raise InvalidExportError(
            f"{invalid_df.count()} faulty export file(s): {details}"
        )


def parse_files(
    files: DataFrame, fields: StructType | None = DETAIL_FIELDS, time_unit: str = "s"
) -> ParsedExport:
    """Validate the files and build a ledger from the valid ones.

    `fields` specifies the extra columns to include, by top-level key or dotted payload path. If
    None, they are inferred from the files.
    """
    fields = infer_fields(files) if fields is None else fields
    layout = _Layout(fields.names, time_unit)
    small_file_rows = _ledger_rows(_validate_whole_files(files, layout), layout, fields)
    rows, has_large_files = materialize_with_metric(
        small_file_rows, _any_null("status")
    )
    results = (
        rows.dropna(subset="status")
        .filter(coalesce("position", lit(0)) == 0)
        .select(*_VALIDATION_COLUMNS)
    )
    if has_large_files:
        chunks = split_into_chunks(_filter_large_files(files))
        chunk_results = _validate_chunks(chunks, layout)
        results = results.union(_large_file_results(files, chunk_results))
        valid_chunks = chunks.join(
            chunk_results.filter(col("status") == OK), ["file_id", "piece"]
        )
        rows = rows.union(
            _ledger_rows(
                _with_epoch_seconds(_parsed(valid_chunks), layout), layout, fields
            )
        )
    ledger = rows.filter(col("status") == OK).drop("status", "n_records", "content")
    return ParsedExport(results, ledger)


def parse_file_records(
    files: DataFrame, summarise: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return one (file_name, readable, position, record) row per record, or one row for a file with none.

    If given, `summarise` is applied separately to small and large files, and only its output is
    materialized. It must preserve `readable`, which the first scan leaves null for large files.
    """

    def explode_records(parsed: DataFrame, readable: Column) -> DataFrame:
        exploded = _explode_with_position(when(readable, col("records")))
        rows = parsed.select("file_name", "start", readable.alias("readable"), exploded)
        rows = rows.select(
            "file_name", "readable", _position(), col("parts").alias("record")
        )
        return summarise(rows) if summarise else rows

    readable = col("n_records").isNotNull()
    small_file_rows = explode_records(
        _with_record_count(_parsed(_mask_large_content(files))),
        when(~col("large"), readable),
    )
    materialized, has_large_files = materialize_with_metric(
        small_file_rows, _any_null("readable")
    )
    if not has_large_files:
        return materialized
    chunks = split_into_chunks(_filter_large_files(files))
    chunk_results = _validate_chunks(chunks, _Layout()).filter(
        readable | (col("piece") == 0)
    )
    large_file_rows = explode_records(
        _parsed(chunks.join(chunk_results, ["file_id", "piece"])), readable
    )
    return materialized.dropna(subset="readable").union(materialize(large_file_rows))


def infer_fields(files: DataFrame) -> StructType:
    """Infer a flat schema for the non-core fields in the readable files."""
    records = parse_file_records(files).select("record")
    top_level = records.select(inline(J.members(col("record")))).select(
        col("key").alias("column_name"), J.json_type(col("value")).alias("kind")
    )
    field_types = top_level.dropna().unionByName(payload_leaves(records).drop("value"))
    return infer_flat_schema(
        field_types.filter(~col("column_name").isin(*_CORE_KEYS, PAYLOAD))
    )


def _filter_large_files(files: DataFrame) -> DataFrame:
    return files.filter(is_large(files))


def _mask_large_content(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"large": is_large(files), "content": when(~is_large(files), col("content"))}
    )


def _any_null(name: str) -> Column:
    return bool_or(isnull(name))


def _parsed(files: DataFrame) -> DataFrame:
    parsed = J.with_object_array(files, "content", "records")
    return parsed.withColumn("payloads", transform("records", payload_of))


def _with_record_count(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {"start": lit(0), "n_records": array_size("records").cast("long")}
    )


def _with_epoch_seconds(parsed: DataFrame, layout: _Layout) -> DataFrame:
    def extract_timestamps(array_col: str) -> Column:
        return transform(array_col, lambda obj: J.get_member(obj, "timestamp"))

    timestamps = when(
        layout.at_top("timestamp"), extract_timestamps("records")
    ).otherwise(extract_timestamps("payloads"))
    texts = transform("times", J.as_scalar_text)
    seconds = transform(
        transform(texts, lambda text: parse_epoch_seconds(text, layout.time_unit)),
        valid_seconds,
    )
    return parsed.withColumn("times", timestamps).withColumn("seconds", seconds)


def _with_validation_checks(files: DataFrame, layout: _Layout) -> DataFrame:
    """Parse each row as a complete file and add the columns that determine its validation status."""
    n_timestamps, n_valid = (size(array_compact(name)) for name in ("times", "seconds"))
    parsed = _with_epoch_seconds(
        layout.found_in(_with_record_count(_parsed(files))), layout
    )
    return parsed.withColumn("bad_time", n_valid < n_timestamps)


def _validation_status(layout: _Layout) -> Column:
    has = layout.has
    return (
        when(col("n_records").isNull(), "unreadable")
        .when(~(has("type") | has("action")), "no_type")
        .when(~(has("amount") & has("assetPriceUSD")), "no_amount_or_price")
        .when(~(has("userWallet") | has("user")), "no_wallet")
        .when(~has("timestamp"), "no_timestamp")
        .when(col("bad_time"), "bad_timestamp")
        .otherwise(OK)
    )


def _validate_whole_files(files: DataFrame, layout: _Layout) -> DataFrame:
    status = when(~col("large"), _validation_status(layout))
    validated = _with_validation_checks(_mask_large_content(files), layout).withColumn(
        "status", status
    )
    return validated.withColumn("content", when(col("status") != OK, col("content")))


def _validate_chunks(chunks: DataFrame, layout: _Layout) -> DataFrame:
    """Return each chunk's starting record offset and the validation results for its whole file."""
    file_window = Window.partitionBy("file_id")
    count = col("n_records")
    # Chunks with top-level timestamps take precedence over those with timestamps in the payload.
    timestamp_check = F.max(
        struct(layout.at_top("timestamp").alias("at_top"), "bad_time")
    ).over(file_window)
    aggregates = {
        "start": (F.sum(count).over(file_window.orderBy("piece")) - count).cast("int"),
        "n_records": when(
            every(count.isNotNull()).over(file_window), F.sum(count).over(file_window)
        ),
        "layout": F.array(
            *(F.max(layout.at_top(key)).over(file_window) for key in layout.keys)
        ),
        "bad_time": timestamp_check["bad_time"],
    }
    chunk_results = (
        _with_validation_checks(chunks, layout)
        .withColumns(aggregates)
        .select("file_id", "piece", *aggregates)
    )
    return materialize(chunk_results.withColumn("status", _validation_status(layout)))


def _large_file_results(files: DataFrame, chunk_results: DataFrame) -> DataFrame:
    large_files = _filter_large_files(files)
    if "fragment" in files.columns:
        large_files = large_files.select(
            "file_id", "file_name", lit(None).cast("string").alias("content")
        ).distinct()
    results = large_files.join(
        chunk_results.filter(col("piece") == 0), "file_id", "left"
    )
    return results.withColumn(
        "content", when(col("status") != OK, col("content"))
    ).select(*_VALIDATION_COLUMNS)


def _explode_with_position(array: Column) -> Column:
    return posexplode_outer(array).alias("place", "parts")


def _position() -> Column:
    return (col("start") + col("place")).alias("position")


def _ledger_rows(
    validated: DataFrame, layout: _Layout, fields: StructType
) -> DataFrame:
    """Return the validation and ledger columns, with one row per record or a single row per invalid file."""
    valid_records = when(
        col("status") == OK, arrays_zip("records", "payloads", "seconds")
    )
    raw_values = {
        "id": layout.value_or("_id", _position().cast("string")),
        "user": layout.value_or("userWallet", layout.value("user")),
        "type": layout.value_or("type", layout.value("action")),
        "amount": layout.value("amount"),
        "price": layout.value("assetPriceUSD"),
    }
    columns = {
        "id": store_text(col("id"), "_id"),
        "user": J.as_text(col("user")),
        "type": text_or_missing(J.as_text(col("type"))),
        "timestamp": col("parts.seconds"),
        "amountUSD": amount_usd(col("amount"), col("price")),
    }
    preferred_names = (LEDGER_NAMES.get(name, name) for name in fields.names)
    names = deduplicate_names(
        preferred_names, taken=[*_VALIDATION_COLUMNS, "position", *CORE_COLUMNS]
    )
    columns |= {
        name: _extract_extra_field(field, layout) for name, field in zip(names, fields)
    }
    records = validated.select(
        *_VALIDATION_COLUMNS, "layout", "start", _explode_with_position(valid_records)
    ).withColumns(raw_values)
    return records.select(*_VALIDATION_COLUMNS, _position(), *aliased(columns))


def _extract_extra_field(field: StructField, layout: _Layout) -> Column:
    nested = J.get_path(col("parts.payloads"), field.name)
    value = when(
        layout.at_top(field.name), J.get_member(col("parts.records"), field.name)
    ).otherwise(nested)
    text = (
        store_text(value, field.name)
        if field.name in STORE_WRAPPERS
        else J.as_text(value)
    )
    if isinstance(field.dataType, AtomicType):
        return text.try_cast(field.dataType)
    return from_json(text, field.dataType)
