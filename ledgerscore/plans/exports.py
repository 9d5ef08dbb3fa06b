"""Jobs that process raw JSON exports: whole files in `export_files` and JSON lines in `export_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerscore import workflows
from ledgerscore.functions import json_values as J
from ledgerscore.ledger import payload
from ledgerscore.ledger.cleaning import CORE_COLUMNS
from ledgerscore.ledger.lines import LineStore
from ledgerscore.ledger.records import STORE_WRAPPERS, parse_line_records, store_text
from ledgerscore.sources.inputs import read_table, read_text_table
from ledgerscore.sources.tables import resolve_output_folder, publish


def score_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and clean JSON export files, score every wallet, and publish the CSV and report."""
    files = read_text_table(spark, data_dir, "export_files")
    return workflows.score_files(
        files, resolve_output_folder(spark, output_dir), strict
    )


def consolidate_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all three exports and the change feed into one ledger, and score each wallet's full history."""
    txns, changes = (
        read_table(spark, data_dir, name) for name in ("wallet_txns", "txn_changes")
    )
    files, lines = (
        read_text_table(spark, data_dir, name)
        for name in ("export_files", "export_lines")
    )
    return workflows.score_all_sources(
        txns, files, lines, changes, resolve_output_folder(spark, output_dir)
    )


def report_discovered_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score JSON export files with unknown transaction types, and profile the top and bottom bands by type."""
    files = read_text_table(spark, data_dir, "export_files")
    return workflows.score_files_of_unknown_types(
        files, resolve_output_folder(spark, output_dir)
    )


def validate_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the validation status of each export file and quarantine invalid files."""
    files = read_text_table(spark, data_dir, "export_files")
    validation_results = workflows.validate_files(
        files, resolve_output_folder(spark, output_dir), strict
    )
    return validation_results.select("file_id", "status", "n_records")


def load_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all valid export files, including those with legacy schemas, into one ledger table."""
    files = read_text_table(spark, data_dir, "export_files")
    ledger = workflows.load_files(files, resolve_output_folder(spark, output_dir))
    return ledger.select("file_id", "position", *CORE_COLUMNS)


def profile_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count a raw export's files, records, non-null fields, actions and transaction types."""
    files = read_text_table(spark, data_dir, "export_files")
    return workflows.profile_files(
        files, resolve_output_folder(spark, output_dir)
    ).counts


def ingest_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest JSON lines into the ledger by day and quarantine invalid ones. Reruns load only missing data."""
    store = LineStore(spark, resolve_output_folder(spark, output_dir))
    store.load_missing(read_text_table(spark, data_dir, "export_lines"))
    return store.all_lines().select("line_id", "status", *CORE_COLUMNS)


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently replay lines quarantined only for a millisecond or finer timestamp into the ledger."""
    store = LineStore(spark, resolve_output_folder(spark, output_dir))
    store.load_missing(read_text_table(spark, data_dir, "export_lines"))
    store.replay()
    status_cols = {"old_status": lit("bad_timestamp"), "status": lit("recovered")}
    recovered = (
        store.replayed.read()
        .join(store.ledger.read(), "line_id")
        .withColumns(status_cols)
    )
    quarantined = store.quarantine.read().withColumn("old_status", col("status"))
    combined = recovered.unionByName(quarantined, allowMissingColumns=True)
    return combined.select("line_id", *status_cols, "unit", *CORE_COLUMNS)


def unwrap_store_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each JSON line's document ID and dates as strings, from Extended JSON or plain values."""
    records = parse_line_records(read_text_table(spark, data_dir, "export_lines"))
    extracted = records.withColumns(
        {name: J.get_member(col("record"), name) for name in STORE_WRAPPERS}
    )
    string_cols = [store_text(col(name), name).alias(name) for name in STORE_WRAPPERS]
    return extracted.select("line_id", *string_cols).withColumnRenamed("_id", "id")


def flatten_payload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each JSON line's payload to one row per dotted leaf path, and also write a wide table."""
    lines = read_text_table(spark, data_dir, "export_lines").select("line_id", "line")
    leaves = payload.payload_leaves(parse_line_records(lines))
    publish(
        payload.flat_table(leaves, "line_id"),
        resolve_output_folder(spark, output_dir),
        "flat_payloads",
    )
    return payload.with_typed_values(leaves)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when payload fields are added, removed or change type across the daily files."""
    lines = read_text_table(spark, data_dir, "export_lines").select("file_name", "line")
    return payload.schema_history(payload.payload_leaves(parse_line_records(lines)))
