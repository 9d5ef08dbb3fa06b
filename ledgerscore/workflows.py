"""End-to-end workflows that turn a DataFrame of export files into tables in an output folder.

The CLI passes in the files from a folder, while the jobs pass in the `export_files` table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from ledgerscore.analysis.profiling import ExportProfile, profile_export
from ledgerscore.analysis.report import (
    cohort_statistics_by_type,
    publish_report,
    publish_scores_csv,
    publish_summaries,
)
from ledgerscore.functions.text import ascii_lower
from ledgerscore.ledger.consolidation import OWN_ID_FIELD, SOURCES, consolidate
from ledgerscore.ledger.files import (
    DETAIL_FIELDS,
    NO_FIELDS,
    check_files,
    invalid_files,
    parse_files,
    require_valid_files,
)
from ledgerscore.ledger.lines import invalid_lines, parse_lines
from ledgerscore.scoring.discovery import TypePivot, discover_roles, build_roles_table
from ledgerscore.scoring.model import score_ledger
from ledgerscore.scoring.variants import normalize_type_case
from ledgerscore.session import unless_set
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import publish

# A single row can hold an entire file, so Parquet's default row batch sizes are far too large.
LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "parquet.page.size.row.check.min": "1",
}


def score_files(
    files: DataFrame, folder: str, strict: bool = False, time_unit: str = "s"
) -> DataFrame:
    """Score the wallets in all valid files as one population and return the published CSV rows.

    Invalid files go to `rejected_files`. In `strict` mode, they fail the run before any score is written.
    """
    with unless_set(files.sparkSession, LARGE_ROW_SETTINGS):
        scored_df = score_ledger(
            normalize_type_case(_ledger(files, folder, NO_FIELDS, strict, time_unit))
        )
    publish_report(scored_df, folder)
    return publish_scores_csv(scored_df, folder)


def score_files_of_unknown_types(
    files: DataFrame, folder: str, strict: bool = False, time_unit: str = "s"
) -> DataFrame:
    """Score like `score_files`, but infer the types and their `roles`, and return the cohort statistics.

    Types are normalized to ASCII lowercase. Each type gets its own columns and statistics.
    """
    with unless_set(files.sparkSession, LARGE_ROW_SETTINGS):
        ledger_df = _ledger(files, folder, NO_FIELDS, strict, time_unit)
        ledger_df = ledger_df.withColumn("type", ascii_lower(ledger_df["type"]))
        roles = discover_roles(ledger_df)
        pivot = TypePivot(ledger_df)
    scored_df = pivot.score(roles)
    publish(build_roles_table(files.sparkSession, roles), folder, "roles")
    publish(pivot.wide(scored_df).drop("per_type"), folder, "scored_wallets")
    publish_summaries(scored_df, folder)
    statistics_df = publish(
        cohort_statistics_by_type(scored_df), folder, "cohort_statistics"
    )
    publish_scores_csv(scored_df, folder)
    return statistics_df


def score_all_sources(
    table_df: DataFrame,
    files: DataFrame,
    lines_df: DataFrame,
    changes_df: DataFrame,
    folder: str,
) -> DataFrame:
    """Score each wallet's full history, as merged by `consolidate`, and publish `ledger` and the CSV.

    Return each wallet's record count per source and its score as read back from the CSV.
    """
    parsed_lines_df = materialize(parse_lines(lines_df))
    publish(invalid_lines(parsed_lines_df), folder, "rejected_lines")
    with unless_set(files.sparkSession, LARGE_ROW_SETTINGS):
        file_ledger_df = _ledger(files, folder, OWN_ID_FIELD)
        ledger_df = publish(
            consolidate(table_df, file_ledger_df, parsed_lines_df, changes_df),
            folder,
            "ledger",
        )
    source_counts = {
        f"from_{source}": count_if(col("source") == source) for source in SOURCES
    }
    scored_df = score_ledger(normalize_type_case(ledger_df), source_counts)
    return scored_df.select("user", *source_counts).join(
        publish_scores_csv(scored_df, folder), "user"
    )


def validate_files(
    files: DataFrame, folder: str, strict: bool = False, time_unit: str = "s"
) -> DataFrame:
    """Return each file's validation result. Invalid files go to `rejected_files` and fail a `strict` run."""
    with unless_set(files.sparkSession, LARGE_ROW_SETTINGS):
        validation_df = check_files(files, time_unit)
        _quarantine_invalid_files(validation_df, folder, strict)
        return materialize(validation_df.drop("content"))


def load_files(
    files: DataFrame,
    folder: str,
    fields: StructType | None = DETAIL_FIELDS,
    strict: bool = False,
    time_unit: str = "s",
) -> DataFrame:
    """Publish the `ledger` of all valid files with the additional `fields`, inferring them if `None`."""
    with unless_set(files.sparkSession, LARGE_ROW_SETTINGS):
        return publish(
            _ledger(files, folder, fields, strict, time_unit), folder, "ledger"
        )


def profile_files(files: DataFrame, folder: str) -> ExportProfile:
    """Profile the files and publish the `counts`, `column_types` and `first_records` tables."""
    with unless_set(files.sparkSession, LARGE_ROW_SETTINGS):
        tables = vars(profile_export(files))
        return ExportProfile(
            **{name: publish(df, folder, name) for name, df in tables.items()}
        )


def _ledger(
    files: DataFrame,
    folder: str,
    fields: StructType | None,
    strict: bool = False,
    time_unit: str = "s",
) -> DataFrame:
    parsed = parse_files(files, fields, time_unit)
    _quarantine_invalid_files(parsed.verdicts, folder, strict)
    return parsed.ledger


def _quarantine_invalid_files(
    validation_df: DataFrame, folder: str, strict: bool
) -> None:
    rejected_df = publish(invalid_files(validation_df), folder, "rejected_files")
    if strict:
        require_valid_files(rejected_df)
