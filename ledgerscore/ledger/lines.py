"""Load JSON Lines exports, where the record layout can vary from line to line."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerscore.functions import json_values as J
from ledgerscore.functions.columns import aliased
from ledgerscore.functions.text import text_or_missing
from ledgerscore.functions.times import (
    day_label,
    day_number,
    parse_epoch_seconds,
    valid_seconds,
)
from ledgerscore.ledger.cleaning import CORE_COLUMNS
from ledgerscore.ledger.records import OK, amount_usd, payload_of, store_text
from ledgerscore.operators.skew import get_shuffle_partitions
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import Table

# Maps each key to read to whether it falls back to the payload when absent from the top level.
# Values may be of any JSON type, and other keys are ignored.
RECORD_SCHEMA = {
    "_id": False,
    "userWallet": False,
    "user": False,
    "timestamp": False,
    "type": True,
    "amount": True,
    "assetPriceUSD": True,
}

# Upper bound for replayed timestamps: the largest epoch second representable as int64 nanoseconds.
MAX_REPLAY_EPOCH_SECONDS = 9_223_372_036

_MAX_FILES_IN_ERROR = 10


def parse_lines(lines: DataFrame, time_unit: Column | str = "s") -> DataFrame:
    """Parse and validate each `line` of a batch or stream, reading numeric timestamps in `time_unit`.

    Valid lines populate the core ledger columns and invalid ones keep their raw text; `status` holds the result.
    """
    record = col("record")

    def extract_field(key: str, payload_fallback: bool) -> Column:
        top_level = J.get_member(record, key)
        if not payload_fallback:
            return top_level
        return when(J.has_key(record, key), top_level).otherwise(
            J.get_member(col("payload"), key)
        )

    parsed = (
        J.with_object(lines, "line", "record")
        .withColumn("payload", payload_of(record))
        .withColumns(
            {
                key: extract_field(key, payload_fallback)
                for key, payload_fallback in RECORD_SCHEMA.items()
            }
        )
        .withColumn("wallet", coalesce("userWallet", "user"))
        .withColumn("timestamp", J.as_scalar_text(col("timestamp")))
        .withColumn(
            "seconds", valid_seconds(parse_epoch_seconds(col("timestamp"), time_unit))
        )
    )
    status = (
        when(record.isNull(), "malformed")
        .when(col("wallet").isNull(), "no_wallet")
        .when(col("timestamp").isNotNull() & col("seconds").isNull(), "bad_timestamp")
        .otherwise(OK)
    )
    core_columns = {
        "id": store_text(col("_id"), "_id"),
        "user": J.as_text(col("wallet")),
        "type": text_or_missing(J.as_text(col("type"))),
        "timestamp": col("seconds"),
        "amountUSD": amount_usd(col("amount"), col("assetPriceUSD")),
    }
    is_valid = col("status") == OK
    return parsed.withColumn("status", status).select(
        *(name for name in lines.columns if name != "line"),
        "status",
        when(~is_valid, col("line")).alias("line"),
        *aliased(
            {name: when(is_valid, column) for name, column in core_columns.items()}
        ),
    )


class LineStore:
    """Stores valid lines in a ledger table partitioned by UTC event day and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.ledger = Table(spark, f"{base_path}/ledger", partition_by=["day"])
        self.quarantine = Table(spark, f"{base_path}/quarantine")
        self.replayed = Table(spark, f"{base_path}/replayed")

    def load_missing(self, lines: DataFrame, time_unit: str = "s") -> None:
        """Load lines incrementally, skipping any `line_id` loaded by an earlier run."""
        parsed = materialize(
            parse_lines(_drop_existing_keys(lines, self.ledger, "line_id"), time_unit)
        )
        self._append(
            _drop_existing_keys(invalid_lines(parsed), self.quarantine, "line_id"),
            valid_lines(parsed),
        )

    def load_files(self, lines: DataFrame, time_unit: str = "s") -> None:
        """Load lines from new files and lines added to previously loaded files.

        Lines have a `file_name` and a `file_size` but no id. When a file's size changes, each distinct
        line is therefore loaded once for every occurrence beyond the number already stored.
        """
        self.ledger.claim(None)
        join_keys = ["file_name", "line_hash"]
        new_lines = _drop_existing_keys(
            lines, self.ledger, "file_name", "file_size"
        ).withColumn("line_hash", xxhash64("line"))
        if stored_keys := [
            table.read().select(*join_keys)
            for table in (self.ledger, self.quarantine)
            if table.has_version(0)
        ]:
            new_lines = materialize(new_lines)
            existing = reduce(DataFrame.union, stored_keys).join(
                new_lines.select("file_name").distinct(), "file_name"
            )
            existing = materialize(
                existing.groupBy(*join_keys).agg(count("*").alias("loaded"))
            )
            changed_files = existing.select("file_name").distinct()
            line_counts = (
                new_lines.join(changed_files, "file_name")
                .groupBy(*new_lines.columns)
                .count()
                .join(existing, join_keys, "left")
            )
            n_added = col("count") - zeroifnull("loaded")
            added_lines = line_counts.filter(n_added > 0).select(
                "*", explode(sequence(lit(1), n_added))
            )
            new_lines = new_lines.join(
                changed_files, "file_name", "left_anti"
            ).unionByName(added_lines.select(*new_lines.columns))
        parsed = materialize(parse_lines(new_lines, time_unit))
        self._append(invalid_lines(parsed), valid_lines(parsed))

    def require_unchanged(self, file_sizes: DataFrame) -> None:
        """Raise `ValueError` if any files changed size after being loaded, listing the first few."""
        if self.ledger.has_version(0):
            loaded_sizes = (
                self.all_lines()
                .groupBy("file_name")
                .agg(F.max("file_size").alias("loaded"))
            )
            changed_files = loaded_sizes.join(file_sizes, "file_name").filter(
                col("loaded") != col("file_size")
            )
            if examples := changed_files.orderBy("file_name").take(_MAX_FILES_IN_ERROR):
                raise ValueError(
                    f"changed after being loaded: {', '.join(row.file_name for row in examples)}"
                )

    def replay(self) -> None:
        """Move quarantined lines to the ledger if their only error is a timestamp in a sub-second unit.

        The `replayed` table records each line's inferred `unit`. It is written first and the quarantine
        last, so an interrupted replay can resume. Lines must have a `line_id`.
        """
        candidates = (
            self.quarantine.read()
            .filter(col("status") == "bad_timestamp")
            .drop("status")
        )
        with_unit = J.with_object(candidates, "line", "record").withColumn(
            "unit", _infer_time_unit(col("record"))
        )
        recovered = materialize(
            parse_lines(with_unit.drop("record").dropna(subset="unit"), col("unit"))
        )
        _create_or_append(
            self.replayed,
            _drop_existing_keys(
                recovered.select("line_id", "unit"), self.replayed, "line_id"
            ),
        )
        if not recovered.isEmpty():
            _create_or_append(
                self.ledger,
                valid_lines(
                    _drop_existing_keys(recovered.drop("unit"), self.ledger, "line_id")
                ),
            )
            self.quarantine.replace(
                self.quarantine.read().join(recovered, "line_id", "left_anti")
            )

    def all_lines(self) -> DataFrame:
        """Return the union of the ledger and quarantine tables, with each line's `status`."""
        valid_df = self.ledger.read().withColumn("status", lit(OK))
        return valid_df.unionByName(self.quarantine.read(), allowMissingColumns=True)

    def _append(self, invalid_df: DataFrame, valid_df: DataFrame) -> None:
        # Write the ledger last, so any batch it contains has already had its invalid lines quarantined.
        _create_or_append(self.quarantine, invalid_df)
        _create_or_append(self.ledger, valid_df)


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the ledger rows, range-partitioned to write few files per day while still splitting skewed days."""
    day = coalesce(day_label(day_number(col("timestamp"))), lit("unknown"))
    valid_df = (
        parsed.filter(col("status") == OK).drop("status", "line").withColumn("day", day)
    )
    n_partitions = get_shuffle_partitions(parsed.sparkSession)
    return valid_df.repartitionByRange(n_partitions, "day", xxhash64(*valid_df.columns))


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their raw text and status."""
    return parsed.filter(col("status") != OK).drop(*CORE_COLUMNS)


def _infer_time_unit(record: Column) -> Column:
    text = J.as_scalar_text(J.get_member(record, "timestamp"))
    candidate_units = (
        when(parse_epoch_seconds(text, unit).between(0, MAX_REPLAY_EPOCH_SECONDS), unit)
        for unit in ("ms", "us", "ns")
    )
    return coalesce(*candidate_units)


def _create_or_append(table: Table, df: DataFrame) -> None:
    if not table.has_version(0) or not df.isEmpty():
        table.append(df)


def _drop_existing_keys(df: DataFrame, table: Table, *keys: str) -> DataFrame:
    if not table.has_version(0):
        return df
    return df.join(
        materialize(table.read().select(*keys).distinct()), list(keys), "left_anti"
    )
