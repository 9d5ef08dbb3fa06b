"""First looks at an export or a ledger: its size, its columns and what they hold."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    get,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerscore.functions import json_values as J
from ledgerscore.functions.columns import explode_rows, column, leaf_fields
from ledgerscore.functions.numbers import sum_where
from ledgerscore.functions.text import text_or_missing
from ledgerscore.ledger.cleaning import clean
from ledgerscore.ledger.files import parse_file_records
from ledgerscore.ledger.records import payload_of


@dataclass(frozen=True)
class ExportProfile:
    """What a set of export files holds."""

    counts: DataFrame
    column_types: DataFrame
    first_records: DataFrame


def column_profile(table: DataFrame) -> DataFrame:
    """The type and `non_null` count of every leaf column, from one pass."""
    leaves = list(leaf_fields(table.schema))
    counts = array(*(count(column(*path)) for path, _ in leaves))
    rows = [
        {
            "column_name": ".".join(path),
            "data_type": data_type.simpleString(),
            "non_null": get("counts", i),
            "n_rows": col("n_rows"),
        }
        for i, (path, data_type) in enumerate(leaves)
    ]
    return table.agg(counts.alias("counts"), count("*").alias("n_rows")).select(
        explode_rows(rows)
    )


def shape(table: DataFrame) -> DataFrame:
    """One row with the numbers of rows and columns."""
    return table.agg(
        count("*").alias("n_rows"), lit(len(table.columns)).alias("n_columns")
    )


def value_counts(table: DataFrame, name: str) -> DataFrame:
    """How often each non-null value of a column occurs, most frequent first."""
    counts = (
        table.filter(column(name).isNotNull())
        .groupBy(column(name))
        .agg(count("*").alias("n"))
    )
    return counts.orderBy(desc("n"), column(name))


def ledger_size(ledger: DataFrame) -> DataFrame:
    """One row with the exact numbers of rows, wallets and types, and the span of time."""
    # Counting two kinds of distinct values triples the rows, so they are first reduced to pairs.
    pairs = ledger.groupBy("user", "type").agg(
        count("*").alias("n"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    return pairs.agg(
        sum_where(lit(True), col("n")).alias("n_rows"),
        sum_where(col("user").isNull(), col("n")).alias("rows_without_wallet"),
        count_distinct("user").alias("n_wallets"),
        count_distinct("type").alias("n_types"),
        F.min("first").alias("first_timestamp"),
        F.max("last").alias("last_timestamp"),
    )


def profile_table(export: DataFrame) -> DataFrame:
    """A typed export's size, filled columns, actions and types as (section, item, n)."""
    sections = {
        "shape": shape(export).toDF("rows", "columns").unpivot([], None, "item", "n"),
        "non_null": column_profile(export).select("column_name", "non_null"),
        "action": value_counts(export, "action"),
        "type": value_counts(clean(export), "type"),
    }
    parts = (table.select(lit(section), "*") for section, table in sections.items())
    return reduce(DataFrame.union, parts).toDF("section", "item", "n")


def profile_export(files: DataFrame, preview_records: int = 5) -> ExportProfile:
    """Profile every readable file of a table of export files, whatever its layout."""
    tallies = parse_file_records(files, _profile_counts)
    section, n = col("section"), col("n")
    keys = tallies.filter(section == "key")
    sizes = tallies.agg(
        sum_where(section == "readable", n).alias("files"),
        sum_where(section == "unreadable", n).alias("unreadable_files"),
        sum_where(section == "type", n).alias("rows"),
        count_distinct(when(section == "key", col("item"))).alias("columns"),
    ).unpivot([], None, "item", "n")
    filled = keys.groupBy("item").agg(sum_where(col("kind").isNotNull(), n).alias("n"))
    counts = (
        tallies.filter(section.isin("action", "type"))
        .groupBy("section", "item")
        .agg(F.sum(n).alias("n"))
        .unionByName(sizes.withColumn("section", lit("shape")))
        .unionByName(filled.withColumn("section", lit("non_null")))
    )
    kinds = array_join(sort_array(collect_set("kind")), " or ")
    column_types = keys.groupBy(col("item").alias("column_name")).agg(
        kinds.alias("inferred_type")
    )
    return ExportProfile(
        counts, column_types, _preview_records(files, tallies, preview_records)
    )


def _profile_counts(records: DataFrame) -> DataFrame:
    """Every count of the profile, as (section, item, kind, n), from one pass over the records.

    A file counts once, as 'readable' or 'unreadable', and under its name if it has any records.
    """
    record = col("record")
    no_text = lit(None).cast("string")

    def tally(section: Column | str, item: Column, kind: Column = no_text) -> Column:
        return struct(
            lit(section).alias("section"), item.alias("item"), kind.alias("kind")
        )

    verdict = when(col("readable"), "readable").otherwise("unreadable")
    filled_file = when(record.isNotNull(), col("file_name"))
    action = col("action")
    payload_type = text_or_missing(J.as_text(col("type")))
    of_record = array(
        when(coalesce("position", lit(0)) == 0, tally(verdict, filled_file)),
        when(action.isNotNull(), tally("action", J.as_text(action))),
        when(record.isNotNull(), tally("type", payload_type)),
    )
    of_keys = transform(
        J.members(record), lambda m: tally("key", m.key, J.json_type(m.value))
    )
    values = {
        "action": J.get_member(record, "action"),
        "type": J.get_member(payload_of(record), "type"),
    }
    return (
        records.withColumns(values)
        .select("readable", inline(concat(of_record, coalesce(of_keys, array()))))
        .filter(col("section").isNotNull())
        .groupBy("readable", "section", "item", "kind")
        .agg(count("*").alias("n"))
    )


def _preview_records(files: DataFrame, tallies: DataFrame, wanted: int) -> DataFrame:
    """The first records by file and position. Only the files that can hold them are parsed again."""
    filled = tallies.filter((col("section") == "readable") & col("item").isNotNull())
    names = [row["item"] for row in filled.orderBy("item").take(wanted)]
    records = parse_file_records(files.filter(col("file_name").isin(names))).dropna(
        subset="record"
    )
    fields = transform(
        J.members(col("record")), lambda m: struct(m.key, J.as_text(m.value))
    )
    first = records.orderBy("file_name", "position").limit(wanted)
    return first.select(
        "file_name", "position", map_from_entries(fields).alias("record")
    )
