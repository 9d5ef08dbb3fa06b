"""Helpers for data-derived column names and for building small constant tables from expressions."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, struct
from pyspark.sql.types import DataType, StructType


def quoted(name: str) -> str:
    """Quote a Spark identifier that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(*path: str) -> Column:
    """Reference a column or nested field, treating each path segment as a literal name."""
    return col(".".join(map(quoted, path)))


def leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of every non-struct field, in schema order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            for path, data_type in leaf_fields(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Return a unique, non-empty column name for each of `names`, preserving order.

    Spark column names are case-insensitive. A name that is empty or collides with an earlier name or
    one in `taken` gets a suffix: 'Deposit' and 'deposit' become 'Deposit' and 'deposit~2'.
    """
    used = {"", *(name.lower() for name in taken)}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}~{suffix}"
        used.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def aliased(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in `select` or `agg`."""
    return [value.alias(name) for name, value in columns.items()]


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark would otherwise push downstream filters below the projection and recompute the expression in them.
    """
    return explode(array(value))


def explode_rows(rows: Iterable[Mapping[str, Column | str | float]]) -> Column:
    """Build a generator that expands each input row into the given rows of columns and literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def constant_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Column | str | float]]
) -> DataFrame:
    """Build a small DataFrame from literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array of numbers, strings, lists or dicts from a single JSON literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
