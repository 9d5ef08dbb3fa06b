"""Flatten JSON payloads whose schema is not known in advance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    json_array_length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_count,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerscore.functions import json_values as J
from ledgerscore.functions.columns import deduplicate_names
from ledgerscore.ledger.records import payload_of
from ledgerscore.operators.latest import get_latest_per_key
from ledgerscore.sources.scratch import materialize_with_metric

_LEVELS_PER_PASS = 2
_COLUMN_TYPES = {"number": "double", "boolean": "boolean"}


def payload_leaves(records: DataFrame) -> DataFrame:
    """Flatten the payload of each `record` into one row per non-null leaf, keeping the other columns.

    `column_name` is the leaf's dotted path, `kind` its JSON type and `value` its JSON value. Arrays
    are treated as leaves. A leaf whose path matches a top-level key of its record is dropped. If leaves
    share a path, such as the key "a.b" and "b" nested under "a", the last one is kept.

    Each pass explodes a few nesting levels and forwards only the remaining objects to the next, so
    any depth is supported and deeper passes process less data.
    """
    passthrough_cols = [name for name in records.columns if name != "record"]
    record = col("record")
    payload = col("_payload")
    top_keys = J.keys(record)
    shadowing_keys = concat(
        array_intersect(top_keys, J.keys(payload)),
        F.filter(top_keys, lambda k: k.contains(".")),
    )
    record_id = monotonically_increasing_id().alias("_record")
    pending = records.withColumn("_payload", payload_of(record)).select(
        *passthrough_cols,
        record_id,
        shadowing_keys.alias("_rivals"),
        J.members(payload).alias("_members"),
    )
    pending = pending.select(
        "*", posexplode_outer("_members").alias("_place", "_member")
    ).select(
        *passthrough_cols,
        "_record",
        "_rivals",
        array("_place").alias("_places"),
        col("_member.key").alias("column_name"),
        "_member.value",
    )
    is_object = col("kind") == "object"
    has_dotted_key = regexp_count("column_name", lit(r"\.")) >= size("_places")
    leaf_dfs, n_pending, may_collide = [], True, False
    while n_pending:
        for _ in range(_LEVELS_PER_PASS):
            pending = _explode_objects(
                pending, [*passthrough_cols, "_record", "_rivals"]
            )
        nodes, (n_pending, n_dotted) = materialize_with_metric(
            pending.withColumn("kind", J.json_type(col("value"))),
            array(count_if(is_object), count_if(has_dotted_key)),
        )
        leaf_dfs.append(nodes.filter(~is_object))
        pending = nodes.filter(is_object)
        may_collide = may_collide or n_dotted
    leaves = reduce(DataFrame.unionByName, leaf_dfs).filter(
        ~array_contains("_rivals", col("column_name"))
    )
    if may_collide:
        leaves = get_latest_per_key(leaves, ["_record", "column_name"], "_places")
    return leaves.select(*passthrough_cols, "column_name", "value", "kind")


def _explode_objects(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    value = col("value")
    leaf_entry = array(struct(lit(None).cast("string").alias("key"), value))
    members = posexplode(coalesce(J.members(col("_object")), leaf_entry)).alias(
        "_place", "_member"
    )
    exploded = df.withColumn("_object", J.as_object(value)).select(
        *passthrough_cols, "_places", "column_name", members
    )
    positions = when(isnull("_member.key"), col("_places")).otherwise(
        array_append("_places", col("_place"))
    )
    path = concat_ws(".", "column_name", "_member.key")
    return exploded.select(
        *passthrough_cols,
        positions.alias("_places"),
        path.alias("column_name"),
        "_member.value",
    )


def with_typed_values(leaves: DataFrame) -> DataFrame:
    """Replace `value` with `text_value` and `number_value`. For arrays, `number_value` is the length."""
    json_type, value = col("kind"), col("value")
    text = when(json_type.isin("text", "boolean"), J.as_scalar_text(value))
    number = when(json_type == "number", J.as_number(value)).when(
        json_type == "list", json_array_length(value)
    )
    return leaves.withColumns({"text_value": text, "number_value": number}).drop(
        "value"
    )


def infer_flat_schema(leaves: DataFrame) -> StructType:
    """Infer one field per leaf path: double or boolean if all its values have that type, otherwise string."""
    uniform_type = when(count("*") == 1, F.max("kind"))
    field_types = (
        leaves.select("column_name", "kind")
        .distinct()
        .groupBy("column_name")
        .agg(uniform_type)
    )
    schema = StructType()
    for name, json_type in sorted(field_types.collect()):
        schema.add(name, _COLUMN_TYPES.get(json_type, "string"))
    return schema


def flat_table(leaves: DataFrame, key: str) -> DataFrame:
    """Pivot leaves into one row per `key` and one column per path. Arrays are kept as JSON strings."""
    schema = infer_flat_schema(leaves)
    value_map = map_from_entries(
        collect_list(struct("column_name", J.as_text(col("value"))))
    )
    aggregated = leaves.groupBy(key).agg(value_map.alias("_texts"))
    fields = [col("_texts")[field.name].try_cast(field.dataType) for field in schema]
    return aggregated.select(key, *fields).toDF(
        key, *deduplicate_names(schema.names, taken=[key])
    )


def schema_history(leaves: DataFrame) -> DataFrame:
    """Return occurrence counts and the first and last `file_name` for each leaf path and JSON type."""
    per_file = leaves.groupBy("column_name", "kind", "file_name").count()
    per_type = per_file.groupBy("column_name", "kind").agg(
        F.sum("count").alias("lines"),
        count("*").alias("files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )
    return per_type.withColumn(
        "mixed", count("*").over(Window.partitionBy("column_name")) > 1
    )
