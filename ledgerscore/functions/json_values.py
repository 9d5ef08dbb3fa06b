"""Strict parsing and accessors for JSON with an unknown schema, built on `from_json`.

Objects are parsed as `map<string, string>`; nested values remain JSON and can be parsed the same way.
Such a map cannot distinguish the number 7 from the string "7", so a space is first inserted after
every string delimiter. After a closing quote it is ordinary whitespace; after an opening quote it acts
as a string marker. Numbers that `from_json` would reformat, such as 1.50, are converted to strings with
a different marker. In this module, a *value* is a string from such a map: marker-prefixed for strings
and these numbers, otherwise the JSON text of an integer, boolean, array or object.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    forall,
    from_json,
    get,
    lit,
    ltrim,
    map_contains_key,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from ledgerscore.functions.columns import pushdown_barrier
from ledgerscore.functions.numbers import parse_number

_STRING_MARKER = " "
_NUMBER_MARKER = "#"
# Matches the next number outside a string that is not a plain integer (group 2), and the text before it (group 1).
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"[^"]*+"|[^"\d-]++|(?:0|-?[1-9]\d*+)(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
_OBJECT_SCHEMA = "map<string, string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into `output_col`; null unless it is exactly one well-formed JSON object."""
    return _with_parsed_json(
        df, input_col, output_col, _OBJECT_SCHEMA, '{"end":""}', _deduplicate_keys
    )


def with_object_array(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into `output_col`; null unless it is exactly one JSON array of objects."""

    def normalize_objects(elements: Column) -> Column:
        no_nulls = forall(elements, lambda element: element.isNotNull())
        return when(no_nulls, transform(elements, _deduplicate_keys))

    return _with_parsed_json(
        df,
        input_col,
        output_col,
        f"array<{_OBJECT_SCHEMA}>",
        '[{"end":""}]',
        normalize_objects,
    )


def _with_parsed_json(
    df: DataFrame,
    input_col: str,
    output_col: str,
    schema: str,
    sentinel: str,
    postprocess: Callable[[Column], Column],
) -> DataFrame:
    # `from_json` ignores trailing content, so wrap the input in an array followed by a sentinel. The input
    # is valid only if the sentinel is the second element. Its unmarked key cannot occur in marked input.
    wrapped = concat(
        lit('{"both":['), _add_markers(col(input_col)), lit(f",{sentinel}]}}")
    )
    parsed = from_json(
        wrapped, f"both array<{schema}>, fault string", _STRICT_JSON_OPTIONS
    )
    is_valid = col("_parsed.fault").isNull() & (
        to_json(get("_parsed.both", 1)) == sentinel
    )
    document = when(is_valid, postprocess(get("_parsed.both", 0)))
    return (
        df.withColumn("_parsed", parsed)
        .withColumn(output_col, pushdown_barrier(document))
        .drop("_parsed")
    )


def _add_markers(text: Column) -> Column:
    # Rewrite escaped backslashes and quotes as \u escapes so that every remaining quote is a delimiter.
    for old, new in (
        ("\\\\", "\\u005c"),
        ('\\"', "\\u0022"),
        ('"', '"' + _STRING_MARKER),
    ):
        text = replace(text, lit(old), lit(new))
    return regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def _has_marker(value: Column) -> Column:
    return value.startswith(_STRING_MARKER) | value.startswith(_NUMBER_MARKER)


def _strip_marker(marked: Column) -> Column:
    return substr(marked, lit(len(_STRING_MARKER) + 1))


def _deduplicate_keys(obj: Column) -> Column:
    """Keep the last value per key. `from_json` retains duplicates, and a lookup would return the first."""
    all_keys = map_keys(obj)
    unique_keys = array_distinct(all_keys)

    def get_last_value(key: Column) -> Column:
        position_from_end = array_position(reverse(all_keys), key)
        return element_at(map_values(obj), -position_from_end.cast("int"))

    deduplicated = map_from_arrays(unique_keys, transform(unique_keys, get_last_value))
    return when(size(unique_keys) < size(all_keys), deduplicated).otherwise(obj)


def keys(obj: Column) -> Column:
    """Return the object's keys without markers."""
    return transform(map_keys(obj), _strip_marker)


def distinct_keys(objects: Column) -> Column:
    """Return the distinct keys across an array of objects, ignoring null elements."""
    all_keys = flatten(array_compact(transform(objects, lambda obj: map_keys(obj))))
    return transform(array_distinct(all_keys), _strip_marker)


def has_key(obj: Column, key: str) -> Column:
    """Return whether the object contains the key, even if its value is null."""
    return map_contains_key(obj, _STRING_MARKER + key)


def get_member(obj: Column, key: str) -> Column:
    """Return the value for a key, or null if absent. Duplicate keys resolve to the last value."""
    return obj[_STRING_MARKER + key]


def members(obj: Column) -> Column:
    """Return the object's entries as an array of (key, value) structs."""
    return transform(
        map_entries(obj),
        lambda entry: struct(
            _strip_marker(entry.key).alias("key"), entry.value.alias("value")
        ),
    )


def json_type(value: Column) -> Column:
    """Classify the value as 'text', 'object', 'list', 'boolean' or 'number'; null for null input."""
    return (
        when(value.startswith(_STRING_MARKER), "text")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "list")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "number")
    )


def as_object(value: Column) -> Column:
    """Parse the value as an object, returning null for other JSON types."""
    return when(
        value.startswith("{"),
        _evaluate_once(from_json(value, _OBJECT_SCHEMA), _deduplicate_keys),
    )


def as_scalar_text(value: Column) -> Column:
    """Return the decoded text of a string, or the JSON text of a number or boolean."""
    return when(_has_marker(value), _strip_marker(value)).otherwise(value)


def as_text(value: Column) -> Column:
    """Return the decoded text of a string, or compact JSON for any other type."""
    pattern = rf'("){_STRING_MARKER}((?:[^"\\]++|\\.)*+")|"{_NUMBER_MARKER}([^"]++)"'
    return when(_has_marker(value), _strip_marker(value)).otherwise(
        regexp_replace(value, pattern, "$1$2$3")
    )


def as_number(value: Column) -> Column:
    """Parse a number or numeric string as a double, returning null for anything else."""
    return parse_number(ltrim(value, lit(_NUMBER_MARKER)))


def get_path(obj: Column, path: str) -> Column:
    """Look up `path` as a literal key, falling back to a dot-separated path of nested keys."""
    root_key, *nested_keys = path.split(".")
    value = get_member(obj, root_key)
    for key in nested_keys:
        value = get_member(_evaluate_once(value, as_object), key)
    return coalesce(get_member(obj, path), value) if nested_keys else value


def unwrap_text(value: Column, wrapper_key: str) -> Column:
    """Return the value as text, first unwrapping it if it is an object containing `wrapper_key`."""

    def unwrap(obj: Column) -> Column:
        return when(has_key(obj, wrapper_key), get_member(obj, wrapper_key)).otherwise(
            value
        )

    return _evaluate_once(_evaluate_once(as_object(value), unwrap), as_text)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once no matter how often `func` references it."""
    return transform(array(expr), func)[0]
