"""Extract ledger columns from JSON records. Shared by the JSON array and JSON Lines loaders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerscore.functions import json_values as J
from ledgerscore.functions.numbers import usd_value, zero_if_missing
from ledgerscore.functions.text import text_or_missing

PAYLOAD = "actionData"

# Document store metadata fields, mapped to the Extended JSON key that may wrap each value.
STORE_WRAPPERS = {"_id": "$oid", "createdAt": "$date", "updatedAt": "$date"}

OK = "ok"


def parse_line_records(lines: DataFrame) -> DataFrame:
    """Replace `line` with its parsed `record`, dropping lines that are not exactly one JSON object."""
    return (
        J.with_object(lines, "line", "record")
        .filter(col("record").isNotNull())
        .drop("line")
    )


def payload_of(record: Column) -> Column:
    """Return the record's payload, or null if it is not a JSON object."""
    return J.as_object(J.get_member(record, PAYLOAD))


def store_text(value: Column, field_name: str) -> Column:
    """Return a document store metadata field as text, unwrapping it if necessary."""
    return text_or_missing(J.unwrap_text(value, STORE_WRAPPERS[field_name]))


def amount_usd(amount: Column, price: Column) -> Column:
    """Multiply `amount` by `price`, treating missing or non-numeric values as 0."""
    return usd_value(
        zero_if_missing(J.as_number(amount)), zero_if_missing(J.as_number(price))
    )
