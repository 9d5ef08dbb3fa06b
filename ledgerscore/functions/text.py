"""Helpers for strings and wallet addresses."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate, trim

# Placeholder for a missing id, store date or transaction type in the ledger.
MISSING = "nan"


def text_or_missing(value: Column) -> Column:
    """Cast the value to string, replacing null with the `MISSING` placeholder."""
    return coalesce(value.cast("string"), lit(MISSING))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def canonical_address(address: Column) -> Column:
    """Normalize an address by trimming spaces and lowercasing it."""
    return ascii_lower(trim(address))


def is_valid_address(address: Column) -> Column:
    """Return whether a canonical address is '0x' followed by 40 hex digits."""
    return address.rlike(r"^0x[0-9a-f]{40}\z")
