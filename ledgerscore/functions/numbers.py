"""Parsing, cleaning and scaling of floating-point values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    try_divide,
    when,
)

# Stricter than Spark's cast, which also accepts invalid amounts such as '250d', hex floats and 'NaN'.
_NUMBER_PATTERN = (
    r"(?i)^\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal or signed infinity as a double, returning null for anything else."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def zero_if_missing(value: Column) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(null_if_nan(value), lit(0.0))


def null_if_nan(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it instead of returning NaN."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    return F.abs(value) < math.inf


def is_positive_finite(value: Column) -> Column:
    """Return whether the value is positive and finite, as required for a price or amount."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinities with 0."""
    return finite_or_null(value).otherwise(0.0)


def usd_value(amount: Column, price: Column) -> Column:
    """Multiply amount by price, returning null for NaN results such as infinity times zero."""
    return null_if_nan(amount * price)


def to_whole_tokens(base_units: Column, decimals: Column) -> Column:
    """Convert base units to tokens, where one token is 10 ** decimals base units."""
    return base_units.cast("double") / F.pow(10.0, decimals)


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return numerator / (denominator + 1), which allows a zero denominator; null where undefined."""
    return null_if_nan(try_divide(numerator, denominator + 1))


def log_scale(value: Column) -> Column:
    """Return ln(1 + value), or 0 where undefined."""
    return coalesce(log1p(value), lit(0.0))


def min_max_scale(value: Column, low: Column | float, high: Column | float) -> Column:
    """Scale [low, high] to [0, 1], clipping out-of-range values. A zero-width range maps to 0."""
    scaled = try_divide(value - low, lit(high - low))
    # A zero-width range makes `scaled` null, which `greatest` ignores.
    return least(greatest(scaled, lit(0.0)), lit(1.0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum the value over rows matching the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Add the terms from left to right so that floating-point rounding is deterministic."""
    return reduce(operator.add, terms)
