"""Event time helpers. Times are stored as epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    lpad,
    pmod,
    substring,
    unix_date,
    when,
    year,
)

HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

# 9999-12-31T23:59:59Z. Larger values are usually milliseconds and are treated as invalid.
MAX_EPOCH_SECONDS = 253_402_300_799

# Number of fractional-second digits for each supported epoch unit.
FRACTION_DIGITS = {"s": 0, "ms": 3, "us": 6, "ns": 9}

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_TIME_PATTERN = rf"^\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def valid_seconds(seconds: Column) -> Column:
    """Replace epoch seconds outside the UTC years 1970 to 9999 with null."""
    return when(seconds.between(0, MAX_EPOCH_SECONDS), seconds)


def ticks_to_seconds(ticks: Column, unit: str) -> Column:
    """Convert an epoch value in 's', 'ms', 'us' or 'ns' to epoch seconds, rounding down."""
    ticks_per_second = 10 ** _fraction_digits(unit)
    return (
        ticks
        if unit == "s"
        else whole_periods(ticks - pmod(ticks, ticks_per_second), ticks_per_second)
    )


def parse_epoch_seconds(text: Column, unit: Column | str = "s") -> Column:
    """Parse a digit string in the given unit or an ISO-8601 timestamp into epoch seconds; null otherwise.

    Timestamps without a time zone are treated as UTC. Fractional seconds are truncated.
    """
    seconds_text = text
    if isinstance(unit, Column) or unit != "s":
        # Truncating the string is exact even for values that overflow 64 bits.
        seconds_text = concat(
            lit("0"), left(text, length(text) - _fraction_digits(unit))
        )
    numeric_seconds = when(text.rlike(r"^\d++\z"), seconds_text.try_cast("long"))
    return numeric_seconds.when(
        text.rlike(_DATE_TIME_PATTERN), _date_time_seconds(text)
    )


def _fraction_digits(unit: Column | str) -> Column | int:
    if isinstance(unit, Column):
        return coalesce(
            *(when(unit == name, digits) for name, digits in FRACTION_DIGITS.items())
        )
    if unit not in FRACTION_DIGITS:
        raise ValueError(
            f"unknown time unit {unit!r}; use one of {', '.join(FRACTION_DIGITS)}"
        )
    return FRACTION_DIGITS[unit]


def _date_time_seconds(text: Column) -> Column:
    def parse_two_digits(position: int) -> Column:
        return substring(text, position, 2).try_cast("long")

    days = unix_date(substring(text, 1, 10).try_cast("date")).cast("long")
    local_seconds = (
        days * DAY
        + parse_two_digits(12) * HOUR
        + parse_two_digits(15) * 60
        + parse_two_digits(18)
    )
    sign = substring(text, -6, 1)
    offset = parse_two_digits(-5) * HOUR + parse_two_digits(-2) * 60
    return local_seconds - when(sign == "+", offset).when(
        sign == "-", -offset
    ).otherwise(0)


def whole_periods(duration: Column, period: Column | int) -> Column:
    """Return the number of complete periods in a non-negative duration."""
    return call_function("div", duration, lit(period))


def days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 86,400-second days from start to end, not calendar days."""
    return whole_periods(end - start, DAY)


def day_number(seconds: Column) -> Column:
    """Convert epoch seconds to UTC days since 1970-01-01."""
    return whole_periods(seconds, DAY).cast("int")


def day_label(day: Column) -> Column:
    """Format a day number as 'YYYY-MM-DD'."""
    return date_from_unix_date(day).cast("string")


def month_number(seconds: Column) -> Column:
    """Convert epoch seconds to UTC calendar months since January of year 0."""
    date = date_from_unix_date(day_number(seconds))
    return year(date) * 12 + F.month(date) - 1


def month_label(month: Column) -> Column:
    """Format a month number as 'YYYY-MM'."""
    month_of_year = lpad((month % 12 + 1).cast("string"), 2, "0")
    return concat(whole_periods(month, 12).cast("string"), lit("-"), month_of_year)
