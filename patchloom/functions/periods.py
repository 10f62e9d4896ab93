"""Date and month key helpers for bulletins, independent of the session time zone and system locale."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    regexp_substr,
    rlike,
    to_date,
    unix_seconds,
    when,
)

# The reporting period is the month containing the run date minus this many days, formatted like 2022-Apr.
LOOKBACK_DAYS = 30
MONTH_KEY_FORMAT = "yyyy-MMM"
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_SECONDS_PER_DAY = 24 * 60 * 60
MICROS_PER_HOUR = 60 * 60 * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_key(date_col: Column | str) -> Column:
    """Format a date as a month key."""
    return date_format(date_col, MONTH_KEY_FORMAT)


def period_key(run_date: Column | str) -> Column:
    """Return the month key of the reporting period for ``run_date``.

    This is not always the previous month: the 31st maps to the same month, and 1 March maps to January.
    """
    return month_key(date_sub(run_date, LOOKBACK_DAYS))


def period_key_for_date(run_date: date) -> str:
    """Compute :func:`period_key` for a Python date, for use in folder names and scan filters."""
    lookback_date = run_date - timedelta(days=LOOKBACK_DAYS)
    return f"{lookback_date.year:04d}-{MONTH_NAMES[lookback_date.month - 1]}"


def is_month_key(doc_key: Column | str) -> Column:
    """Check whether a key exactly matches the month key format, e.g. 2022-Apr."""
    return rlike(doc_key, lit(rf"\A[0-9]{{4}}-({'|'.join(MONTH_NAMES)})\z"))


def month_start(doc_key: Column | str) -> Column:
    """Return the first day of the key's month, or null if the key is malformed."""
    return when(is_month_key(doc_key), to_date(doc_key, MONTH_KEY_FORMAT))


def leading_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date from a string, returning null if it is missing or invalid."""
    return regexp_substr(text, lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}")).try_cast("date")


def calendar_order(doc_key: str) -> tuple[str, int, str]:
    """Return a sort key that orders month keys chronologically and malformed keys deterministically."""
    year, _, month = doc_key.partition("-")
    return (
        year,
        MONTH_NAMES.index(month) if month in MONTH_NAMES else len(MONTH_NAMES),
        doc_key,
    )
