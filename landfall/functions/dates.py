"""Date conversions that do not depend on the session's time zone or parser policy."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_add,
    explode,
    expr,
    regexp_extract,
    sequence,
    trunc,
    when,
)

SAS_EPOCH = date(1960, 1, 1)


def date_literal(day: date) -> Column:
    """Return a date literal. Supports years 1 to 9999."""
    return expr(f"DATE '{day.isoformat()}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal for comparison with receipt timestamps."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def is_date_between(date_col: Column, start_date: date, end_date: date) -> Column:
    """Check whether a date is between `start_date` and `end_date`, inclusive."""
    return date_col.between(date_literal(start_date), date_literal(end_date))


def is_sas_date_between(days: str, start_date: date, end_date: date) -> Column:
    """Check whether a SAS day count is between `start_date` and `end_date`, inclusive."""
    lower_bound = (start_date - SAS_EPOCH).days
    upper_bound = (end_date - SAS_EPOCH).days + 1
    return expr(f"`{days}` >= {lower_bound}D AND `{days}` < {upper_bound}D")


def sas_date(days: str) -> Column:
    """Convert a SAS day count to a date; null for NaN or values outside years 1 to 9999."""
    decoded = expr(f"date_add(DATE '{SAS_EPOCH}', CAST(floor(`{days}`) AS int))")
    return when(is_sas_date_between(days, date.min, date.max), decoded)


def leading_date(text: str) -> Column:
    """Parse a string's year-month-day prefix as a date; null for partial or invalid dates."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    return regexp_extract(text, pattern, 0).try_cast("date")


def trunc_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def trunc_to_week(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def explode_following_weeks(week: Column | str, num_weeks: int) -> Column:
    """Generate one row for each of the `num_weeks` weeks after `week`."""
    return explode(
        array([date_add(week, 7 * offset) for offset in range(1, num_weeks + 1)])
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(sequence(date_literal(start_date), date_literal(end_date)))
