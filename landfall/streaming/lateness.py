"""Detect late records from their own timestamps, independent of micro-batch boundaries."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff

# A record is on time if received within 72 hours of the start of its event date.
ALLOWED_LATENESS_DAYS = 3


def received_day() -> Column:
    """Return the date on which a row was received."""
    return col("received_at").cast("date")


def is_late(event_date_col: str) -> Column:
    """Return whether a row arrived past the allowed lateness, or null if it has no event date."""
    return datediff(received_day(), event_date_col) >= ALLOWED_LATENESS_DAYS
