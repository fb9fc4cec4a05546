"""Text expressions for titles, abstracts, lists and flight numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

# Patterns that flag a title as outbreak news: lowercase only, and ASCII case-insensitive.
OUTBREAK_PATTERN = "covid"
OUTBREAK_PATTERN_ANY_CASE = "(?i)covid"


def matches(text: Column, pattern: str) -> Column:
    """Check whether a regular expression matches anywhere in `text`; false for null input."""
    return coalesce(text.rlike(pattern), lit(False))


def extract_alphanumeric_tokens(text: Column | str) -> Column:
    """Extract tokens of consecutive Unicode letters and decimal digits."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return transform(extract_alphanumeric_tokens(text), lambda token: lower(token))


def list_items(text: Column | str) -> Column:
    """Split a semicolon-delimited string into distinct, trimmed, non-empty items."""
    items = transform(split(text, ";"), lambda item: trim(item))
    return array_distinct(array_remove(items, ""))


def without_leading_zeros(text: Column | str) -> Column:
    """Strip leading zeros: '00093' becomes '93' and '000' becomes '0'. Empty strings stay empty."""
    return regexp_replace(text, r"\A0+(?!\z)", "")
