"""Safe numeric casts by column name. Invalid input yields null, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract, when

# An optional sign, digits and an optional fraction. Group 1 is the number, group 2 its integer part.
_NUMBER_PATTERN = r"\A *(([+-]?[0-9]+)(?:\.[0-9]+)?) *\z"


def to_int(number: str) -> Column:
    """Truncate a double to an int; null for NaN or values outside the 32-bit range."""
    in_range = f"`{number}` > {-(2**31) - 1}D AND `{number}` < {2**31}D"
    return expr(f"CASE WHEN {in_range} THEN CAST(`{number}` AS int) END")


def to_bigint(number: str) -> Column:
    """Truncate a double to a bigint; null for NaN or values outside the 64-bit range."""
    in_range = f"`{number}` >= {-(2**63)}D AND `{number}` < {2**63}D"
    return expr(f"CASE WHEN {in_range} THEN CAST(`{number}` AS bigint) END")


def truncates_to(number: str, value: int | None) -> Column:
    """Check whether `to_int` yields `value`, with a range filter for Parquet predicate pushdown."""
    if value is None:
        return to_int(number).isNull()
    return col(number).between(value - 1.0, value + 1.0) & (to_int(number) == value)


def parse_int(text: str) -> Column:
    """Parse the integer part of a plain decimal string; null for other formats, such as '1,200'."""
    return regexp_extract(text, _NUMBER_PATTERN, 2).try_cast("int")


def parse_float(text: str) -> Column:
    """Parse a plain decimal string as a float; null for other formats or on overflow."""
    number = regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("float")
    return when(F.abs(number) < float("inf"), number)


def parse_code(text: str) -> Column:
    """Parse a code of one to seven digits (exactly representable as a float); otherwise null."""
    return regexp_extract(text, r"\A[0-9]{1,7}\z", 0).try_cast("int")
