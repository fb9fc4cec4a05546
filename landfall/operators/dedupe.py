"""Deterministic deduplication by key, independent of row order and task retries.

Spark plans a row number with a limit as a partial limit before the shuffle and a final one after
it, so even a heavily skewed key shuffles only a few rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, struct


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, ranked in `place`. Null is treated as a regular key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return the smallest row per key, comparing non-key columns in order with nulls last.

    If `columns` is given, only those are returned. Columns after the last requested one could only
    break ties between rows with identical output, so they are neither read nor shuffled.
    """
    output_cols = list(columns) or df.columns
    sort_cols = [name for name in df.columns if name not in keys]
    while sort_cols and sort_cols[-1] not in output_cols:
        sort_cols.pop()
    if not sort_cols:
        return df.select(*keys).distinct().select(output_cols)
    return first_per_key(df, keys, [asc_nulls_last(name) for name in sort_cols]).select(
        output_cols
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest `version_col` per key, breaking ties by the smallest row."""
    tiebreakers = [
        asc_nulls_last(name) for name in df.columns if name not in (*keys, version_col)
    ]
    return first_per_key(df, keys, [desc(version_col), *tiebreakers])


def supersedes(other: Column, tiebreak_cols: Sequence[str], version_col: str) -> Column:
    """Return whether `latest_per_key` would rank a row strictly ahead of the struct `other`."""

    def nulls_last_key(values: Sequence[Column]) -> Column:
        parts = [part for value in values for part in (value.isNull(), value)]
        return struct([part.alias(f"part_{index}") for index, part in enumerate(parts)])

    row_key = nulls_last_key([col(name) for name in tiebreak_cols])
    other_key = nulls_last_key([other[name] for name in tiebreak_cols])
    same_version = col(version_col) == other[version_col]
    return (col(version_col) > other[version_col]) | (
        same_version & (row_key < other_key)
    )
