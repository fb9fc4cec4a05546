"""Exact order statistics from value counts, for values with a bounded range such as days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def build_cumulative_histogram(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the group's `running_count` and `total_count` to each (keys, value) count.

    Null values are excluded from both. The window processes one row per distinct value,
    regardless of group size.
    """
    window = Window.partitionBy(*keys)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(count_col)))
    return counts.withColumns(
        {
            "running_count": non_null_count.over(window.orderBy(value_col)),
            "total_count": non_null_count.over(window),
        }
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a cumulative histogram to the lowest value with `fraction` of rows at or below."""
    return _value_at(value_col, col("total_count") * fraction)


def median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its middle value, or the mean of the middle two."""
    total = col("total_count")
    return (
        _value_at(value_col, total / 2).cast("double")
        + _value_at(value_col, (total + 1) / 2)
    ) / 2


def _value_at(value_col: str, rank: Column) -> Column:
    return F.min(when(col("running_count") >= rank, col(value_col)))
