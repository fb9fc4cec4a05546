"""Helpers for creating and reshaping DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    grouping_id,
    inline,
    isnull,
    lit,
    struct,
)


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    row_type = f"struct<{to_ddl_schema(columns)}>"
    structs = [struct([lit(value) for value in row]).cast(row_type) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(inline(array(structs)))


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns))


def value_counts(df: DataFrame) -> DataFrame:
    """Return `column_name`, `code_value` (string) and `row_count` for every column in one scan."""
    string_df = df.select([col(name).cast("string") for name in df.columns])
    return (
        string_df.unpivot([], df.columns, "column_name", "code_value")
        .groupBy("column_name", "code_value")
        .agg(count("*").alias("row_count"))
    )


def cube_with_total(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute a cube that, unlike Spark's, includes the grand total even for empty input.

    An all-null placeholder row is added to guarantee this, so the aggregates must ignore nulls.
    """
    placeholder = create_literal_df(df.sparkSession, [(True,)], {"_filler": "boolean"})
    keep_group = bool_or(isnull("_filler")) | (grouping_id() == 2 ** len(keys) - 1)
    cube = (
        union_all([df, placeholder])
        .cube(*keys)
        .agg(*aggregates, keep_group.alias("_occurs"))
    )
    return cube.filter("_occurs").drop("_occurs")
