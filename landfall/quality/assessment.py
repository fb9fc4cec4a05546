"""Data profiling of the raw tables before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from landfall.functions.numbers import to_int
from landfall.model.dimensions import record_id
from landfall.operators.frames import any_null, union_all, value_counts
from landfall.sources.deliveries import read_source

# The expected unique key of each raw table.
SOURCE_KEYS = {
    "arrivals": ["cicid"],
    "articles": ["cord_uid"],
    "city_demographics": ["city", "state_code", "race"],
}

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14


def assess_table(raw_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row profile of a table's size, distinct rows and key violations.

    A key is repeated if it appears in multiple rows, and conflicting if those rows differ.
    """
    row_counts = _nan_to_null(raw_df).groupBy(raw_df.columns).count()
    key_counts = row_counts.groupBy(*key_cols).agg(
        F.sum("count").alias("rows"), count("*").alias("versions")
    )
    has_key = ~any_null(key_cols)
    return key_counts.agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.sum(when(~has_key, col("rows"))).alias("null_key_rows"),
        count_if(has_key).alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(has_key & (col("versions") > 1)).alias("conflicting_keys"),
    ).fillna(0)


def repeated_keys(raw_df: DataFrame, key: Column) -> DataFrame:
    """Return the non-null duplicate keys as strings, with their `occurrences`."""
    return (
        raw_df.groupBy(key.alias("key_value"))
        .agg(count("*").alias("occurrences"))
        .filter(isnotnull("key_value") & (col("occurrences") > 1))
        .withColumn("key_value", col("key_value").cast("string"))
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute each column's missing count and approximate distinct count in a single scan.

    Null, NaN and empty strings count as missing. Each task emits one fixed-size sketch per column.
    """

    def profile_column(name: str) -> Column:
        value_hash = when(isnotnull(name), xxhash64(name))
        sketch = hll_sketch_agg(value_hash, SKETCH_PRECISION)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("missing_rows"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    normalized_df = _nan_to_null(raw_df).replace("", None)
    profiles = normalized_df.agg(
        array([profile_column(name) for name in raw_df.columns]).alias("profiles")
    )
    return profiles.select(inline("profiles"))


def source_assessment(spark: SparkSession, source_root: str) -> DataFrame:
    """Report row counts, duplicates and key violations for the three raw record tables."""
    return union_all(
        _with_source_name(
            name, assess_table(_fields(spark, source_root, name), key_cols)
        )
        for name, key_cols in SOURCE_KEYS.items()
    )


def repeated_source_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Return the record ids and article ids that were delivered more than once."""
    keys = {"arrivals": record_id(), "articles": col("cord_uid")}
    return union_all(
        _with_source_name(name, repeated_keys(_fields(spark, source_root, name), key))
        for name, key in keys.items()
    )


def arrival_code_values(spark: SparkSession, source_root: str) -> DataFrame:
    """Return value counts for the coded columns of the raw arrivals."""
    numeric_cols = [
        to_int(name).alias(name) for name in ("i94mode", "i94visa", "i94cit")
    ]
    arrivals = read_source(spark, source_root, "arrivals")
    return value_counts(
        arrivals.select(*numeric_cols, "i94port", "i94addr", "gender", "visatype")
    )


def approx_column_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """Return missing and approximate distinct counts for every raw arrival and article column."""
    return union_all(
        _with_source_name(name, profile_columns(_fields(spark, source_root, name)))
        for name in ("arrivals", "articles")
    )


def _fields(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    return read_source(spark, source_root, name).drop("received_at")


def _with_source_name(source_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(source_name).alias("source_name"), "*")


def _nan_to_null(df: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: when(~isnan(name), col(name)) for name in double_cols})
