"""Helpers for reading corpus tables and joining results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from landfall.storage.paths import StoragePath


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` Parquet table from a corpus directory."""
    return spark.read.parquet((StoragePath(spark, root) / f"{name}.parquet").uri)


def row_key(*content_cols: str | Column) -> Column:
    """Build a join key for a document row from its `doc_id` and a content hash.

    The key is never null and distinguishes rows with a shared or null id. Duplicate rows get the
    same key.
    """
    return struct(col("doc_id"), xxhash64(*content_cols).alias("content_hash"))


def qualified_column(df: DataFrame, name: str) -> Column:
    """Reference a column of `df`, even if its name contains dots or is ambiguous after a join."""
    return df["`" + name.replace("`", "``") + "`"]
