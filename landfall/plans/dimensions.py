"""Jobs that build a dimension from the raw tables, write it and return the stored table.

Like the other write jobs, they write to the lake at `lake_root`, or to a temporary lake in the
shared directory if none is given.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit

from landfall.model.labels import CodeBook, code_as_string
from landfall.model.star import RawStar, Star
from landfall.model.tables import (
    ALL_PORTS,
    ARRIVALS,
    COMPLETE_LOOKUPS,
    DEMOGRAPHICS,
    DIMENSIONS,
    LOOKUPS,
    NEWS,
    ORIGIN_NAMES,
    PERSONAL,
)
from landfall.operators.frames import union_all
from landfall.storage.lake import Lake
from landfall.storage.table import Table


def store_dimensions(
    star: Star, lake: Lake, tables: Iterable[Table] = DIMENSIONS
) -> None:
    """Overwrite the given dimension tables in one batch."""
    lake.replace_all({table: star.dimension(table) for table in tables})


def get_partition_inventory(lake: Lake, tables: Iterable[Table]) -> DataFrame:
    """Return row counts per table and partition, with partition values like '2016/4' or 'null'."""

    def count_rows_by_partition(table: Table) -> DataFrame:
        partition_values = [
            coalesce(F.col(name).cast("string"), lit("null"))
            for name in table.partition_by
        ]
        return (
            lake.read(table)
            .groupBy(*table.partition_by)
            .agg(count("*").alias("row_count"))
            .select(
                lit(table.name).alias("table_name"),
                concat_ws("/", *partition_values).alias("partition_value"),
                "row_count",
            )
        )

    return union_all(count_rows_by_partition(table) for table in tables)


def read_stored_labels(lake: Lake, names: Mapping[Table, str]) -> DataFrame:
    """Union stored lookup tables into `table_name`, `code`, `label` and `state_code` columns.

    `names` maps each lookup table to its `table_name` value.
    """

    def read_lookup(table: Table) -> DataFrame:
        _, *label_cols = table.columns
        return lake.read(table).select(
            lit(names[table]).alias("table_name"),
            code_as_string(table).alias("code"),
            *[
                F.col(col).alias(name)
                for col, name in zip(label_cols, ["label", "state_code"])
            ],
        )

    return union_all(read_lookup(table) for table in names)


def dim_personal(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Store birth year, gender and visa class per record id, partitioned by birth year."""
    return _build_tables(spark, source_root, lake_root, [PERSONAL]).read(PERSONAL)


def dim_arrival(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Store one typed row per record id, partitioned by reporting year and month."""
    return _build_tables(spark, source_root, lake_root, [ARRIVALS]).read(ARRIVALS)


def dim_news(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Store one row per article id, partitioned by publication date."""
    return _build_tables(spark, source_root, lake_root, [NEWS]).read(NEWS)


def dim_demographics(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Store the typed, deduplicated city rows, each with a surrogate key."""
    return _build_tables(spark, source_root, lake_root, [DEMOGRAPHICS]).read(
        DEMOGRAPHICS
    )


def dim_labels(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Store the current code book's port, origin, travel mode, state and visa category lookups."""
    lake = _build_tables(spark, source_root, lake_root, LOOKUPS)
    return read_stored_labels(lake, {table: table.name for table in LOOKUPS})


def complete_place_lookups(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Store all ports and full origin names, including those excluded from the dimensions."""
    code_books = RawStar.at(spark, source_root).source("code_books")
    lake = Lake(spark, lake_root)
    code_book = CodeBook.current(code_books, COMPLETE_LOOKUPS)
    lake.replace_all({table: code_book.lookup(table) for table in COMPLETE_LOOKUPS})
    places = read_stored_labels(lake, {ALL_PORTS: "port", ORIGIN_NAMES: "origin"})
    return places.withColumnRenamed("table_name", "lookup_name")


def lake_partition_inventory(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Store the three partitioned dimensions and list their partitions to show gaps and skew."""
    tables = [table for table in DIMENSIONS if table.partition_by]
    return get_partition_inventory(
        _build_tables(spark, source_root, lake_root, tables), tables
    )


def _build_tables(
    spark: SparkSession,
    source_root: str,
    lake_root: str | None,
    tables: Iterable[Table],
) -> Lake:
    lake = Lake(spark, lake_root)
    store_dimensions(RawStar.at(spark, source_root), lake, tables)
    return lake
