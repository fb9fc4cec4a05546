"""Data quality checks on the stored dimensions: unique keys, row counts and non-empty tables.

Each check returns one row per declared table with a `passed` column, so every failure is reported.
A missing table fails the check. `assert_checks_passed` raises if a report contains failures.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when, zeroifnull

from landfall.model.star import RawStar, find_lake
from landfall.model.tables import ARRIVALS, DIMENSIONS, NEWS, PERSONAL, STAR_TABLES
from landfall.operators.frames import (
    any_null,
    create_literal_df,
    create_empty_df,
    union_all,
)
from landfall.plans.dimensions import store_dimensions
from landfall.storage.lake import Lake
from landfall.storage.table import Table


class QualityError(Exception):
    """Raised when at least one data quality check fails."""


@dataclass(frozen=True)
class Expectation:
    """Expected metrics for a table. If `row_count` is None, it is derived from the source."""

    table: Table
    repeated_keys: int = 0
    row_count: int | None = None


EXPECTATIONS = tuple(Expectation(table) for table in DIMENSIONS)


def profile_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with `row_count`, `null_keys`, `distinct_keys` and `repeated_keys`.

    The last two exclude null keys.
    """
    has_key = ~any_null(key_cols)
    rows_per_key = col("count")
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            zeroifnull(F.sum(rows_per_key)).alias("row_count"),
            zeroifnull(F.sum(when(~has_key, rows_per_key))).alias("null_keys"),
            count_if(has_key).alias("distinct_keys"),
            count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
        )
    )


def duplicate_key_report(
    lake: Lake, expectations: Iterable[Expectation] = EXPECTATIONS
) -> DataFrame:
    """Count the duplicate keys in each stored table. A key shared by three rows counts once."""

    def check(expectation: Expectation) -> DataFrame:
        table = expectation.table
        profile = _aggregate_table(lake, table, lambda df: profile_keys(df, table.key))
        return _duplicate_report_row(profile, expectation, "lake")

    return union_all(map(check, expectations))


def source_duplicate_report(
    star: RawStar, tables: Iterable[Table] = (PERSONAL, ARRIVALS, NEWS)
) -> DataFrame:
    """Count the duplicate keys in each source before deduplication. Informational only."""
    return union_all(
        _duplicate_report_row(
            profile_keys(star.source_keys(table), table.key),
            Expectation(table),
            "source",
        )
        for table in tables
    )


def row_count_report(
    lake: Lake, star: RawStar, expectations: Iterable[Expectation] = EXPECTATIONS
) -> DataFrame:
    """Reconcile stored row counts with distinct source key counts, counting null as one key."""

    def check(expectation: Expectation) -> DataFrame:
        table = expectation.table
        expected = col("distinct_keys") + (col("null_keys") > 0).cast("bigint")
        if expectation.row_count is not None:
            expected = lit(expectation.row_count).cast("bigint")
        observed = _aggregate_table(
            lake, table, lambda df: df.groupBy().count()
        ).scalar()
        return profile_keys(star.source_keys(table), table.key).select(
            lit(table.name).alias("table_name"),
            col("row_count").alias("source_rows"),
            expected.alias("expected"),
            observed.alias("observed"),
        )

    return union_all(map(check, expectations)).withColumn("passed", _matches_expected())


def not_empty_report(
    lake: Lake, expectations: Iterable[Expectation] = EXPECTATIONS
) -> DataFrame:
    """Report whether each stored table is non-empty and has no null keys."""

    def check(expectation: Expectation) -> DataFrame:
        table = expectation.table
        row_count = count("*").alias("row_count")
        null_keys = count_if(any_null(table.key)).alias("null_keys")
        metrics = _aggregate_table(lake, table, lambda df: df.agg(row_count, null_keys))
        return metrics.select(lit(table.name).alias("table_name"), "*")

    passed = ((col("row_count") > 0) & (col("null_keys") == 0)).eqNullSafe(True)
    return union_all(map(check, expectations)).withColumn("passed", passed)


def full_report(
    lake: Lake, star: RawStar, expectations: Sequence[Expectation] = EXPECTATIONS
) -> DataFrame:
    """Report all three checks as `table_name`, `check_name`, `observed`, `expected`, `passed`."""
    reports = {
        "duplicate_keys": duplicate_key_report(lake, expectations),
        "row_count": row_count_report(lake, star, expectations),
        "rows_with_a_key": not_empty_report(lake, expectations).withColumns(
            {
                "observed": col("row_count") - col("null_keys"),
                "expected": greatest("row_count", lit(1)),
            }
        ),
    }
    return union_all(
        report.select(
            "table_name",
            lit(name).alias("check_name"),
            "observed",
            "expected",
            "passed",
        )
        for name, report in reports.items()
    )


def duplicate_row_report(
    lake: Lake, tables: Iterable[Table] = STAR_TABLES
) -> DataFrame:
    """Count each stored table's rows and exact duplicates, such as those left by a faulty retry."""

    def count_duplicates(table: Table) -> DataFrame:
        row_count = zeroifnull(F.sum("count"))
        return (
            lake.read(table)
            .groupBy(*table.columns)
            .count()
            .agg(
                lit(table.name).alias("table_name"),
                row_count.alias("row_count"),
                (row_count - count("*")).alias("repeated_rows"),
            )
        )

    return union_all(map(count_duplicates, tables))


def assert_checks_passed(report: DataFrame, max_reported: int = 100) -> None:
    """Raise `QualityError` if any check in a report failed, listing up to `max_reported` failures.

    Rows with stage 'source' are ignored: they describe the input, which may have duplicate keys.
    """
    if "stage" in report.columns:
        report = report.filter(col("stage") != "source")
    failures = report.filter(~col("passed")).drop("passed").take(max_reported)
    if failures:
        raise QualityError(
            "failed checks:\n" + "\n".join(str(row.asDict()) for row in failures)
        )


def check_duplicate_keys(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Report duplicate keys in the nine stored dimensions and in the three large ones' sources."""
    star, lake = _prepare_check_inputs(spark, source_root, lake_root)
    return duplicate_key_report(lake).unionByName(source_duplicate_report(star))


def check_row_counts(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Check that each stored dimension has the row count expected from its source."""
    star, lake = _prepare_check_inputs(spark, source_root, lake_root)
    return row_count_report(lake, star)


def check_not_empty(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Check that each stored dimension is non-empty and has no null keys."""
    _, lake = _prepare_check_inputs(spark, source_root, lake_root)
    return not_empty_report(lake)


def _prepare_check_inputs(
    spark: SparkSession, source_root: str, lake_root: str | None
) -> tuple[RawStar, Lake]:
    """Return the `RawStar` and the lake to check, building a temporary lake if none is given."""
    star = RawStar.at(spark, source_root)
    if lake_root is not None:
        return star, find_lake(spark, lake_root) or Lake(spark, lake_root)
    lake = Lake(spark)
    store_dimensions(star, lake)
    return star, lake


def _aggregate_table(
    lake: Lake, table: Table, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a one-row aggregate of a stored table, or a row of nulls if the table is missing."""
    if lake.has(table):
        return agg_fn(lake.read(table))
    schema = dict(agg_fn(create_empty_df(lake.spark, table.columns)).dtypes)
    return create_literal_df(lake.spark, [[None] * len(schema)], schema)


def _duplicate_report_row(
    profile: DataFrame, expectation: Expectation, stage: str
) -> DataFrame:
    return profile.select(
        lit(expectation.table.name).alias("table_name"),
        lit(stage).alias("stage"),
        col("repeated_keys").alias("observed"),
        lit(expectation.repeated_keys).cast("bigint").alias("expected"),
    ).withColumn("passed", _matches_expected())


def _matches_expected() -> Column:
    return col("observed").eqNullSafe(col("expected"))
