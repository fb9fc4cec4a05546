"""Merge weekly population and median age revisions into the stored city dimension."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from landfall.functions.numbers import parse_float, parse_int
from landfall.model.star import RawStar
from landfall.model.tables import DEMOGRAPHICS
from landfall.plans.dimensions import store_dimensions
from landfall.sources.deliveries import read_source
from landfall.sources.tables import SOURCE_COLUMNS
from landfall.storage.lake import Lake, Rewrite
from landfall.storage.scratch import materialize
from landfall.storage.table import Table

UNMATCHED_REVISIONS = Table(
    "reports",
    "unmatched_revisions",
    SOURCE_COLUMNS["demographic_revisions"],
    key=["revision_id"],
)
APPLIED_REVISIONS = replace(UNMATCHED_REVISIONS, layer="staging", name="city_revisions")
_CITY = {"city": "cidemo_city", "state_code": "cidemo_state_code"}


def apply_revisions(cities: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the city rows with their latest values and a `revised` flag. Keys never change.

    Age and population are resolved independently, each taking the parseable value with the latest
    effective date, then the highest revision ID. Revisions can arrive out of order, so pass the
    full history rather than only the current week's.
    """

    def latest_non_null(value: Column) -> Column:
        return max_by(
            value, when(value.isNotNull(), struct("effective_on", "revision_id"))
        )

    latest_values = (
        revisions.withColumnsRenamed(_CITY)
        .groupBy(*_CITY.values())
        .agg(
            latest_non_null(parse_float("median_age")).alias("new_age"),
            latest_non_null(parse_int("total_population")).alias("new_population"),
        )
    )
    age = coalesce("new_age", "cidemo_median_age")
    population = coalesce("new_population", "cidemo_total_population")
    same_age = age.eqNullSafe(col("cidemo_median_age"))
    same_population = population.eqNullSafe(col("cidemo_total_population"))
    return (
        cities.join(latest_values, list(_CITY.values()), "left")
        .withColumn("revised", ~(same_age & same_population))
        .withColumns({"cidemo_median_age": age, "cidemo_total_population": population})
        .select(*DEMOGRAPHICS.columns, "revised")
    )


def merge_revisions(revisions: DataFrame, lake: Lake) -> DataFrame:
    """Update the stored dimension, report unmatched revisions, and return the merged rows.

    Revision history is stored in the lake, so a late revision cannot overwrite a newer value.
    """
    lake.finish_update(DEMOGRAPHICS)
    cities = lake.read(DEMOGRAPHICS)
    prior_revisions = lake.stored_rows(APPLIED_REVISIONS).join(
        revisions, "revision_id", "left_anti"
    )
    revisions = revisions.unionByName(prior_revisions)
    merged = materialize(apply_revisions(cities, revisions))
    city_keys = cities.select(
        [col(dim_col).alias(raw_col) for raw_col, dim_col in _CITY.items()]
    )
    unmatched = revisions.join(city_keys, list(_CITY), "left_anti")
    lake.update(
        Rewrite(DEMOGRAPHICS, merged),
        Rewrite(APPLIED_REVISIONS, revisions),
        Rewrite(UNMATCHED_REVISIONS, unmatched),
    )
    return merged


def demographics_weekly_merge(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Merge all revisions into the city dimension, building it first if it does not exist."""
    lake = Lake(spark, lake_root)
    if not lake.has(DEMOGRAPHICS):
        store_dimensions(RawStar.at(spark, source_root), lake, [DEMOGRAPHICS])
    return merge_revisions(
        read_source(spark, source_root, "demographic_revisions"), lake
    )
