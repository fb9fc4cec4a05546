"""Validate raw arrival records and quarantine invalid ones with all their failure reasons."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, month, when, year

from landfall.functions.numbers import to_int
from landfall.model.attributes import MAX_AGE, age_on_arrival, stay_days
from landfall.model.dimensions import cast_arrivals
from landfall.model.labels import Labels
from landfall.model.star import RawStar
from landfall.model.tables import ARRIVAL_ID
from landfall.session import run_concurrently
from landfall.sources.tables import SOURCE_COLUMNS
from landfall.storage.lake import Lake
from landfall.storage.table import Table

VALID_ARRIVALS = Table("staging", "valid_arrivals", SOURCE_COLUMNS["arrivals"])
QUARANTINED_ARRIVALS = Table(
    "quarantine", "arrivals", SOURCE_COLUMNS["arrivals"] | {"reasons": "string"}
)


def arrival_rules() -> dict[str, Column]:
    """Map each validation rule's name to its failure condition, in reporting order."""
    arrival_date = col("imm_arrival_date")
    same_year = year(arrival_date).eqNullSafe(col("imm_year"))
    same_month = month(arrival_date).eqNullSafe(col("imm_month"))
    return {
        "no_id": isnull(ARRIVAL_ID),
        "no_arrival_date": arrival_date.isNull(),
        "wrong_period": arrival_date.isNotNull() & ~(same_year & same_month),
        "early_departure": stay_days() < 0,
        "bad_birth_year": ~age_on_arrival().between(0, MAX_AGE),
        "unknown_port": isnull("port_city"),
    }


def with_failure_reasons(raw_df: DataFrame, labels: Labels) -> DataFrame:
    """Add `reasons` to the raw records: a comma-separated list of failed rules, empty if none."""
    birth_year = to_int("biryear").alias("imm_person_birth_year")
    typed_df = labels.with_port(cast_arrivals(raw_df, birth_year, *raw_df.columns))
    failed_rules = [
        when(condition, name) for name, condition in arrival_rules().items()
    ]
    return typed_df.select(
        *raw_df.columns, concat_ws(",", *failed_rules).alias("reasons")
    )


def validate_and_write(raw_df: DataFrame, labels: Labels, lake: Lake) -> None:
    """Overwrite the valid and quarantined arrival tables. Valid records are not shuffled."""
    validated_df = with_failure_reasons(raw_df, labels)
    is_valid = col("reasons") == ""
    run_concurrently(
        lake.spark,
        [
            partial(
                lake.replace,
                VALID_ARRIVALS,
                validated_df.filter(is_valid),
                rebalance=False,
            ),
            partial(lake.replace, QUARANTINED_ARRIVALS, validated_df.filter(~is_valid)),
        ],
    )


def validate_arrivals(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Validate all raw arrivals and return the quarantined records with their failure reasons."""
    star = RawStar.at(spark, source_root)
    lake = Lake(spark, lake_root)
    validate_and_write(star.source("arrivals"), star.labels, lake)
    quarantined_df = cast_arrivals(
        lake.read(QUARANTINED_ARRIVALS), "received_at", "reasons"
    )
    return quarantined_df.select(
        ARRIVAL_ID, "imm_port", "imm_arrival_date", "received_at", "reasons"
    )
