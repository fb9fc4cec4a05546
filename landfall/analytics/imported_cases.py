"""Estimate imported cases from the incidence rate at each traveller's origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when, zeroifnull

from landfall.functions.dates import trunc_to_week
from landfall.model.labels import Labels
from landfall.model.star import open_star
from landfall.plans.weekly_cases import open_weekly_cases


def imported_cases(
    arrivals: DataFrame, weekly_cases: DataFrame, labels: Labels
) -> DataFrame:
    """Aggregate travellers and expected cases by week, destination state and travel mode.

    Each traveller contributes their origin's new cases per capita in the week of arrival.
    Those with no rate for that week count towards `travellers` but not `rated_travellers`.
    Arrivals are pre-aggregated by origin before being joined to the rates.
    """
    incidence_rates = weekly_cases.filter(
        (col("area_kind") == "origin") & (col("population") > 0)
    ).select(
        "week_start", "area_code", (col("new_cases") / col("population")).alias("rate")
    )
    dated_arrivals = arrivals.filter(isnotnull("imm_arrival_date"))
    valid_arrivals = labels.in_listed_state(dated_arrivals, "imm_address")
    arrival_counts = valid_arrivals.groupBy(
        trunc_to_week("imm_arrival_date").alias("week_start"),
        col("imm_address").alias("state_code"),
        col("imm_cntyl").cast("string").alias("area_code"),
        "imm_model",
    ).count()
    traveller_count = col("count")
    rate = col("rate")
    return (
        labels.with_travel_mode(
            arrival_counts.join(incidence_rates, ["week_start", "area_code"], "left")
        )
        .groupBy("week_start", "state_code", "travel_mode")
        .agg(
            F.sum(traveller_count).alias("travellers"),
            F.sum(when(rate.isNull(), 0).otherwise(traveller_count)).alias(
                "rated_travellers"
            ),
            F.sum(traveller_count * zeroifnull(rate)).alias("expected_cases"),
        )
    )


def imported_cases_by_travel_mode(spark: SparkSession, root: str) -> DataFrame:
    """Report expected imported cases by week, state and travel mode."""
    star = open_star(spark, root)
    arrivals = star.arrivals(
        "imm_cntyl", "imm_arrival_date", "imm_model", "imm_address"
    )
    return imported_cases(arrivals, open_weekly_cases(spark, root), star.labels)
