"""Visitor metrics by state: daily presence, per-capita rates and age distribution."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from landfall.functions.dates import date_literal, explode_date_range, trunc_to_month
from landfall.model.attributes import age_band, stay_days
from landfall.model.labels import Labels
from landfall.model.star import open_star
from landfall.operators.frames import union_all


def count_daily_movements(
    arrivals: DataFrame, labels: Labels, weight: int = 1
) -> DataFrame:
    """Count the visitors who `arrived` and `departed` per state and day.

    A record counts if it has an arrival date, no earlier departure date, and an address in a listed
    state. Each stay yields at most two events, regardless of its length. Use a `weight` of -1 to
    retract previously counted records.
    """
    is_valid_stay = isnotnull("imm_arrival_date") & (zeroifnull(stay_days()) >= 0)

    def build_event(date_col: str, arrived: int = 0, departed: int = 0) -> Column:
        return struct(
            col(date_col).alias("calendar_day"),
            lit(arrived).alias("arrived"),
            lit(departed).alias("departed"),
        )

    events = array(
        build_event("imm_arrival_date", arrived=weight),
        build_event("imm_departure_date", departed=weight),
    )
    visitors = labels.in_listed_state(arrivals.filter(is_valid_stay), "imm_address")
    movements = visitors.select(col("imm_address").alias("state_code"), inline(events))
    return sum_movements(movements.filter(isnotnull("calendar_day")))


def sum_movements(*movements: DataFrame) -> DataFrame:
    """Union the inputs and sum arrivals and departures by state and day."""
    totals = [zeroifnull(F.sum(name)).alias(name) for name in ("arrived", "departed")]
    return union_all(movements).groupBy("state_code", "calendar_day").agg(*totals)


def compute_daily_presence(
    movements: DataFrame, labels: Labels, year: int
) -> DataFrame:
    """Compute arrivals, departures and visitors `present` for every state and day of a year.

    Visitors count as present on both their arrival and departure days, and indefinitely if they
    have no departure date.
    """
    first_day = date(year, 1, 1)
    last_day = date(year, 12, 31)
    day = col("calendar_day")
    date_spine = labels.state_codes().withColumn(
        "calendar_day", explode_date_range(first_day, last_day)
    )
    running_window = Window.partitionBy("state_code").orderBy(day)
    overnight_count = F.sum(col("arrived") - col("departed")).over(running_window)
    return (
        sum_movements(movements.filter(day <= date_literal(last_day)), date_spine)
        .withColumn("present", overnight_count + col("departed"))
        .filter(day >= date_literal(first_day))
    )


def visitors_present_daily(
    spark: SparkSession, root: str, year: int = 2016
) -> DataFrame:
    """Return the number of visitors present in each state on every day of a year."""
    star = open_star(spark, root)
    arrivals = star.arrivals("imm_arrival_date", "imm_departure_date", "imm_address")
    return compute_daily_presence(
        count_daily_movements(arrivals, star.labels), star.labels, year
    )


def aggregate_state_demographics(demographics: DataFrame) -> DataFrame:
    """Aggregate cities into total `residents` and population-weighted `median_age` per state.

    The input has one row per city and race group, so cities are first deduplicated, using the
    maximum reported population.
    """
    cities = (
        demographics.filter(isnotnull("cidemo_city"))
        .groupBy(col("cidemo_state_code").alias("state_code"), "cidemo_city")
        .agg(
            F.max("cidemo_total_population").alias("people"),
            avg("cidemo_median_age").alias("age"),
        )
    )
    population_with_age = F.sum(when(isnotnull("age"), col("people")))
    return cities.groupBy("state_code").agg(
        F.sum("people").alias("residents"),
        try_divide(F.sum(col("age") * col("people")), population_with_age).alias(
            "median_age"
        ),
    )


def per_100k_residents(count: Column) -> Column:
    """Convert a count to a rate per 100,000 `residents`; null unless `residents` is positive."""
    return when(col("residents") > 0, count * 100_000.0 / col("residents"))


def compute_visitors_per_resident(
    arrivals: DataFrame, demographics: DataFrame, labels: Labels
) -> DataFrame:
    """Count visitors by state and arrival month, with the rate per 100,000 city residents."""
    monthly_counts = (
        labels.in_listed_state(
            arrivals.filter(isnotnull("imm_arrival_date")), "imm_address"
        )
        .groupBy(
            col("imm_address").alias("state_code"),
            trunc_to_month("imm_arrival_date").alias("arrival_month"),
        )
        .agg(F.count("*").alias("travellers"))
    )
    residents = aggregate_state_demographics(demographics).select(
        "state_code", "residents"
    )
    return monthly_counts.join(residents, "state_code", "left").withColumn(
        "per_100k", per_100k_residents(col("travellers"))
    )


def arrivals_per_resident(spark: SparkSession, root: str) -> DataFrame:
    """Return monthly visitors per 100,000 city residents for each state."""
    star = open_star(spark, root)
    arrivals = star.arrivals("imm_arrival_date", "imm_address")
    return compute_visitors_per_resident(arrivals, star.demographics(), star.labels)


def compute_age_distribution(travellers: DataFrame, labels: Labels) -> DataFrame:
    """Count visitors by state, ten-year age band and gender, with each band's share of the state."""
    gender = col("imm_person_gender")
    band_total = col("male") + col("female") + col("other_or_unknown")
    return (
        labels.in_listed_state(travellers, "imm_address")
        .groupBy(col("imm_address").alias("state_code"), age_band().alias("age_band"))
        .agg(
            count_if(gender == "M").alias("male"),
            count_if(gender == "F").alias("female"),
            count_if(gender.isNull() | ~gender.isin("M", "F")).alias(
                "other_or_unknown"
            ),
        )
        .withColumn(
            "share",
            band_total / F.sum(band_total).over(Window.partitionBy("state_code")),
        )
    )


def traveller_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Return visitor counts by state, age band and gender, for targeting health messages."""
    star = open_star(spark, root)
    return compute_age_distribution(
        star.travellers("imm_arrival_date", "imm_address"), star.labels
    )
