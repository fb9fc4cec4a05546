"""Air travel reports: co-passengers and busiest flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from landfall.functions.text import without_leading_zeros
from landfall.model.attributes import AIR
from landfall.model.labels import Labels
from landfall.model.star import open_star
from landfall.model.tables import ARRIVAL_ID
from landfall.operators.frames import any_null
from landfall.operators.joins import join_salting_hot_keys


def filter_air_travellers(arrivals: DataFrame) -> DataFrame:
    """Filter to air arrivals with flight details and add `flight_no` without leading zeros."""
    has_flight_details = (col("imm_airline") != "") & (col("imm_flight_no") != "")
    return arrivals.filter((col("imm_model") == AIR) & has_flight_details).withColumn(
        "flight_no", without_leading_zeros("imm_flight_no")
    )


def summarize_co_passengers(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Count each air traveller's co-passengers and their flight's known destination states."""
    flight_keys = ["imm_airline", "flight_no", "imm_port", "imm_arrival_date"]
    passengers = filter_air_travellers(arrivals).filter(
        ~any_null([ARRIVAL_ID, *flight_keys])
    )
    known_state = when(isnotnull("state_name"), col("imm_address")).alias(
        "listed_state"
    )
    flight_stats = (
        labels.with_state_name(passengers, "imm_address", "state_name")
        .groupBy(*flight_keys, known_state)
        .count()
        .groupBy(flight_keys)
        .agg(
            F.sum("count").alias("aboard"),
            count("listed_state").alias("address_states"),
        )
    )
    passenger_flights = passengers.select(ARRIVAL_ID, *flight_keys)
    return join_salting_hot_keys(
        passenger_flights, flight_stats, flight_keys, size="aboard"
    ).select(
        ARRIVAL_ID,
        *flight_keys,
        (col("aboard") - 1).alias("companions"),
        "address_states"
    )


def flight_companions(spark: SparkSession, root: str) -> DataFrame:
    """Report the co-passenger and destination state counts for each air traveller's flight."""
    star = open_star(spark, root)
    return summarize_co_passengers(star.arrivals(), star.labels)


def find_busiest_flights(
    arrivals: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return flights with at least 1/`share_denominator` of air travellers across dates and ports.

    Flight numbers have low cardinality, so exact counts shuffle as little data as a sketch would.
    """
    flight_counts = (
        filter_air_travellers(arrivals)
        .groupBy("imm_airline", "flight_no")
        .agg(count("*").alias("travellers"))
    )
    return flight_counts.filter(
        col("travellers") * share_denominator
        >= flight_counts.agg(F.sum("travellers")).scalar()
    )


def approx_busiest_flights(spark: SparkSession, root: str) -> DataFrame:
    """Report the flights that carry at least 0.2% of all air travellers."""
    return find_busiest_flights(open_star(spark, root).arrivals())
