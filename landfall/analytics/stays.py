"""Length-of-stay reports. Stays are whole days, so a histogram gives exact quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from landfall.model.attributes import stay_days
from landfall.model.star import open_star
from landfall.operators.histograms import median, quantile, build_cumulative_histogram


def summarize_stays_by_visa_and_mode(travellers: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum stay by visa class and travel mode.

    Null and negative stays are counted separately and excluded from these statistics.
    """
    group_cols = ["imm_visatype", "imm_model"]
    stay_length = col("stay")
    traveller_count = col("count")
    stay_counts = travellers.groupBy(*group_cols, stay_days().alias("stay")).count()
    stay_counts = stay_counts.withColumn("days", when(stay_length >= 0, stay_length))
    return (
        build_cumulative_histogram(stay_counts, group_cols, "days", "count")
        .groupBy(group_cols)
        .agg(
            F.sum(traveller_count).alias("travellers"),
            F.sum(when(stay_length.isNull(), traveller_count).otherwise(0)).alias(
                "unknown_stays"
            ),
            F.sum(when(stay_length < 0, traveller_count).otherwise(0)).alias(
                "negative_stays"
            ),
            (F.sum(col("days") * traveller_count) / F.max("total_count")).alias(
                "mean_days"
            ),
            median("days").alias("median_days"),
            F.max("days").alias("longest_days"),
        )
    )


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Report length of stay by visa class and travel mode."""
    star = open_star(spark, root)
    travellers = star.travellers("imm_arrival_date", "imm_departure_date", "imm_model")
    return summarize_stays_by_visa_and_mode(travellers)


def compute_stay_quantiles_by_port(arrivals: DataFrame) -> DataFrame:
    """Compute the number of valid stays and the p50, p90 and p99 stay length for each port."""
    stay_counts = (
        arrivals.filter(stay_days() >= 0)
        .groupBy("imm_port", stay_days().alias("days"))
        .count()
    )
    percentiles = [quantile("days", p / 100).alias(f"p{p}_days") for p in (50, 90, 99)]
    return (
        build_cumulative_histogram(stay_counts, ["imm_port"], "days", "count")
        .groupBy("imm_port")
        .agg(F.sum("count").alias("stay_count"), *percentiles)
    )


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Report length-of-stay percentiles by port of entry."""
    arrivals = open_star(spark, root).arrivals(
        "imm_port", "imm_arrival_date", "imm_departure_date"
    )
    return compute_stay_quantiles_by_port(arrivals)
