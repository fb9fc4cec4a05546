"""Profiling of the arrival feed: ingestion delays, corrections and unnormalized codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    upper,
)

from landfall.functions.dates import trunc_to_month
from landfall.model.dimensions import build_arrival_dimension, cast_arrivals
from landfall.model.labels import Labels
from landfall.model.star import open_star
from landfall.model.tables import ARRIVAL_ID, ARRIVALS
from landfall.operators.dedupe import latest_per_key
from landfall.operators.frames import union_all, value_counts
from landfall.operators.histograms import quantile, build_cumulative_histogram
from landfall.sources.deliveries import read_source


def summarize_ingestion_delays(raw_df: DataFrame) -> DataFrame:
    """Summarize ingestion delay in calendar days by arrival month, including duplicate records."""
    delay = datediff(col("received_at").cast("date"), "imm_arrival_date").alias("days")
    counts = (
        cast_arrivals(raw_df, "received_at")
        .filter(isnotnull("imm_arrival_date"))
        .groupBy(trunc_to_month("imm_arrival_date").alias("arrival_month"), delay)
        .count()
    )
    percentiles = [quantile("days", p / 100).alias(f"p{p}_days") for p in (50, 95, 99)]
    return (
        build_cumulative_histogram(counts, ["arrival_month"], "days", "count")
        .groupBy("arrival_month")
        .agg(
            F.sum("count").alias("row_count"),
            *percentiles,
            F.max("days").alias("longest_days"),
        )
    )


def arrival_receipt_delays(spark: SparkSession, source_root: str) -> DataFrame:
    """Report ingestion delays, to help choose the wait for late data and the backfill window."""
    return summarize_ingestion_delays(read_source(spark, source_root, "arrivals"))


def count_version_conflicts(raw_df: DataFrame) -> DataFrame:
    """Count, per arrival column, the ids whose latest version fills, clears or changes the value.

    The full build keeps the minimum row per id, while upserts and streaming jobs keep the latest.
    """
    value_cols = [name for name in ARRIVALS.columns if name != ARRIVAL_ID]
    latest_df = latest_per_key(
        cast_arrivals(raw_df, "received_at"), [ARRIVAL_ID], "received_at"
    )
    joined_df = build_arrival_dimension(raw_df).join(
        latest_df.select(ARRIVAL_ID, struct(value_cols).alias("newest")).hint("merge"),
        ARRIVAL_ID,
    )

    def count_changes(name: str) -> Column:
        dim_value = col(name)
        latest_value = col("newest")[name]
        return struct(
            lit(name).alias("column_name"),
            count_if(dim_value.isNull() & latest_value.isNotNull()).alias("filled"),
            count_if(dim_value.isNotNull() & latest_value.isNull()).alias("cleared"),
            count_if(dim_value != latest_value).alias("changed"),
        )

    counts = joined_df.agg(
        array([count_changes(name) for name in value_cols]).alias("tallies")
    )
    return counts.select(inline("tallies"))


def arrival_version_disagreements(spark: SparkSession, source_root: str) -> DataFrame:
    """Compare the full-build arrival dimension with the latest corrections, column by column."""
    return count_version_conflicts(read_source(spark, source_root, "arrivals"))


def find_unnormalized_codes(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Find port and address codes that match a lookup only after trimming and uppercasing."""
    lookups = {
        "imm_port": labels.ports().select("imm_port"),
        "imm_address": labels.state_codes(),
    }
    valid_codes = union_all(
        df.toDF("code_value").withColumn("column_name", lit(name))
        for name, df in lookups.items()
    )
    code_counts = value_counts(arrivals.select(*lookups))
    unmatched_df = labels.join(
        code_counts, valid_codes, ["column_name", "code_value"], "left_anti"
    )
    normalized_df = labels.join(
        unmatched_df.withColumn("repaired_code", upper(trim("code_value"))),
        valid_codes.withColumnRenamed("code_value", "repaired_code"),
        ["column_name", "repaired_code"],
        "left_semi",
    )
    return normalized_df.select(
        "column_name", "code_value", "repaired_code", "row_count"
    )


def repairable_codes(spark: SparkSession, root: str) -> DataFrame:
    """Count travellers missed by notifications and state reports only due to unnormalized codes."""
    star = open_star(spark, root)
    return find_unnormalized_codes(
        star.arrivals("imm_port", "imm_address"), star.labels
    )
