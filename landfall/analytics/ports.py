"""Traffic reports for ports of entry."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    try_divide,
    unix_date,
    zeroifnull,
)

from landfall.functions.dates import trunc_to_month
from landfall.model.dimensions import cast_arrivals
from landfall.model.star import open_star
from landfall.model.tables import ARRIVAL_ID
from landfall.operators.dedupe import top_n_per_key
from landfall.operators.frames import cube_with_total
from landfall.quality.assessment import SKETCH_PRECISION
from landfall.sources.deliveries import read_source


def rank_top_origins(arrivals: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N origins by traveller count for each port and month, with their share."""
    group_cols = ["imm_port", "arrival_month"]
    month = trunc_to_month("imm_arrival_date").alias("arrival_month")
    origin_counts = (
        arrivals.select("imm_port", month, "imm_cntyl")
        .filter(
            isnotnull("imm_port") & isnotnull("arrival_month") & isnotnull("imm_cntyl")
        )
        .groupBy(*group_cols, "imm_cntyl")
        .agg(count("*").alias("travellers"))
    )
    totals = origin_counts.groupBy(group_cols).agg(F.sum("travellers").alias("total"))
    share = (col("travellers") / col("total")).alias("share")
    return (
        top_n_per_key(
            origin_counts, group_cols, [desc("travellers"), "imm_cntyl"], top_n
        )
        .join(totals, group_cols)
        .select(*group_cols, "place", "imm_cntyl", "travellers", share)
    )


def top_origins_per_port(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    """Report the top N origins for each port and month."""
    arrivals = open_star(spark, root).arrivals(
        "imm_cntyl", "imm_port", "imm_arrival_date"
    )
    return rank_top_origins(arrivals, top_n)


def detect_surge_days(
    arrivals: DataFrame,
    baseline_days: int = 28,
    surge_factor: int = 3,
    min_travellers: int = 3,
) -> DataFrame:
    """Return days when a port's arrivals are at least `surge_factor` times its trailing daily mean.

    Days without arrivals count as zero. A port needs `baseline_days` of history to be flagged.
    """
    epoch_day = unix_date("imm_arrival_date")
    port_window = Window.partitionBy("imm_port").orderBy(epoch_day)
    baseline_window = port_window.rangeBetween(-baseline_days, -1)
    traveller_count = col("travellers")
    baseline_total = col("before")
    baseline_mean = baseline_total / baseline_days
    return (
        arrivals.dropna(subset=["imm_port", "imm_arrival_date"])
        .groupBy("imm_port", "imm_arrival_date")
        .agg(count("*").alias("travellers"))
        .withColumn("before", zeroifnull(F.sum(traveller_count).over(baseline_window)))
        .withColumn("days_open", epoch_day - F.min(epoch_day).over(port_window))
        .filter(
            (col("days_open") >= baseline_days) & (traveller_count >= min_travellers)
        )
        .filter(traveller_count * baseline_days >= baseline_total * surge_factor)
        .select(
            "imm_port",
            "imm_arrival_date",
            traveller_count,
            baseline_mean.alias("baseline"),
            try_divide(traveller_count, baseline_mean).alias("surge_ratio"),
        )
    )


def port_surge_days(spark: SparkSession, root: str) -> DataFrame:
    """Report days when a port's arrivals far exceed its trailing four-week average."""
    return detect_surge_days(
        open_star(spark, root).arrivals("imm_port", "imm_arrival_date")
    )


def estimate_distinct_travellers(arrival_versions: DataFrame) -> DataFrame:
    """Estimate distinct ids by port and month, including totals marked by null grouping keys.

    HyperLogLog sketches are unaffected by duplicates, so the input needs no deduplication.
    Totals are computed by merging the sketches rather than rescanning the records.
    """
    group_cols = ["imm_port", "arrival_month"]
    month = trunc_to_month("imm_arrival_date").alias("arrival_month")
    sketches = (
        arrival_versions.select(ARRIVAL_ID, "imm_port", month)
        .dropna()
        .groupBy(group_cols)
        .agg(hll_sketch_agg(ARRIVAL_ID, SKETCH_PRECISION).alias("sketch"))
    )
    estimated_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return cube_with_total(sketches, group_cols, estimated_count.alias("travellers"))


def approx_travellers_by_port(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimate distinct travellers by port and month directly from the raw feed."""
    return estimate_distinct_travellers(
        cast_arrivals(read_source(spark, source_root, "arrivals"))
    )
