"""A small pre-aggregated serving table that lets readers avoid scanning the arrivals table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from landfall.functions.dates import trunc_to_month
from landfall.model.labels import Labels
from landfall.model.star import open_star
from landfall.operators.frames import cube_with_total
from landfall.storage.lake import Lake, Rewrite
from landfall.storage.table import Table

_ATTRIBUTES = ["arrival_month", "port_state", "travel_mode", "visa_category"]
ARRIVAL_SUMMARY = Table(
    "serving",
    "arrival_summary",
    dict.fromkeys(_ATTRIBUTES, "string") | {"travellers": "bigint", "ports": "bigint"},
    key=_ATTRIBUTES,
)


def summarize_arrivals(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Count travellers and distinct ports over a cube of month, port state, travel mode and visa.

    Null marks a total across all values; 'unknown' marks a value that is missing or not in the
    code book. Arrivals are pre-aggregated by code, so the cube expands those counts rather than
    individual records.
    """
    month = trunc_to_month("imm_arrival_date").alias("month")
    counts = arrivals.groupBy(month, "imm_port", "imm_model", "imm_visa").count()
    labelled_df = labels.with_state_name(
        labels.with_port(counts), "port_state_code", "port_state"
    )
    labelled_df = (
        labels.with_visa_category(labels.with_travel_mode(labelled_df))
        .withColumn("arrival_month", col("month").cast("string").substr(1, 7))
        .fillna("unknown", _ATTRIBUTES)
    )
    traveller_count = zeroifnull(F.sum("count")).alias("travellers")
    port_count = count_distinct("imm_port").alias("ports")
    return cube_with_total(labelled_df, _ATTRIBUTES, traveller_count, port_count)


def arrival_serving_summary(
    spark: SparkSession, root: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild and return the stored summary. The old one stays readable during the computation."""
    star = open_star(spark, root)
    lake = Lake(spark, lake_root)
    arrivals = star.arrivals("imm_visa", "imm_port", "imm_arrival_date", "imm_model")
    lake.update(Rewrite(ARRIVAL_SUMMARY, summarize_arrivals(arrivals, star.labels)))
    return lake.read(ARRIVAL_SUMMARY)
