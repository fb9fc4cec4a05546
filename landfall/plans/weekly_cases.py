"""Weekly case counts for states and origins, from reports with duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit

from landfall.model.tables import FACT_LAYER
from landfall.operators.dedupe import first_per_key
from landfall.operators.frames import union_all
from landfall.sources.deliveries import Deliveries
from landfall.storage.lake import Lake
from landfall.storage.table import Table

WEEKLY_CASES = Table(
    FACT_LAYER,
    "weekly_cases",
    {
        "area_kind": "string",
        "area_code": "string",
        "week_start": "date",
        "new_cases": "bigint",
        "population": "bigint",
    },
    key=["area_kind", "area_code", "week_start"],
)


def weekly_cases(state_reports: DataFrame, origin_reports: DataFrame) -> DataFrame:
    """Return the latest valid report per area and week. Reports are totals and are not summed."""
    reports = union_all(
        df.withColumn("area_kind", lit(kind)).withColumn(
            "area_code", col(f"{kind}_code").cast("string")
        )
        for kind, df in (("state", state_reports), ("origin", origin_reports))
    )
    valid_df = reports.filter(isnotnull("area_code") & (col("new_cases") >= 0))
    latest_df = first_per_key(
        valid_df, WEEKLY_CASES.key, [desc("received_at"), desc("report_id")]
    )
    return latest_df.select(*WEEKLY_CASES.columns)


def open_weekly_cases(spark: SparkSession, root: str) -> DataFrame:
    """Read the weekly counts stored at `root`, or compute them from any raw reports there."""
    lake = Lake(spark, root)
    deliveries = Deliveries(spark, root)
    if lake.has(WEEKLY_CASES):
        return lake.read(WEEKLY_CASES)
    return weekly_cases(
        *map(deliveries.table_or_empty, ("state_cases", "origin_cases"))
    )


def fact_weekly_cases(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Write the weekly case counts for every state and origin, and return the stored table."""
    lake = Lake(spark, lake_root)
    deliveries = Deliveries(spark, source_root)
    reports = map(deliveries.table, ("state_cases", "origin_cases"))
    lake.replace(WEEKLY_CASES, weekly_cases(*reports))
    return lake.read(WEEKLY_CASES)
