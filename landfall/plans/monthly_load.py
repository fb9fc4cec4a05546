"""Monthly load of arrivals, for feeds whose record ids reset every month."""

import operator
from collections.abc import Collection
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.functions.numbers import truncates_to
from landfall.model.dimensions import cast_arrivals
from landfall.model.tables import ARRIVAL_ID, ARRIVALS
from landfall.operators.dedupe import min_row_per_key
from landfall.sources.deliveries import read_source
from landfall.storage.lake import Lake

Month = tuple[int | None, int | None]

MONTHLY_ARRIVALS = replace(
    ARRIVALS, name="arrivals_by_month", key=["imm_year", "imm_month", ARRIVAL_ID]
)


def load_months(
    raw_df: DataFrame, lake: Lake, months: Collection[Month] | None = None
) -> None:
    """Overwrite the given (year, month) partitions, or by default all those present in `raw_df`.

    Record ids are unique only within a reporting period. Other partitions are untouched, so loads
    are idempotent and can run in any order. A year or month of None matches a missing value.
    """
    if months is not None:
        month_filters = [
            truncates_to("i94yr", year) & truncates_to("i94mon", month)
            for year, month in months
        ]
        raw_df = raw_df.filter(reduce(operator.or_, month_filters, lit(False)))
    deduped_df = min_row_per_key(cast_arrivals(raw_df), MONTHLY_ARRIVALS.key)
    partitions = [MONTHLY_ARRIVALS.partition(*month) for month in months or ()]
    lake.replace_partitions(MONTHLY_ARRIVALS, deduped_df, partitions)


def arrivals_monthly_load(
    spark: SparkSession,
    source_root: str,
    lake_root: str | None = None,
    months_to_reload: Collection[Month] = ((2016, 4),),
) -> DataFrame:
    """Load all months, reload `months_to_reload`, and return the stored table."""
    raw_df = read_source(spark, source_root, "arrivals")
    lake = Lake(spark, lake_root)
    load_months(raw_df, lake)
    load_months(raw_df, lake, months_to_reload)
    return lake.read(MONTHLY_ARRIVALS)
