"""Monthly refresh of the traveller dimension, with a log of each month's changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    row_number,
    struct,
    when,
)

from landfall.functions.dates import date_literal, trunc_to_month
from landfall.model.tables import PERSONAL
from landfall.model.versions import CURRENT_PERSONAL, get_personal_versions
from landfall.operators.dedupe import latest_per_key
from landfall.operators.frames import to_ddl_schema, union_all
from landfall.operators.timelines import build_cumulative_timeline
from landfall.sources.deliveries import read_source
from landfall.storage.lake import Lake, Rewrite
from landfall.storage.scratch import Scratch
from landfall.storage.table import VERSION_COLUMN, Table

(_KEY,) = PERSONAL.key
_ATTRIBUTES = {name: dtype for name, dtype in PERSONAL.columns.items() if name != _KEY}

REFRESH_LOG = Table(
    "reports",
    "personal_refreshes",
    {
        "refresh_month": "date",
        "inserted": "bigint",
        "changed": "bigint",
        "unchanged": "bigint",
        "table_rows": "bigint",
    },
    key=["refresh_month"],
)
# Each traveller's latest version so far in the last logged month, with their attributes as of the
# start of that month.
OPEN_MONTH = Table(
    "staging",
    "personal_open_month",
    CURRENT_PERSONAL.columns | {"before": f"struct<{to_ddl_schema(_ATTRIBUTES)}>"},
    key=PERSONAL.key,
)


def refresh_personal(raw_df: DataFrame, lake: Lake) -> None:
    """Apply the records received in or after the last logged month, in chronological order.

    The last logged month may be incomplete, so it is reprocessed from its starting state together
    with its previously received records, and its log row is replaced. Any number of months can be
    processed in one pass. The dimension table and the log are updated together.
    """
    lake.start_if_new(CURRENT_PERSONAL)
    lake.finish_update(CURRENT_PERSONAL)
    stored_df = lake.read(CURRENT_PERSONAL)
    log_df = lake.stored_rows(REFRESH_LOG)
    versions = get_personal_versions(raw_df)
    open_month = lake.stored_rows(OPEN_MONTH)
    if last_month := log_df.agg(F.max("refresh_month")).first()[0]:
        versions = versions.filter(
            col(VERSION_COLUMN) >= date_literal(last_month).cast("timestamp_ntz")
        )
        log_df = log_df.filter(col("refresh_month") < date_literal(last_month))
        if versions.isEmpty():
            return

    with Scratch(lake.spark) as scratch:
        history = scratch.keep(_build_history(stored_df, open_month, versions))
        latest_per_month = history.filter(isnotnull("refresh_month"))
        has_changed = struct(*_ATTRIBUTES) != col("before")
        monthly_counts = scratch.keep(
            latest_per_month.groupBy("refresh_month").agg(
                count_if(isnull("before")).alias("inserted"),
                count_if(has_changed).alias("changed"),
                count_if(~has_changed).alias("unchanged"),
            )
        )
        latest_df = history.filter("is_latest")
        initial_count = latest_df.count() - (
            monthly_counts.agg(F.sum("inserted")).first()[0] or 0
        )
        cumulative_inserts = build_cumulative_timeline(
            monthly_counts.withColumnRenamed("refresh_month", "day"),
            {"inserted": F.sum},
        )
        log_entries = cumulative_inserts.as_of(
            monthly_counts,
            col("refresh_month"),
            table_rows=col("inserted") + initial_count,
        )
        is_open_month = (
            col("refresh_month") == monthly_counts.agg(F.max("refresh_month")).scalar()
        )
        lake.update(
            Rewrite(CURRENT_PERSONAL, latest_df),
            Rewrite(REFRESH_LOG, log_df.unionByName(log_entries)),
            Rewrite(OPEN_MONTH, latest_per_month.filter(is_open_month)),
        )


def personal_monthly_refresh(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the traveller dimension for each ingestion month, and return the refresh log."""
    lake = Lake(spark, lake_root)
    refresh_personal(read_source(spark, source_root, "arrivals"), lake)
    return lake.read(REFRESH_LOG)


def _build_history(
    stored_df: DataFrame, open_month: DataFrame, versions: DataFrame
) -> DataFrame:
    """Union each traveller's stored row with their latest version per month.

    Each monthly version has the traveller's previous attributes in its `before` column.
    """
    month = col("refresh_month")
    candidates = versions.unionByName(open_month.drop("before"))
    candidates = candidates.withColumn("refresh_month", _received_month())
    start_states = open_month.select(
        _KEY, _received_month().alias("refresh_month"), struct("before").alias("start")
    )
    latest_per_month = latest_per_key(
        candidates, [_KEY, "refresh_month"], VERSION_COLUMN
    )
    latest_per_month = latest_per_month.join(
        start_states.hint("merge"), [_KEY, "refresh_month"], "left"
    )
    window = Window.partitionBy(_KEY)
    previous_attrs = lag(struct(*_ATTRIBUTES)).over(
        window.orderBy(month.asc_nulls_first())
    )
    latest_first = window.orderBy(
        desc(VERSION_COLUMN), *map(asc_nulls_last, _ATTRIBUTES)
    )
    return union_all([stored_df, latest_per_month]).withColumns(
        {
            "before": when(isnull("start"), previous_attrs).otherwise(
                col("start.before")
            ),
            "is_latest": row_number().over(latest_first) == 1,
        }
    )


def _received_month() -> Column:
    return trunc_to_month(col(VERSION_COLUMN).cast("date"))
