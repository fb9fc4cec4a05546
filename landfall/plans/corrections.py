"""Merge deliveries of new and corrected arrivals into the stored arrival dimension."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from landfall.functions.dates import timestamp_literal
from landfall.model.tables import ARRIVAL_ID, ARRIVALS
from landfall.model.versions import CURRENT_ARRIVALS, get_arrival_versions
from landfall.operators.frames import union_all
from landfall.operators.joins import broadcast_if_small
from landfall.sources.deliveries import read_source
from landfall.storage.lake import Lake
from landfall.storage.scratch import Scratch, materialize
from landfall.storage.table import VERSION_COLUMN
from landfall.storage.upserts import (
    compact,
    find_newer_versions,
    commit_newer_versions,
    upsert_newest,
)


def merge_delivery(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert raw records into the dimension; the latest version of each ID replaces the whole row.

    Returns the ID and `merge_action` of the records that were inserted or whose values changed.
    """
    lake.start_if_new(CURRENT_ARRIVALS)
    existing = lake.read(CURRENT_ARRIVALS)
    previous = col("previous")
    has_changed = struct(*ARRIVALS.columns) != previous.dropFields(VERSION_COLUMN)
    action = when(previous.isNull(), "inserted").when(has_changed, "updated")
    with Scratch(lake.spark) as scratch:
        versions = get_arrival_versions(raw_df)
        upserts = scratch.keep(
            find_newer_versions(existing, versions, CURRENT_ARRIVALS, scratch)
        )
        commit_newer_versions(lake, CURRENT_ARRIVALS, upserts)
        compact(lake, CURRENT_ARRIVALS)
        return materialize(
            upserts.select(ARRIVAL_ID, action.alias("merge_action")).dropna()
        )


def arrival_corrections_merge(
    spark: SparkSession,
    source_root: str,
    lake_root: str | None = None,
    delivery_from: datetime = datetime(2016, 10, 1),
) -> DataFrame:
    """Load records received before `delivery_from`, then merge the rest as a delivery.

    Returns the merged dimension with each row's `merge_action`.
    """
    raw_df = read_source(spark, source_root, "arrivals")
    lake = Lake(spark, lake_root)
    is_delivery = col(VERSION_COLUMN) >= timestamp_literal(delivery_from)
    upsert_newest(
        lake, CURRENT_ARRIVALS, get_arrival_versions(raw_df.filter(~is_delivery))
    )
    actions = merge_delivery(raw_df.filter(is_delivery), lake)
    # Only versions from this delivery can have a merge action, so other rows skip the join.
    merged = lake.read(CURRENT_ARRIVALS)
    was_delivered = is_delivery.eqNullSafe(True)
    delivered = merged.filter(was_delivered).join(
        broadcast_if_small(actions), ARRIVAL_ID, "left"
    )
    return union_all([delivered, merged.filter(~was_delivered)]).fillna(
        "unchanged", "merge_action"
    )
