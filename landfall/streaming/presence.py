"""Maintain daily visitor counts per state, retracting records superseded by corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from landfall.analytics.visitors import (
    count_daily_movements,
    compute_daily_presence,
    sum_movements,
)
from landfall.model.labels import Labels
from landfall.model.star import RawStar
from landfall.model.versions import CURRENT_ARRIVALS, get_arrival_versions
from landfall.storage.lake import Lake, Rewrite
from landfall.storage.scratch import Scratch
from landfall.storage.table import Table
from landfall.storage.upserts import (
    BATCHES_PER_COMPACTION,
    compact,
    find_newer_versions,
    plan_pending_batch,
)
from landfall.streaming.feeds import replay_sources
from landfall.streaming.sinks import StreamSink

_STATE_DAY_COLUMNS = {"state_code": "string", "calendar_day": "date"}
COUNTED_VERSIONS = Table(
    "staging",
    "counted_arrivals",
    CURRENT_ARRIVALS.columns,
    CURRENT_ARRIVALS.key,
    CURRENT_ARRIVALS.partition_by,
)
MOVEMENTS = Table(
    "staging",
    "visitor_movements",
    _STATE_DAY_COLUMNS | {"arrived": "bigint", "departed": "bigint"},
)
VISITORS_PRESENT = Table(
    "serving", "visitors_present", _STATE_DAY_COLUMNS | {"present": "bigint"}
)


def update_presence(versions: DataFrame, labels: Labels, lake: Lake, year: int) -> None:
    """Add a micro-batch's newer versions to the counts, and subtract the versions they supersede.

    The counted versions and the counts are committed in one update. A replayed batch has no
    versions newer than those stored, so retries are idempotent.
    """
    lake.start_if_new(COUNTED_VERSIONS)
    lake.finish_update(MOVEMENTS)
    compact(lake, COUNTED_VERSIONS, BATCHES_PER_COMPACTION)
    stored = lake.stored_rows(COUNTED_VERSIONS)
    with Scratch(lake.spark) as scratch:
        updates = scratch.keep(
            find_newer_versions(stored, versions, COUNTED_VERSIONS, scratch)
        )
        movements = scratch.keep(
            sum_movements(
                lake.stored_rows(MOVEMENTS),
                count_daily_movements(updates, labels),
                count_daily_movements(updates.select("previous.*"), labels, weight=-1),
            )
        )
        presence = compute_daily_presence(movements, labels, year).filter(
            col("present") > 0
        )
        lake.update(
            Rewrite(MOVEMENTS, movements),
            Rewrite(VISITORS_PRESENT, presence),
            plan_pending_batch(lake, COUNTED_VERSIONS, updates),
        )


def start_visitors_present(
    arrivals: DataFrame, labels: Labels, sink: StreamSink, year: int = 2016
) -> list[StreamingQuery]:
    """Update the stored visitor counts for `year` after each micro-batch of raw arrivals."""
    write_batch = partial(update_presence, labels=labels, lake=sink.lake, year=year)
    return [
        sink.each_batch(get_arrival_versions(arrivals), VISITORS_PRESENT, write_batch)
    ]


def stream_visitors_present(spark: SparkSession, source_root: str) -> DataFrame:
    """Replay the raw arrivals as a stream, and return visitor counts by state and day."""
    labels = RawStar.at(spark, source_root).labels
    lake = Lake(spark)
    start = partial(start_visitors_present, labels=labels, sink=StreamSink(lake))
    replay_sources(spark, source_root, ["arrivals"], start)
    return lake.read(VISITORS_PRESENT)
