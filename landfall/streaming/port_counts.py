"""Count travellers per port and day, with a fixed allowed lateness for each day.

Lateness is determined from each record's own timestamps. Processed arrivals are staged in a
date-partitioned table instead of streaming state, so a micro-batch reads only the affected
partitions and on-time records are counted even when they arrive far out of order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import trunc_to_month
from landfall.model.tables import ARRIVAL_ID
from landfall.model.versions import CURRENT_ARRIVALS, get_arrival_versions
from landfall.operators.frames import union_all
from landfall.storage.lake import Lake
from landfall.storage.scratch import Scratch
from landfall.storage.table import Table
from landfall.storage.upserts import append_new, build_partition_filter, upsert
from landfall.streaming.feeds import replay_sources
from landfall.streaming.lateness import is_late
from landfall.streaming.sinks import StreamSink

PORT_COUNTS = Table(
    "serving",
    "port_daily_counts",
    {
        "imm_arrival_date": "date",
        "imm_port": "string",
        "travellers": "bigint",
        "last_received_at": "timestamp_ntz",
        "arrival_month": "date",
    },
    key=["imm_arrival_date", "imm_port"],
    partition_by=["arrival_month"],
)
STAGED_PORT_ARRIVALS = Table(
    "staging",
    "port_sightings",
    {ARRIVAL_ID: "bigint", "imm_arrival_date": "date", "imm_port": "string"},
    key=[ARRIVAL_ID, *PORT_COUNTS.key],
    partition_by=["imm_arrival_date"],
)
LATE_ARRIVALS = Table("quarantine", "late_arrivals", CURRENT_ARRIVALS.columns)


def count_batch(timely: DataFrame, lake: Lake) -> None:
    """Stage a micro-batch's arrivals and recompute counts for the affected dates. Idempotent."""
    max_received_at = F.max("last_received_at").alias("last_received_at")
    arrivals = timely.withColumnRenamed("received_at", "last_received_at")
    with Scratch(lake.spark) as scratch:
        deduped = scratch.keep(
            arrivals.groupBy(*STAGED_PORT_ARRIVALS.key).agg(max_received_at)
        )
        append_new(lake, STAGED_PORT_ARRIVALS, deduped)
        date_filter = build_partition_filter(deduped, STAGED_PORT_ARRIVALS)
        stored = [
            lake.stored_rows(t).filter(date_filter)
            for t in (STAGED_PORT_ARRIVALS, PORT_COUNTS)
        ]
        counts = (
            union_all([*stored, deduped.drop(ARRIVAL_ID)])
            .groupBy(*PORT_COUNTS.key)
            .agg(count(ARRIVAL_ID).alias("travellers"), max_received_at)
        )
        upsert(
            lake,
            PORT_COUNTS,
            counts.withColumn("arrival_month", trunc_to_month("imm_arrival_date")),
        )


def start_port_counts(arrivals: DataFrame, sink: StreamSink) -> list[StreamingQuery]:
    """Start queries that count on-time records and quarantine late records."""
    versions = get_arrival_versions(arrivals)
    late = is_late("imm_arrival_date")
    return [
        sink.each_batch(
            versions.filter(~late), PORT_COUNTS, partial(count_batch, lake=sink.lake)
        ),
        sink.append(versions.filter(late), LATE_ARRIVALS),
    ]


def stream_port_daily_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Replay the raw arrivals as a stream, and return daily port counts, excluding late records."""
    lake = Lake(spark)
    start = partial(start_port_counts, sink=StreamSink(lake))
    replay_sources(spark, source_root, ["arrivals"], start)
    return lake.read(PORT_COUNTS).drop("arrival_month")
