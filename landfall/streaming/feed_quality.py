"""Daily data quality metrics for the live arrival feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from landfall.model.dimensions import cast_arrivals
from landfall.model.labels import Labels
from landfall.model.star import RawStar
from landfall.model.tables import ARRIVAL_ID
from landfall.storage.lake import Lake, Rewrite
from landfall.storage.table import Table
from landfall.streaming.feeds import replay_sources
from landfall.streaming.lateness import is_late, received_day
from landfall.streaming.sinks import StreamSink

FEED_QUALITY = Table(
    "reports",
    "feed_quality",
    {
        "received_day": "date",
        "row_count": "bigint",
        "null_ids": "bigint",
        "undated_rows": "bigint",
        "unknown_ports": "bigint",
        "late_rows": "bigint",
    },
    key=["received_day"],
)


def compute_feed_metrics(raw_df: DataFrame, labels: Labels) -> DataFrame:
    """Count rows and quality issues per day received, including duplicates, in a stream or table."""
    return (
        labels.with_port(cast_arrivals(raw_df, "received_at"))
        .groupBy(received_day().alias("received_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(ARRIVAL_ID)).alias("null_ids"),
            count_if(isnull("imm_arrival_date")).alias("undated_rows"),
            count_if(isnull("port_city")).alias("unknown_ports"),
            count_if(is_late("imm_arrival_date")).alias("late_rows"),
        )
    )


def start_feed_quality(
    arrivals: DataFrame, labels: Labels, sink: StreamSink
) -> list[StreamingQuery]:
    """Start a streaming query that writes the metrics to `FEED_QUALITY`.

    The state is only one row per day, so no watermark is used and late rows are never dropped.
    """

    def write_metrics(metrics_df: DataFrame) -> None:
        sink.lake.update(Rewrite(FEED_QUALITY, metrics_df))

    return [
        sink.each_batch(
            compute_feed_metrics(arrivals, labels),
            FEED_QUALITY,
            write_metrics,
            "complete",
        )
    ]


def stream_feed_quality(spark: SparkSession, source_root: str) -> DataFrame:
    """Replay the raw arrivals as a stream and return the daily data quality metrics."""
    labels = RawStar.at(spark, source_root).labels
    lake = Lake(spark)
    start_queries = partial(start_feed_quality, labels=labels, sink=StreamSink(lake))
    replay_sources(spark, source_root, ["arrivals"], start_queries)
    return lake.read(FEED_QUALITY)
