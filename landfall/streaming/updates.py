"""Upsert streaming records and corrections into the arrival and article dimensions.

Corrections can arrive arbitrarily late, so the dimension table is the only state. Each micro-batch
is visible to readers as soon as it is written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from landfall.analytics.news import LABEL_COL
from landfall.model.attributes import training_label
from landfall.model.versions import (
    CURRENT_ARRIVALS,
    CURRENT_NEWS,
    get_arrival_versions,
    get_news_versions,
)
from landfall.storage.lake import Lake
from landfall.storage.table import Table
from landfall.storage.upserts import compact, upsert_newest
from landfall.streaming.feeds import replay_sources
from landfall.streaming.sinks import StreamSink


def start_arrival_updates(
    arrivals: DataFrame, sink: StreamSink
) -> list[StreamingQuery]:
    """Upsert a stream of raw arrivals into the arrival dimension."""
    return [
        _start_upsert_stream(get_arrival_versions(arrivals), CURRENT_ARRIVALS, sink)
    ]


def start_news_updates(articles: DataFrame, sink: StreamSink) -> list[StreamingQuery]:
    """Upsert a stream of raw articles into the article dimension."""
    return [_start_upsert_stream(get_news_versions(articles), CURRENT_NEWS, sink)]


def stream_arrival_updates(spark: SparkSession, source_root: str) -> DataFrame:
    """Replay the raw arrivals as a stream, and return the latest version of each."""
    lake = Lake(spark)
    start = partial(start_arrival_updates, sink=StreamSink(lake))
    replay_sources(spark, source_root, ["arrivals"], start)
    compact(lake, CURRENT_ARRIVALS)
    return lake.read(CURRENT_ARRIVALS)


def stream_news_updates(spark: SparkSession, source_root: str) -> DataFrame:
    """Replay the raw articles as a stream, and return the latest versions with training labels."""
    lake = Lake(spark)
    start = partial(start_news_updates, sink=StreamSink(lake))
    replay_sources(spark, source_root, ["articles"], start)
    compact(lake, CURRENT_NEWS)
    label = when(isnotnull("news_publish_time"), training_label())
    return lake.read(CURRENT_NEWS).withColumn(LABEL_COL, label)


def _start_upsert_stream(
    versions: DataFrame, table: Table, sink: StreamSink
) -> StreamingQuery:
    return sink.each_batch(versions, table, partial(upsert_newest, sink.lake, table))
