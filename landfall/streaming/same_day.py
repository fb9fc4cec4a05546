"""Join streaming arrivals to streaming outbreak articles by date, regardless of ingestion order.

Both sides are staged in a date-partitioned table instead of streaming state. A micro-batch reads
only the affected partitions, neither stream blocks the other, and on-time rows are never dropped
for arriving out of order.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from landfall.model.attributes import is_outbreak_news
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID
from landfall.model.versions import get_arrival_versions, get_news_versions
from landfall.operators.frames import union_all
from landfall.operators.joins import (
    tiled_join_on_date,
    narrow_to_keys,
    null_safe_anti_join,
)
from landfall.storage.lake import Lake
from landfall.storage.scratch import Scratch
from landfall.storage.table import Table
from landfall.storage.upserts import append_new, build_partition_filter
from landfall.streaming.feeds import replay_sources
from landfall.streaming.lateness import is_late, received_day
from landfall.streaming.sinks import StreamSink

_MATCH_DATE = "match_date"
SAME_DAY_MATCHES = Table(
    "outbox",
    "same_day_matches",
    {ARRIVAL_ID: "bigint", ARTICLE_ID: "string", _MATCH_DATE: "date"},
    key=[ARRIVAL_ID, ARTICLE_ID, _MATCH_DATE],
    partition_by=[_MATCH_DATE],
)
# Each row has either an arrival ID or an article ID.
SAME_DAY_CANDIDATES = replace(
    SAME_DAY_MATCHES, layer="staging", name="same_day_sightings"
)


def get_match_candidates(arrivals: DataFrame, articles: DataFrame) -> DataFrame:
    """Return arrivals and outbreak articles received between event date and lateness cutoff."""

    def date_if_on_time(date_col: str) -> Column:
        return when(
            (received_day() >= col(date_col)) & ~is_late(date_col), col(date_col)
        ).alias(_MATCH_DATE)

    outbreak_news = get_news_versions(articles).filter(is_outbreak_news())
    sides = [
        get_arrival_versions(arrivals).select(
            ARRIVAL_ID, date_if_on_time("imm_arrival_date")
        ),
        outbreak_news.select(ARTICLE_ID, date_if_on_time("news_publish_time")),
    ]
    return union_all(sides).filter(isnotnull(_MATCH_DATE))


def match_batch(batch: DataFrame, lake: Lake) -> None:
    """Join a micro-batch's new match candidates to each other and to previously staged ones.

    Candidates are staged only after their matches are written, so a failed batch is safe to retry.
    """
    with Scratch(lake.spark) as scratch:
        batch = scratch.keep(batch.distinct())
        staged = lake.stored_rows(SAME_DAY_CANDIDATES).filter(
            build_partition_filter(batch, SAME_DAY_CANDIDATES)
        )
        possible_duplicates = narrow_to_keys(staged, col(ARRIVAL_ID), batch)
        new = scratch.keep(
            null_safe_anti_join(batch, possible_duplicates, SAME_DAY_CANDIDATES.key)
        )
        matches = [
            _join_travellers_to_articles(new, new.unionByName(staged)),
            _join_travellers_to_articles(staged, new),
        ]
        append_new(lake, SAME_DAY_MATCHES, union_all(matches))
        lake.append(SAME_DAY_CANDIDATES, new)


def start_same_day_matches(
    arrivals: DataFrame, articles: DataFrame, sink: StreamSink
) -> list[StreamingQuery]:
    """Join the two raw streams and append each match to the output table exactly once."""
    write_batch = partial(match_batch, lake=sink.lake)
    return [
        sink.each_batch(
            get_match_candidates(arrivals, articles), SAME_DAY_MATCHES, write_batch
        )
    ]


def stream_same_day_matches(spark: SparkSession, source_root: str) -> DataFrame:
    """Replay the raw arrivals and articles together, and return their same-day matches."""
    lake = Lake(spark)
    start = partial(start_same_day_matches, sink=StreamSink(lake))
    replay_sources(spark, source_root, ["arrivals", "articles"], start)
    return lake.read(SAME_DAY_MATCHES)


def _join_travellers_to_articles(
    travellers: DataFrame, articles: DataFrame
) -> DataFrame:
    sides = travellers.select(ARRIVAL_ID, _MATCH_DATE), articles.select(
        ARTICLE_ID, _MATCH_DATE
    )
    return tiled_join_on_date(*(side.dropna() for side in sides), _MATCH_DATE)
