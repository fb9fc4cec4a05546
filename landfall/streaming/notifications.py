"""Notify travellers on ingestion by joining streaming arrivals to stored same-day outbreak news."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import trunc_to_month
from landfall.model.attributes import is_outbreak_news
from landfall.model.notifications import (
    DEFAULT_RULES,
    NotificationRules,
    join_ports_to_demographics,
)
from landfall.model.star import RawStar, Star
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID
from landfall.model.versions import get_arrival_versions
from landfall.operators.joins import join_lookup, tiled_join_on_date
from landfall.storage.lake import Lake
from landfall.storage.scratch import materialize
from landfall.storage.table import Table
from landfall.storage.upserts import append_new
from landfall.streaming.feeds import replay_sources
from landfall.streaming.sinks import StreamSink

LIVE_OUTBOX = Table(
    "outbox",
    "live_notifications",
    {
        ARRIVAL_ID: "bigint",
        "imm_port": "string",
        ARTICLE_ID: "string",
        "news_publish_time": "date",
        "news_title": "string",
        "port_city": "string",
        "publish_month": "date",
    },
    key=[ARRIVAL_ID, "imm_port", ARTICLE_ID, "publish_month"],
    partition_by=["publish_month"],
)


@dataclass(frozen=True)
class Bulletin:
    """Eligible ports and outbreak articles, materialized once and reused across micro-batches."""

    ports: DataFrame
    ports_bytes: int
    articles: DataFrame

    @classmethod
    def of(cls, star: Star, rules: NotificationRules = DEFAULT_RULES) -> "Bulletin":
        """Build a bulletin from a star schema. Only the rules for demographic rows apply."""
        ports = join_ports_to_demographics(star, rules).filter(col("city_rows") > 0)
        news = star.news(ARTICLE_ID, "news_title", "news_publish_time")
        return cls(
            materialize(ports.select("imm_port", "port_city")),
            star.labels.size_bytes,
            materialize(news.dropna().filter(is_outbreak_news())),
        )

    def notifications(self, versions: DataFrame) -> DataFrame:
        """Return distinct notifications for a batch of arrival IDs, ports and arrival dates."""
        arrivals = versions.withColumnRenamed("imm_arrival_date", "news_publish_time")
        recipients = join_lookup(
            arrivals, self.ports, ["imm_port"], size_bytes=self.ports_bytes
        )
        matches = tiled_join_on_date(
            recipients.distinct(), self.articles, "news_publish_time"
        )
        return matches.withColumn("publish_month", trunc_to_month("news_publish_time"))


def start_notifications(
    arrivals: DataFrame, bulletin: Bulletin, sink: StreamSink
) -> list[StreamingQuery]:
    """Append each micro-batch's new notifications to the outbox.

    A record can be redelivered at any time, so notifications are deduplicated against the outbox.
    """

    def write_batch(batch: DataFrame) -> None:
        append_new(sink.lake, LIVE_OUTBOX, bulletin.notifications(batch))

    versions = get_arrival_versions(arrivals).select(
        ARRIVAL_ID, "imm_port", "imm_arrival_date"
    )
    return [sink.each_batch(versions, LIVE_OUTBOX, write_batch)]


def stream_notifications(spark: SparkSession, source_root: str) -> DataFrame:
    """Replay the raw arrivals as a stream, and return the outbox."""
    bulletin = Bulletin.of(RawStar.at(spark, source_root))
    lake = Lake(spark)
    start = partial(start_notifications, bulletin=bulletin, sink=StreamSink(lake))
    replay_sources(spark, source_root, ["arrivals"], start)
    return lake.read(LIVE_OUTBOX).drop("publish_month")
