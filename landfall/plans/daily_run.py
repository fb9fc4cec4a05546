"""Daily incremental job that appends notifications not produced by earlier runs to an outbox."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.dates import date_literal
from landfall.model.notifications import (
    DEFAULT_RULES,
    NotificationRules,
    select_recipients,
)
from landfall.model.star import RawStar, Star
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID
from landfall.operators.joins import tiled_join_on_date
from landfall.storage.lake import Lake
from landfall.storage.scratch import Scratch
from landfall.storage.table import Table
from landfall.storage.upserts import append_new

RUN_TIME = time(7)
DAILY_OUTBOX = Table(
    "outbox",
    "daily_notifications",
    {
        ARRIVAL_ID: "bigint",
        ARTICLE_ID: "string",
        "run_date": "date",
        "news_publish_time": "date",
        "imm_port": "string",
    },
    key=[ARRIVAL_ID, ARTICLE_ID],
    partition_by=["run_date"],
)


def get_notification_pairs(
    star: Star, rules: NotificationRules, scratch: Scratch
) -> DataFrame:
    """Return the fact table's distinct (traveller, article) pairs without building the table."""
    star = star.focused_on(rules.first_day, rules.last_day)
    arrivals = star.arrivals(
        ARRIVAL_ID, "imm_year", "imm_month", "imm_port", "imm_arrival_date"
    )
    join_inputs = [
        select_recipients(arrivals, star, rules).select(
            ARRIVAL_ID, "imm_port", "news_publish_time"
        ),
        star.news()
        .filter(rules.takes_article())
        .select(ARTICLE_ID, "news_publish_time"),
    ]
    return tiled_join_on_date(*scratch.keep_all(join_inputs), "news_publish_time")


def run_daily(
    star: RawStar, lake: Lake, run_date: date, rules: NotificationRules = DEFAULT_RULES
) -> None:
    """Append new notification pairs from data received before 07:00 on `run_date`.

    The write is append-only and idempotent: reruns and retries never duplicate a pair.
    """
    snapshot = star.received_before(datetime.combine(run_date, RUN_TIME))
    with Scratch(lake.spark) as scratch:
        pairs = get_notification_pairs(snapshot, rules, scratch)
        append_new(
            lake, DAILY_OUTBOX, pairs.withColumn("run_date", date_literal(run_date))
        )


def notification_daily_run(
    spark: SparkSession,
    source_root: str,
    lake_root: str | None = None,
    run_dates: Iterable[date] = (date(2016, 4, 2), date(2016, 4, 3), date(2016, 4, 4)),
) -> DataFrame:
    """Run the daily job for each of `run_dates` in order and return the outbox."""
    star = RawStar.at(spark, source_root)
    lake = Lake(spark, lake_root)
    for run_date in run_dates:
        run_daily(star, lake, run_date)
    return lake.stored_rows(DAILY_OUTBOX)
