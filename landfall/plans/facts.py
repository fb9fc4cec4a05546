"""Jobs that build and backfill the notification fact table, and build its digest."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from landfall.model.notifications import (
    DEFAULT_RULES,
    DIGEST_RULES,
    NotificationRules,
    build_notification_fact,
)
from landfall.model.star import RawStar, Star, open_star
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID, FACT_LAYER, NOTIFICATIONS
from landfall.storage.lake import Lake
from landfall.storage.scratch import Scratch
from landfall.storage.table import Table

_DIGEST_COLUMNS = [
    "imm_main_cic_id",
    "imm_per_cic_id",
    "news_cord_uid",
    "cidemo_id",
    "value_of_imm_destination_city",
    "news_title",
    "news_abstract",
    "news_publish_time",
    "news_authors",
]
DIGEST = Table(
    FACT_LAYER,
    "notification_digest",
    {name: NOTIFICATIONS.columns[name] for name in _DIGEST_COLUMNS},
    key=NOTIFICATIONS.key,
    partition_by=NOTIFICATIONS.partition_by,
)


def store_fact(
    star: Star,
    lake: Lake,
    rules: NotificationRules = DEFAULT_RULES,
    table: Table = NOTIFICATIONS,
) -> None:
    """Overwrite the fact table, or a table with a subset of its columns."""
    with Scratch(lake.spark) as scratch:
        lake.replace(
            table, build_notification_fact(star, rules, scratch), rebalance=False
        )


def backfill(
    star: Star,
    lake: Lake,
    first_day: date,
    last_day: date,
    rules: NotificationRules = DEFAULT_RULES,
) -> None:
    """Rebuild the partitions in a publication date range, clearing any that no longer have rows."""
    rules = replace(rules, first_day=first_day, last_day=last_day)
    lake.finish_update(NOTIFICATIONS)
    with Scratch(lake.spark) as scratch:
        fact_df = build_notification_fact(star, rules, scratch)
        lake.replace_partitions(
            NOTIFICATIONS, fact_df, rules.partitions(), rebalance=False
        )


def summarize_by_day_and_port(fact_df: DataFrame) -> DataFrame:
    """Count notifications and distinct travellers and articles per publication date and port."""
    return fact_df.groupBy("news_publish_time", "imm_port").agg(
        count("*").alias("notifications"),
        count_distinct(ARRIVAL_ID).alias("travellers"),
        count_distinct(ARTICLE_ID).alias("article_count"),
    )


def fact_notification(
    spark: SparkSession,
    root: str,
    lake_root: str | None = None,
    rules: NotificationRules = DEFAULT_RULES,
) -> DataFrame:
    """Build and write the notification fact table, and return the stored rows."""
    lake = Lake(spark, lake_root)
    store_fact(open_star(spark, root), lake, rules)
    return lake.read(NOTIFICATIONS)


def fact_notification_digest(
    spark: SparkSession,
    root: str,
    lake_root: str | None = None,
    rules: NotificationRules = DIGEST_RULES,
) -> DataFrame:
    """Build and store a nine-column subset of the fact table for one month of complete articles."""
    lake = Lake(spark, lake_root)
    store_fact(open_star(spark, root), lake, rules, DIGEST)
    return lake.read(DIGEST)


def notification_backfill(
    spark: SparkSession,
    source_root: str,
    lake_root: str | None = None,
    first_built_at: datetime = datetime(2016, 4, 3, 7),
    first_day: date = date(2016, 4, 2),
    last_day: date = date(2016, 4, 7),
) -> DataFrame:
    """Build the fact table as of `first_built_at`, backfill late data, and return a summary."""
    star = RawStar.at(spark, source_root)
    lake = Lake(spark, lake_root)
    store_fact(star.received_before(first_built_at), lake)
    backfill(star, lake, first_day, last_day)
    return summarize_by_day_and_port(lake.read(NOTIFICATIONS))
