"""Incremental refresh of an existing lake from new deliveries, without the earlier raw records."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from landfall.functions.dates import timestamp_literal
from landfall.model.labels import CodeBook
from landfall.model.notifications import (
    DEFAULT_RULES,
    NotificationRules,
    build_notification_fact,
)
from landfall.model.star import RawStar, StoredStar
from landfall.model.tables import ARRIVAL_ID, NOTIFICATIONS
from landfall.model.versions import (
    CURRENT_ARRIVALS,
    CURRENT_NEWS,
    CURRENT_PERSONAL,
    get_arrival_versions,
    get_news_versions,
    get_personal_versions,
)
from landfall.operators.joins import broadcast_join_daily
from landfall.plans.build import build_star
from landfall.plans.city_revisions import merge_revisions
from landfall.plans.label_refresh import update_lookups
from landfall.session import run_concurrently
from landfall.sources.deliveries import Deliveries
from landfall.storage.lake import Lake, Rewrite
from landfall.storage.scratch import Scratch
from landfall.storage.table import VERSION_COLUMN, Table
from landfall.storage.upserts import compact, find_newer_versions, commit_newer_versions


def refresh_lake(
    lake: Lake,
    read_new_rows: Callable[[str], DataFrame],
    rules: NotificationRules = DEFAULT_RULES,
) -> None:
    """Upsert new deliveries into the stored dimensions, then rebuild the fact table's date window.

    `read_new_rows` returns the new rows of `arrivals`, `articles`, `demographic_revisions` and
    `code_books`; any of them may be empty. The latest version of a delivered id replaces the whole
    row, and cities keep their surrogate keys. Every step is staged and idempotent, so an
    interrupted refresh loses no rows and can be completed by rerunning it.
    """

    def upsert(table: Table, versions: DataFrame) -> None:
        lake.finish_update(table)
        with Scratch(lake.spark) as scratch:
            commit_newer_versions(
                lake,
                table,
                find_newer_versions(lake.read(table), versions, table, scratch),
            )
        compact(lake, table)

    arrivals = read_new_rows("arrivals")
    code_books = read_new_rows("code_books")
    steps = [
        partial(upsert, CURRENT_ARRIVALS, get_arrival_versions(arrivals)),
        partial(upsert, CURRENT_PERSONAL, get_personal_versions(arrivals)),
        partial(upsert, CURRENT_NEWS, get_news_versions(read_new_rows("articles"))),
        partial(merge_revisions, read_new_rows("demographic_revisions"), lake),
    ]
    if not code_books.isEmpty():
        steps.append(partial(update_lookups, CodeBook.current(code_books), lake))
    run_concurrently(lake.spark, steps)
    with Scratch(lake.spark) as scratch:
        fact_df = build_notification_fact(StoredStar(lake), rules, scratch)
        lake.update(
            Rewrite(NOTIFICATIONS, fact_df, rules.partitions(), rebalance=False)
        )


def summarize_travellers(lake: Lake) -> DataFrame:
    """Return one row per stored arrival, with a value from each table that a refresh updates."""
    star = StoredStar(lake)
    date_col = "imm_arrival_date"
    articles = star.news("news_publish_time").groupBy(
        col("news_publish_time").alias(date_col)
    )
    notification_counts = (
        lake.read(NOTIFICATIONS)
        .groupBy(ARRIVAL_ID)
        .agg(count("*").alias("notifications"))
    )
    travellers = star.labels.with_port(star.travellers("imm_port", date_col))
    count_cols = ["same_day_articles", "notifications"]
    return (
        broadcast_join_daily(
            travellers,
            articles.agg(count("*").alias("same_day_articles")),
            date_col,
            "left",
        )
        .join(notification_counts, ARRIVAL_ID, "left")
        .fillna(0, count_cols)
        .select(ARRIVAL_ID, date_col, "imm_person_birth_year", "port_city", *count_cols)
    )


def lake_incremental_refresh(
    spark: SparkSession,
    source_root: str,
    lake_root: str | None = None,
    built_at: datetime = datetime(2016, 4, 3),
) -> DataFrame:
    """Build the lake as of `built_at`, refresh it with all later data, and return a summary."""
    deliveries = Deliveries(spark, source_root)
    lake = Lake(spark, lake_root)
    new_row_filters = {
        "arrivals": col(VERSION_COLUMN) >= timestamp_literal(built_at),
        "articles": col(VERSION_COLUMN) >= timestamp_literal(built_at),
        "code_books": col("issued_on").cast("timestamp_ntz")
        >= timestamp_literal(built_at),
        "city_demographics": lit(False),
        "demographic_revisions": lit(True),
    }
    build_star(
        RawStar(lambda name: deliveries.table(name).filter(~new_row_filters[name])),
        lake,
    )
    refresh_lake(
        lake, lambda name: deliveries.table_or_empty(name).filter(new_row_filters[name])
    )
    return summarize_travellers(lake)
