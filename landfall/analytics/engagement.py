"""Open and click metrics for the articles sent to travellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from landfall.model.notifications import (
    DEFAULT_RULES,
    NotificationRules,
    filter_arrivals_with_demographics,
)
from landfall.model.star import RawStar, Star
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID
from landfall.operators.joins import broadcast_join_daily, join_salting_hot_keys
from landfall.sources.deliveries import read_source
from landfall.storage.scratch import materialize_all

_PUBLISH_DATE_COL = "news_publish_time"


def readings(open_events: DataFrame) -> DataFrame:
    """Return one row per traveller and article with the first open time and a `clicked` flag."""
    return (
        open_events.dropna(subset=["cicid", "cord_uid"])
        .groupBy(col("cicid").alias(ARRIVAL_ID), col("cord_uid").alias(ARTICLE_ID))
        .agg(
            F.min("received_at").alias("opened_at"),
            bool_or(col("action").eqNullSafe("click")).alias("clicked"),
        )
    )


def compute_engagement(
    star: Star, open_events: DataFrame, rules: NotificationRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the `notified`, `opened` and `clicked` traveller counts for each sent article.

    An article is sent to every reachable traveller arriving on its publication date, so opens are
    attributed by matching those two dates, without generating individual notification rows.
    """
    arrivals = star.arrivals(ARRIVAL_ID, "imm_port", "imm_arrival_date").dropna()
    reachable = filter_arrivals_with_demographics(arrivals, star, rules).selectExpr(
        ARRIVAL_ID, f"imm_arrival_date AS {_PUBLISH_DATE_COL}"
    )
    recipients, unique_opens = materialize_all(
        [reachable, readings(open_events).drop("opened_at")]
    )
    engagement_counts = (
        join_salting_hot_keys(unique_opens, recipients, [ARRIVAL_ID])
        .groupBy(ARTICLE_ID, _PUBLISH_DATE_COL)
        .agg(count("*").alias("opened"), count_if("clicked").alias("clicked"))
    )
    notified_per_day = recipients.groupBy(_PUBLISH_DATE_COL).agg(
        count("*").alias("notified")
    )
    return (
        broadcast_join_daily(
            star.news(ARTICLE_ID, _PUBLISH_DATE_COL).dropna(),
            notified_per_day,
            _PUBLISH_DATE_COL,
        )
        .join(engagement_counts, [ARTICLE_ID, _PUBLISH_DATE_COL], "left")
        .fillna(0)
        .withColumn("open_rate", col("opened") / col("notified"))
    )


def notification_engagement(spark: SparkSession, source_root: str) -> DataFrame:
    """Report how many notified travellers opened each article and clicked its link."""
    open_events = read_source(spark, source_root, "article_opens")
    return compute_engagement(RawStar.at(spark, source_root), open_events)
