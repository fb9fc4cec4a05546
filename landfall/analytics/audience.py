"""Reports on notification reach and dropout.

Articles are pre-aggregated by day and demographics by port before being joined to arrivals,
so these reports cover the whole year without building the fact table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from landfall.analytics.news import filter_dated_articles
from landfall.model.notifications import (
    DEFAULT_RULES,
    NotificationRules,
    join_ports_to_demographics,
    filter_arrivals_with_demographics,
)
from landfall.model.star import Star, open_star
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID
from landfall.operators.frames import create_literal_df
from landfall.operators.joins import broadcast_join_daily, join_lookup
from landfall.storage.scratch import materialize

_ARRIVAL_DATE_COL = "imm_arrival_date"


def build_traveller_inboxes(
    star: Star, rules: NotificationRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per reachable traveller with their arrival-day article ids, for all dates.

    Article ids are collected once per day, and only for days with at least one recipient.
    """
    arrivals = star.arrivals(ARRIVAL_ID, "imm_port", _ARRIVAL_DATE_COL).filter(
        isnotnull(ARRIVAL_ID)
    )
    recipients = materialize(filter_arrivals_with_demographics(arrivals, star, rules))
    articles = (
        star.news(ARTICLE_ID, "news_publish_time")
        .dropna()
        .toDF(ARTICLE_ID, _ARRIVAL_DATE_COL)
    )
    daily_article_ids = (
        broadcast_join_daily(
            articles,
            recipients.select(_ARRIVAL_DATE_COL).distinct(),
            _ARRIVAL_DATE_COL,
            "left_semi",
        )
        .groupBy(_ARRIVAL_DATE_COL)
        .agg(sort_array(collect_list(ARTICLE_ID)).alias("article_ids"))
    )
    return join_lookup(
        recipients, materialize(daily_article_ids), [_ARRIVAL_DATE_COL]
    ).select(ARRIVAL_ID, _ARRIVAL_DATE_COL, "port_city", "article_ids", "city_rows")


def traveller_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Return one message per traveller, listing the articles published on their arrival date."""
    return build_traveller_inboxes(open_star(spark, root))


def compute_daily_volume(
    star: Star, rules: NotificationRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fact table's row count per arrival date, ignoring its period and date filters."""
    arrivals = star.arrivals(ARRIVAL_ID, "imm_port", _ARRIVAL_DATE_COL).dropna(
        subset=[ARRIVAL_ID, _ARRIVAL_DATE_COL]
    )
    daily_counts = (
        _with_city_row_count(arrivals, star, rules)
        .groupBy(_ARRIVAL_DATE_COL)
        .agg(
            count("*").alias("travellers"),
            count_if(col("city_rows") > 0).alias("reachable_travellers"),
            F.sum("city_rows").alias("city_rows"),
        )
    )
    notification_count = (col("article_count") * col("city_rows")).alias(
        "notifications"
    )
    return (
        broadcast_join_daily(
            daily_counts,
            _count_articles_per_day(star.news("news_publish_time")),
            _ARRIVAL_DATE_COL,
            "left",
        )
        .fillna(0)
        .select(
            _ARRIVAL_DATE_COL,
            "travellers",
            "article_count",
            "reachable_travellers",
            notification_count,
        )
    )


def notification_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Report the fact table's daily row count. Check this before widening its date window."""
    return compute_daily_volume(open_star(spark, root))


def compute_dropout_funnel(
    star: Star, rules: NotificationRules = DEFAULT_RULES
) -> DataFrame:
    """Count all arrivals by the first fact table condition they fail."""
    outcome_conditions = {
        "no_id": isnull(ARRIVAL_ID),
        "other_month": ~rules.in_period().eqNullSafe(True),
        "outside_window": ~rules.in_window(_ARRIVAL_DATE_COL).eqNullSafe(True),
        "no_article": isnull("article_count"),
        "unknown_port": isnull("city_rows"),
        "no_city_rows": col("city_rows") == 0,
        "notified": lit(True),
    }
    first_matching_step = coalesce(
        *[
            when(condition, step)
            for step, condition in enumerate(outcome_conditions.values(), 1)
        ]
    )
    arrivals = star.arrivals(
        ARRIVAL_ID, "imm_year", "imm_month", "imm_port", _ARRIVAL_DATE_COL
    )
    news = star.news("news_title", "news_abstract", "news_publish_time")
    article_counts = _count_articles_per_day(news.filter(rules.takes_article()))
    step_counts = (
        broadcast_join_daily(
            _with_city_row_count(arrivals, star, rules),
            article_counts,
            _ARRIVAL_DATE_COL,
            "left",
        )
        .groupBy(first_matching_step.alias("step_no"))
        .agg(count("*").alias("travellers"))
    )
    steps = create_literal_df(
        arrivals.sparkSession,
        enumerate(outcome_conditions, 1),
        {"step_no": "int", "outcome": "string"},
    )
    return steps.join(step_counts, "step_no", "left").fillna({"travellers": 0})


def notification_dropout(spark: SparkSession, root: str) -> DataFrame:
    """Report why arrivals are excluded from the notification fact table."""
    return compute_dropout_funnel(open_star(spark, root))


def compute_article_reach(star: Star) -> DataFrame:
    """Count same-day arrivals and their distinct known port states for each dated article."""
    labels = star.labels
    arrivals = star.arrivals(ARRIVAL_ID, "imm_port", _ARRIVAL_DATE_COL).filter(
        isnotnull(ARRIVAL_ID)
    )
    daily_reach = (
        labels.with_state_name(
            labels.with_port(arrivals), "port_state_code", "state_name"
        )
        .withColumn("state", when(isnotnull("state_name"), col("port_state_code")))
        .groupBy(col(_ARRIVAL_DATE_COL).alias("news_publish_time"))
        .agg(
            count("*").alias("travellers"), count_distinct("state").alias("port_states")
        )
    )
    articles = filter_dated_articles(star.news(ARTICLE_ID, "news_publish_time"))
    return (
        broadcast_join_daily(articles, daily_reach, "news_publish_time", "left")
        .fillna(0)
        .select(ARTICLE_ID, "news_publish_time", "travellers", "port_states")
    )


def article_reach(spark: SparkSession, root: str) -> DataFrame:
    """Report how many travellers and states each article would reach on its publication date."""
    return compute_article_reach(open_star(spark, root))


def _count_articles_per_day(news: DataFrame) -> DataFrame:
    date_key = col("news_publish_time").alias(_ARRIVAL_DATE_COL)
    return news.groupBy(date_key).agg(count("*").alias("article_count"))


def _with_city_row_count(
    arrivals: DataFrame, star: Star, rules: NotificationRules
) -> DataFrame:
    """Add `city_rows`, which is null for an unknown port."""
    return star.labels.join(
        arrivals, join_ports_to_demographics(star, rules), ["imm_port"], "left"
    )
