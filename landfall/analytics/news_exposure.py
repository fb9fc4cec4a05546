"""Reports on news published before and during a traveller's stay, not just on the arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    when,
    zeroifnull,
)

from landfall.analytics.news import filter_dated_articles
from landfall.analytics.spread import filter_interstate_arrivals
from landfall.model.attributes import is_outbreak_news, stay_days
from landfall.model.labels import Labels
from landfall.model.star import open_star
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID
from landfall.operators.dedupe import first_per_key
from landfall.operators.joins import join_lookup
from landfall.operators.timelines import build_cumulative_timeline
from landfall.storage.scratch import materialize


def find_latest_outbreak_article(
    arrivals: DataFrame, news: DataFrame, labels: Labels
) -> DataFrame:
    """Return the latest outbreak article as of each interstate traveller's arrival date.

    Same-day ties are broken by smallest id. Only the publication date is forward-filled in the
    timeline; the title is joined after the as-of lookup.
    """
    publish_date_col = "news_publish_time"
    candidates = filter_dated_articles(news).filter(
        isnotnull(ARTICLE_ID) & is_outbreak_news()
    )
    first_article_per_day = materialize(
        first_per_key(candidates, [publish_date_col], [ARTICLE_ID]).select(
            publish_date_col, ARTICLE_ID, "news_title"
        )
    )
    timeline = build_cumulative_timeline(
        first_article_per_day.select(
            col(publish_date_col).alias("day"), publish_date_col
        ),
        {publish_date_col: F.max},
    )
    interstate_arrivals = filter_interstate_arrivals(
        arrivals.dropna(subset=[ARRIVAL_ID, "imm_arrival_date"]), labels
    )
    interstate_arrivals = timeline.as_of(
        interstate_arrivals,
        col("imm_arrival_date"),
        news_publish_time=col(publish_date_col),
    )
    return join_lookup(
        interstate_arrivals, first_article_per_day, [publish_date_col], "left"
    ).select(
        ARRIVAL_ID,
        "imm_arrival_date",
        "from_state",
        "to_state",
        ARTICLE_ID,
        "news_title",
        publish_date_col,
    )


def latest_covid_article(spark: SparkSession, root: str) -> DataFrame:
    """Select the outbreak article to send as an alert to each interstate traveller."""
    star = open_star(spark, root)
    return find_latest_outbreak_article(
        star.arrivals(ARRIVAL_ID, "imm_port", "imm_arrival_date", "imm_address"),
        star.news(ARTICLE_ID, "news_title", "news_publish_time"),
        star.labels,
    )


def count_articles_during_stays(arrivals: DataFrame, news: DataFrame) -> DataFrame:
    """Return total and outbreak article counts and the first outbreak article date per valid stay.

    Each count is the running total at departure minus the total on the day before arrival, so the
    cost per stay is independent of its length and of the number of articles.
    """
    daily_counts = materialize(
        filter_dated_articles(news)
        .groupBy(col("news_publish_time").alias("day"))
        .agg(
            count("*").alias("articles"), count_if(is_outbreak_news()).alias("outbreak")
        )
    )
    running_totals = build_cumulative_timeline(
        daily_counts, {"articles": F.sum, "outbreak": F.sum}
    )
    article_count = col("articles")
    outbreak_count = col("outbreak")

    def with_totals_before(df: DataFrame, date_col: str) -> DataFrame:
        total_cols = {
            "articles_before": article_count,
            "outbreak_before": outbreak_count,
        }
        return running_totals.as_of(df, date_sub(date_col, 1), **total_cols).fillna(
            0, list(total_cols)
        )

    # A stay and its first outbreak day have the same prior outbreak count, so use it as the join key.
    outbreak_days = with_totals_before(
        daily_counts.filter(outbreak_count > 0), "day"
    ).select("outbreak_before", col("day").alias("next_outbreak_day"))
    stays = arrivals.filter(isnotnull(ARRIVAL_ID) & (stay_days() >= 0))
    stays = with_totals_before(stays, "imm_arrival_date")
    stays = running_totals.as_of(
        stays,
        col("imm_departure_date"),
        articles=article_count,
        outbreak=outbreak_count,
    )
    stay_outbreak_count = zeroifnull(outbreak_count) - col("outbreak_before")
    return join_lookup(
        stays, outbreak_days, ["outbreak_before"], "left", running_totals.size_bytes
    ).select(
        ARRIVAL_ID,
        "imm_arrival_date",
        "imm_departure_date",
        (zeroifnull(article_count) - col("articles_before")).alias("article_count"),
        stay_outbreak_count.alias("covid_articles"),
        when(stay_outbreak_count > 0, col("next_outbreak_day")).alias(
            "first_covid_date"
        ),
    )


def articles_during_stay(spark: SparkSession, root: str) -> DataFrame:
    """Report how many articles were published while each traveller was in the country."""
    star = open_star(spark, root)
    return count_articles_during_stays(
        star.arrivals(ARRIVAL_ID, "imm_arrival_date", "imm_departure_date"),
        star.news("news_title", "news_publish_time"),
    )
