"""Reports on articles: training labels, outbreak abstracts, word counts and publisher trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    isnotnull,
    posexplode,
    size,
)

from landfall.functions.dates import trunc_to_month
from landfall.functions.text import (
    OUTBREAK_PATTERN,
    OUTBREAK_PATTERN_ANY_CASE,
    list_items,
    words,
)
from landfall.model.attributes import is_outbreak_news, keyword_label, training_label
from landfall.model.star import open_star
from landfall.model.tables import ARTICLE_ID, NEWS
from landfall.plans.build import get_or_build_lake

LABEL_COL = "label_covid_for_ml"


def filter_dated_articles(news: DataFrame) -> DataFrame:
    """Filter to articles with a non-null publication date."""
    return news.filter(isnotnull("news_publish_time"))


def with_training_labels(news: DataFrame, pattern: str = OUTBREAK_PATTERN) -> DataFrame:
    """Return dated articles with their training labels, newest first.

    Ties are broken by id, which also lets the sort split a skewed date across partitions.
    """
    labelled = filter_dated_articles(news).withColumn(
        LABEL_COL, training_label(pattern)
    )
    return labelled.orderBy(desc("news_publish_time"), asc_nulls_last(ARTICLE_ID))


def news_training_labels(
    spark: SparkSession, root: str, pattern: str = OUTBREAK_PATTERN
) -> DataFrame:
    """Return all dated articles in the stored dimension with training labels, newest first."""
    return with_training_labels(
        get_or_build_lake(spark, root, NEWS).read(NEWS), pattern
    )


def newest_articles(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Return the most recently published articles with their training labels."""
    return with_training_labels(open_star(spark, root).news()).limit(limit)


def news_keyword_labels(
    spark: SparkSession, root: str, pattern: str = OUTBREAK_PATTERN
) -> DataFrame:
    """Label dated articles, marking only those whose title matches `pattern` as outbreak news."""
    output_cols = [ARTICLE_ID, "news_title", "news_publish_time"]
    news = open_star(spark, root).news(*output_cols, "news_abstract")
    return filter_dated_articles(news).select(
        *output_cols, keyword_label(pattern).alias(LABEL_COL)
    )


def covid_abstracts(
    spark: SparkSession, root: str, pattern: str = OUTBREAK_PATTERN
) -> DataFrame:
    """Return the abstracts of articles whose title matches the regex, including undated ones."""
    news = open_star(spark, root).news(ARTICLE_ID, "news_title", "news_abstract")
    return news.filter(is_outbreak_news(pattern) & isnotnull("news_abstract")).drop(
        "news_title"
    )


def count_words(news: DataFrame) -> DataFrame:
    """Compute the total `occurrences` and document frequency of each `word` in the abstracts.

    Each article emits all its words followed by its distinct words, so both counts come from a
    single aggregation by word, without shuffling (article, word) pairs.
    """
    all_then_distinct = concat("words", array_distinct("words"))
    exploded_words = (
        news.select(words("news_abstract").alias("words"))
        .withColumn("word_count", size("words"))
        .select("word_count", posexplode(all_then_distinct).alias("position", "word"))
    )
    is_occurrence = col("position") < col("word_count")
    return exploded_words.groupBy("word").agg(
        count_if(is_occurrence).alias("occurrences"),
        count_if(~is_occurrence).alias("article_count"),
    )


def abstract_word_counts(
    spark: SparkSession, root: str, pattern: str = OUTBREAK_PATTERN
) -> DataFrame:
    """Report word frequencies in outbreak abstracts to show which topics they cover."""
    return count_words(covid_abstracts(spark, root, pattern))


def compute_publisher_trend(news: DataFrame) -> DataFrame:
    """Count articles and outbreak titles by month and publisher, crediting every co-publisher."""
    return (
        filter_dated_articles(news)
        .withColumn("publisher", explode_outer(list_items("news_source")))
        .groupBy(
            trunc_to_month("news_publish_time").alias("publish_month"), "publisher"
        )
        .agg(
            count("*").alias("article_count"),
            count_if(is_outbreak_news()).alias("covid_titles"),
            count_if(is_outbreak_news(OUTBREAK_PATTERN_ANY_CASE)).alias(
                "covid_titles_any_case"
            ),
        )
        .withColumn("covid_share", col("covid_titles_any_case") / col("article_count"))
    )


def news_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Report monthly outbreak coverage by publisher."""
    star = open_star(spark, root)
    return compute_publisher_trend(
        star.news("news_source", "news_title", "news_publish_time")
    )
