"""Outbreak news classification from abstracts, with training labels derived from titles."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from landfall.functions.dates import date_literal
from landfall.functions.text import OUTBREAK_PATTERN_ANY_CASE, words
from landfall.model.attributes import is_outbreak_news
from landfall.model.star import open_star
from landfall.model.tables import ARTICLE_ID
from landfall.storage.scratch import materialize

NUM_WORD_FEATURES = 2**16
_REG_PARAM = 0.3
_MAX_ITERATIONS = 20


@dataclass(frozen=True)
class AbstractClassifier:
    """Logistic regression over binary bag-of-words features of article abstracts.

    Words are hashed, so the model size is independent of the vocabulary. Vectors are L2-normalized,
    so a very long abstract carries no more weight than a short one.
    """

    pipeline: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(cls, articles: DataFrame) -> "AbstractClassifier":
        """Train on `news_abstract` and `is_covid`, using the base rate if a class is missing."""
        num_total, num_positive = articles.agg(count("*"), count_if("is_covid")).first()
        base_rate = (num_positive + 1) / (num_total + 2)
        if num_positive in (0, num_total):
            return cls(None, base_rate)
        stages = [
            HashingTF(
                inputCol="words",
                outputCol="used",
                numFeatures=NUM_WORD_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="used", outputCol="features"),
            LogisticRegression(
                regParam=_REG_PARAM / num_total,
                standardization=False,
                maxIter=_MAX_ITERATIONS,
            ),
        ]
        train_df = _with_words(articles).withColumn(
            "label", col("is_covid").cast("double")
        )
        return cls(Pipeline(stages=stages).fit(train_df), base_rate)

    def score(self, articles: DataFrame) -> DataFrame:
        """Add `score`, the probability that the abstract is about the outbreak."""
        if self.pipeline is None:
            return articles.withColumn("score", lit(self.base_rate))
        scored = self.pipeline.transform(_with_words(articles))
        return scored.select(
            *articles.columns, vector_to_array("probability")[1].alias("score")
        )


def score_newer_articles(news: DataFrame, train_before: date) -> DataFrame:
    """Drop incomplete articles, train on those published before `train_before`, score the rest."""
    examples = materialize(
        news.dropna(
            subset=[ARTICLE_ID, "news_title", "news_abstract", "news_publish_time"]
        ).select(
            ARTICLE_ID,
            "news_abstract",
            is_outbreak_news(OUTBREAK_PATTERN_ANY_CASE).alias("is_covid"),
            (col("news_publish_time") < date_literal(train_before)).alias("trains"),
        )
    )
    classifier = AbstractClassifier.fit(examples.filter("trains"))
    scored = classifier.score(examples.filter(~col("trains")))
    return scored.select(ARTICLE_ID, "is_covid", "score")


def covid_news_classifier(
    spark: SparkSession, root: str, train_before: date = date(2021, 1, 1)
) -> DataFrame:
    """Score articles published on or after `train_before` for outbreak relevance before sending."""
    star = open_star(spark, root)
    news = star.news(ARTICLE_ID, "news_title", "news_abstract", "news_publish_time")
    return score_newer_articles(news, train_before)


def _with_words(articles: DataFrame) -> DataFrame:
    return articles.withColumn("words", words("news_abstract"))
