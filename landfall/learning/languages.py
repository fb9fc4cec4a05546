"""Language detection for abstracts, trained on labelled documents."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from landfall.functions.text import matches
from landfall.model.star import RawStar
from landfall.model.tables import ARTICLE_ID
from landfall.operators.frames import union_all
from landfall.sources.deliveries import read_source

NUM_TRIGRAM_FEATURES = 2**16
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class LanguageDetector:
    """Naive Bayes classifier over the character trigrams of the full text.

    Trigrams are hashed, so the model has a fixed size per language. Features are binary, so a
    single very long or repetitive text cannot dominate its language.
    """

    pipeline: PipelineModel | None
    languages: list[str]

    @classmethod
    def fit(cls, examples: DataFrame) -> "LanguageDetector":
        """Train on rows with a non-null `lang` and at least one letter in `text`."""
        valid_df = examples.filter(_has_letter() & isnotnull("lang"))
        languages = sorted(valid_df.agg(collect_set("lang")).first()[0])
        if not languages:
            return cls(None, [])
        hashing_tf = HashingTF(
            numFeatures=NUM_TRIGRAM_FEATURES, binary=True, inputCol="trigrams"
        )
        stages = [hashing_tf.setOutputCol("features"), NaiveBayes(smoothing=0.1)]
        label = array_position(lit(languages), col("lang")) - 1
        train_df = valid_df.select(
            _extract_trigrams().alias("trigrams"), label.alias("label")
        )
        return cls(Pipeline(stages=stages).fit(train_df), languages)

    def detect(self, texts: DataFrame) -> DataFrame:
        """Add `detected_lang`; null if `text` has no letters or there was no training data."""
        if self.pipeline is None:
            return texts.withColumn("detected_lang", lit(None).cast("string"))
        scored = self.pipeline.transform(
            texts.withColumn("trigrams", _extract_trigrams())
        )
        language = lit(self.languages)[col("prediction").cast("int")]
        return scored.select(
            *texts.columns, when(_has_letter(), language).alias("detected_lang")
        )


def abstract_languages(spark: SparkSession, source_root: str) -> DataFrame:
    """Detect the language of each article abstract and of a holdout set of every fifth document."""
    documents = read_source(spark, source_root, "documents")
    is_held_out = col("doc_id") % HOLDOUT_MODULUS == 0
    news = RawStar.at(spark, source_root).news(ARTICLE_ID, "news_abstract")
    texts = [
        news.filter(isnotnull(ARTICLE_ID)).selectExpr(
            "'articles' AS source_name",
            f"{ARTICLE_ID} AS text_id",
            "news_abstract AS text",
        ),
        documents.filter(is_held_out).selectExpr(
            "'documents' AS source_name",
            "string(doc_id) AS text_id",
            "text",
            "lang AS known_lang",
        ),
    ]
    return (
        LanguageDetector.fit(documents.filter(~is_held_out))
        .detect(union_all(texts))
        .drop("text")
    )


def _has_letter() -> Column:
    return matches(col("text"), r"\p{L}")


def _extract_trigrams() -> Column:
    padded = concat_ws(" ", lit(""), lower("text"), lit(""))
    return regexp_extract_all(padded, lit("(?s)(?=(...))."), 1)
