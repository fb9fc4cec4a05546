"""Detect articles listed under multiple ids, which would cause duplicate notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, isnotnull, lit

from landfall.functions.text import list_items
from landfall.model.tables import ARTICLE_ID
from landfall.operators.components import connected_components
from landfall.operators.joins import join_salting_hot_keys
from landfall.sources.deliveries import read_source


def group_by_shared_address(raw_articles: DataFrame) -> DataFrame:
    """Return each article id with its group's smallest id and size.

    Groups are the connected components of ids that share a URL in any of their versions.
    Each id is linked only to the smallest id per URL, which avoids generating all pairs.
    """
    versions = raw_articles.filter(isnotnull("cord_uid")).select(
        col("cord_uid").alias("node"), "url"
    )
    article_urls = versions.select("node", explode(list_items("url")).alias("address"))
    shared_urls = (
        article_urls.groupBy("address")
        .agg(
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            count("*").alias("uses"),
        )
        .filter(col("first") != col("last"))
    )
    edges = join_salting_hot_keys(
        article_urls.distinct(), shared_urls, ["address"], size="uses"
    )
    components = connected_components(edges.select("node", "first"))
    group_sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    grouped_ids = join_salting_hot_keys(
        components, group_sizes, ["component"], size="group_size"
    )
    return (
        versions.select("node")
        .distinct()
        .join(grouped_ids, "node", "left")
        .select(
            col("node").alias(ARTICLE_ID),
            coalesce("component", "node").alias("group_uid"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def article_id_groups(spark: SparkSession, source_root: str) -> DataFrame:
    """Group the ids that refer to the same article, using all raw article versions."""
    return group_by_shared_address(read_source(spark, source_root, "articles"))
