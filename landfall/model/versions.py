"""The three large dimensions, versioned by ingestion timestamp for batch and streaming upserts.

These are the same physical tables that the build writes. Rows written by the build have no
ingestion timestamp, so any upserted version replaces them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from landfall.model.dimensions import (
    person_key,
    cast_arrivals,
    cast_news,
    cast_personal,
)
from landfall.model.tables import ARRIVAL_ID, ARRIVALS, ARTICLE_ID, NEWS, PERSONAL
from landfall.storage.table import VERSION_COLUMN

CURRENT_ARRIVALS = ARRIVALS.versioned
CURRENT_PERSONAL = PERSONAL.versioned
CURRENT_NEWS = NEWS.versioned


def get_arrival_versions(raw_df: DataFrame) -> DataFrame:
    """Cast raw arrivals to the versioned arrival schema, dropping rows with a null ID."""
    return cast_arrivals(raw_df, VERSION_COLUMN).filter(isnotnull(ARRIVAL_ID))


def get_personal_versions(raw_df: DataFrame) -> DataFrame:
    """Cast raw arrivals to the versioned personal schema, dropping rows with a null ID."""
    personal_df = cast_personal(raw_df, VERSION_COLUMN).filter(isnotnull(ARRIVAL_ID))
    keyed_df = personal_df.withColumn(*PERSONAL.key, person_key(col(ARRIVAL_ID)))
    return keyed_df.select(*CURRENT_PERSONAL.columns)


def get_news_versions(raw_df: DataFrame) -> DataFrame:
    """Cast raw articles to the versioned news schema, dropping rows with a null ID."""
    return cast_news(raw_df, VERSION_COLUMN).filter(isnotnull(ARTICLE_ID))
