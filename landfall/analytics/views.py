"""Expose the star schema as Spark SQL views."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from landfall.model.star import Star, open_star
from landfall.model.tables import (
    ARRIVALS,
    DIMENSIONS,
    NEWS,
    NOTIFICATIONS,
    PERSONAL,
    PORTS,
)
from landfall.storage.lake import Lake
from landfall.storage.table import Table

# View name overrides. Other views use their table's directory name.
VIEW_NAMES = {
    ARRIVALS: "immigration_main_information_data",
    PERSONAL: "imm_personal",
    PORTS: "imm_destination_city_data",
}

# The first N pairs can only come from the first N arrivals with a matching article, so the limit
# is applied before the join to avoid computing the full product of arrivals and articles.
_PREVIEW_SQL = """
WITH first_arrivals AS (
    SELECT *
    FROM immigration_main_information_data
    WHERE imm_year = :year
      AND imm_main_cic_id IS NOT NULL
      AND imm_arrival_date IN (
          SELECT /*+ BROADCAST(days) */ news_publish_time
          FROM (SELECT DISTINCT news_publish_time FROM news_article_data) AS days
      )
    ORDER BY imm_main_cic_id
    LIMIT :count
),
first_travellers AS (
    SELECT /*+ BROADCAST(first_arrivals) */ *
    FROM first_arrivals
    JOIN imm_personal ON imm_per_cic_id = concat(imm_main_cic_id, '.0')
)
SELECT /*+ BROADCAST(first_travellers) */ *
FROM first_travellers
JOIN news_article_data ON news_publish_time = imm_arrival_date
ORDER BY imm_main_cic_id, news_cord_uid NULLS LAST
LIMIT :count
"""


def register_views(star: Star, tables: Iterable[Table] = DIMENSIONS) -> None:
    """Register dimension tables as session-scoped temporary views."""
    for table in tables:
        star.dimension(table).createOrReplaceTempView(VIEW_NAMES.get(table, table.name))


def register_fact_view(lake: Lake | None) -> None:
    """Register the stored fact table, if it exists, as the `notification` temporary view."""
    if lake and lake.has(NOTIFICATIONS):
        lake.read(NOTIFICATIONS).createOrReplaceTempView(NOTIFICATIONS.name)


def arrival_news_preview(
    spark: SparkSession, root: str, year: int = 2016, limit: int = 5
) -> DataFrame:
    """Return the first `limit` rows of a SQL join of a year's arrivals to same-day articles."""
    register_views(open_star(spark, root), [ARRIVALS, PERSONAL, NEWS])
    return spark.sql(_PREVIEW_SQL, args={"year": year, "count": limit})
