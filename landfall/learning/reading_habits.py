"""Traveller reading preferences, recomputed for each week from the preceding four weeks.

A lift measures how much more likely an article is to be opened given some property: its share of
opened articles relative to its share of published articles. Lifts based on few reads are smoothed
towards their priors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    zeroifnull,
)

from landfall.analytics.engagement import readings
from landfall.functions.dates import trunc_to_week, explode_following_weeks
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID
from landfall.operators.frames import union_all
from landfall.operators.joins import broadcast_join_daily, join_salting_hot_keys
from landfall.storage.scratch import Scratch

LOOKBACK_WEEKS = 4
PRIORS = {
    "publisher_lift": 1.0,
    "outbreak_lift": 3.0,
    "local_lift": 2.0,
    "typical_age": 7.0,
}
_PRIOR_READ_COUNT = 20
_PUBLISHER_PRIOR_READ_COUNT = 2


@dataclass(frozen=True)
class ReadingHabits:
    """Preference tables keyed by `week_start`; a missing row means the prior applies.

    `overall` holds `local_lift` and `typical_age`, the smoothed mean age in days of articles read.
    `topics` holds `outbreak_lift` per `age_group`, and `publishers` holds `publisher_lift` per
    `visa_category`.
    """

    overall: DataFrame
    topics: DataFrame
    publishers: DataFrame

    @classmethod
    def learn(
        cls,
        opens: DataFrame,
        travellers: DataFrame,
        articles: DataFrame,
        scratch: Scratch,
    ) -> "ReadingHabits":
        """Estimate lifts by comparing opened articles with those published in the same weeks."""
        traveller_reads = join_salting_hot_keys(
            scratch.keep(readings(opens)), travellers, [ARRIVAL_ID]
        )
        read = join_salting_hot_keys(
            scratch.keep(traveller_reads), articles, [ARTICLE_ID]
        )
        article_age = greatest(
            datediff("imm_arrival_date", "news_publish_time"), lit(0)
        )
        read, published = scratch.keep_all(
            [
                _explode_lookback_weeks(read, "opened_at")
                .withColumn("is_local", array_contains("states", col("state_code")))
                .groupBy(
                    *_ARTICLE_CLASS_KEYS,
                    "is_local",
                    "state_code",
                    "visa_category",
                    "age_group"
                )
                .agg(F.count("*").alias("readings"), F.sum(article_age).alias("days")),
                _explode_lookback_weeks(articles, "news_publish_time")
                .groupBy(*_ARTICLE_CLASS_KEYS, "states")
                .count(),
            ]
        )
        weekly_totals = published.groupBy("week_start").agg(
            F.sum("count").alias("total")
        )
        supply = broadcast_join_daily(
            published, weekly_totals, "week_start"
        ).withColumn("share", col("count") / col("total"))
        tables = [
            compute(read, supply)
            for compute in (
                _compute_global_habits,
                _compute_topic_lifts,
                _compute_publisher_lifts,
            )
        ]
        return cls(*scratch.keep_all(tables))


_ARTICLE_CLASS_KEYS = ["week_start", "publisher", "is_outbreak"]


def _explode_lookback_weeks(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Replicate each row for every `week_start` whose lookback window includes it."""
    week = trunc_to_week(col(timestamp_col).cast("date"))
    return df.withColumn("week_start", explode_following_weeks(week, LOOKBACK_WEEKS))


def _compute_global_habits(read: DataFrame, supply: DataFrame) -> DataFrame:
    supply_by_state = supply.withColumn("state_code", explode("states"))
    prior_days = _PRIOR_READ_COUNT * PRIORS["typical_age"]
    return (
        _with_supply_share(read, supply_by_state, "week_start", "state_code")
        .groupBy("week_start")
        .agg(
            greatest(_smoothed_lift("is_local", PRIORS["local_lift"]), lit(1)).alias(
                "local_lift"
            ),
            (
                (F.sum("days") + prior_days) / (F.sum("readings") + _PRIOR_READ_COUNT)
            ).alias("typical_age"),
        )
    )


def _compute_topic_lifts(read: DataFrame, supply: DataFrame) -> DataFrame:
    return (
        _with_supply_share(read, supply.filter("is_outbreak"), "week_start")
        .groupBy("week_start", "age_group")
        .agg(
            _smoothed_lift("is_outbreak", PRIORS["outbreak_lift"]).alias(
                "outbreak_lift"
            )
        )
    )


def _compute_publisher_lifts(read: DataFrame, supply: DataFrame) -> DataFrame:
    cohort_keys = ["week_start", "visa_category"]
    shares = supply.groupBy("week_start", "publisher").agg(
        F.sum("share").alias("share")
    )
    cohort_supply = read.select(cohort_keys).distinct().join(shares, "week_start")
    expected_reads = col("share") * F.sum("readings").over(
        Window.partitionBy(cohort_keys)
    )
    prior = _PUBLISHER_PRIOR_READ_COUNT
    return (
        union_all([read, cohort_supply])
        .groupBy(*cohort_keys, "publisher")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("readings", "share")))
        .withColumn(
            "publisher_lift", (col("readings") + prior) / (expected_reads + prior)
        )
        .drop("readings", "share")
    )


def _with_supply_share(read: DataFrame, supply: DataFrame, *keys: str) -> DataFrame:
    shares = supply.groupBy(*keys).agg(F.sum("share").alias("share"))
    return read.join(shares, list(keys), "left").fillna({"share": 0})


def _smoothed_lift(flag_col: str, prior: float) -> Column:
    """Return the ratio of a flag's observed to expected odds, smoothed towards the prior."""
    total = F.sum("readings")

    def log_odds(fraction: Column) -> Column:
        count = F.sum(col("readings") * fraction)
        return log((count + 0.5) / (total - count + 0.5))

    log_odds_ratio = log_odds(col(flag_col).cast("int")) - log_odds(col("share"))
    weight = total / (total + _PRIOR_READ_COUNT)
    return exp(weight * log_odds_ratio + (1 - weight) * log(lit(prior)))
