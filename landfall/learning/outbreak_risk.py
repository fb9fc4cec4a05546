"""Week-ahead case forecasts by state, from case history, travel, city populations and local news.

A state's cases are predicted as a weighted sum of the features in `FEATURE_PRIORS`, lagged by one
week. The weights are refitted for each week on all preceding weeks, so every prediction is
out-of-sample. When few or no cases have been reported, the prior weights dominate.
"""

from datetime import MAXYEAR
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    flatten,
    isnotnull,
    last,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    unix_date,
    when,
    year,
    zeroifnull,
)

from landfall.analytics.imported_cases import imported_cases
from landfall.analytics.mentions import merge_news_feeds, find_state_mentions
from landfall.analytics.spread import filter_interstate_arrivals
from landfall.analytics.visitors import per_100k_residents, aggregate_state_demographics
from landfall.functions.dates import trunc_to_week
from landfall.functions.text import OUTBREAK_PATTERN_ANY_CASE
from landfall.model.attributes import is_outbreak_news
from landfall.model.star import Star, open_star
from landfall.operators.frames import union_all
from landfall.operators.joins import broadcast_join_daily
from landfall.plans.weekly_cases import open_weekly_cases
from landfall.sources.deliveries import Deliveries
from landfall.storage.scratch import materialize, materialize_all

# Prior weight of each feature: the expected cases per unit before any have been reported.
FEATURE_PRIORS = {
    "recent_cases": 0.5,
    # Visitors weighted by the incidence in their origin, and in the state they entered through.
    "imported_cases": 1.0,
    "relayed_cases": 1.0,
    "visitors": 0.01,
    # Count of outbreak articles mentioning the state or its cities, and that count times population.
    "outbreak_articles": 1.0,
    "articles_by_population": 1.0,
    "million_residents": 0.0,
}
# Strength of the prior, as a number of pseudo-observations.
_PRIOR_WEEKS = 5
_FIT_ITERATIONS = 200
_STATE_WEEK_KEYS = ["week_start", "state_code"]


def build_weekly_features(star: Star, news: DataFrame, cases: DataFrame) -> DataFrame:
    """Build one-week-lagged features and `observed_cases` for every listed state and week.

    Weeks are contiguous within each year that has events.
    """
    columns = "imm_cntyl", "imm_port", "imm_arrival_date", "imm_model", "imm_address"
    arrivals, cases, residents = materialize_all(
        [
            star.arrivals(*columns).filter(isnotnull("imm_arrival_date")),
            cases,
            aggregate_state_demographics(star.demographics())
            .filter("residents > 0")
            .drop("median_age"),
        ]
    )
    state_cases = cases.filter(col("area_kind") == "state").select(
        "week_start", col("area_code").alias("state_code"), "new_cases"
    )
    outbreak_news = find_state_mentions(
        news.filter(is_outbreak_news(OUTBREAK_PATTERN_ANY_CASE)), star
    )
    events = [
        state_cases.withColumnRenamed("new_cases", "recent_cases"),
        imported_cases(arrivals, cases, star.labels).selectExpr(
            *_STATE_WEEK_KEYS,
            "expected_cases AS imported_cases",
            "travellers AS visitors",
        ),
        _estimate_relayed_cases(
            arrivals, state_cases.join(residents, "state_code"), star
        ),
        outbreak_news.select(
            trunc_to_week("news_publish_time").alias("week_start"),
            "state_code",
            lit(1).alias("outbreak_articles"),
        ),
    ]
    lagged_events = union_all(events).withColumn(
        "week_start", date_add("week_start", 7)
    )
    lagged_events = materialize(lagged_events.filter(year("week_start") <= MAXYEAR))
    observed = state_cases.withColumnRenamed("new_cases", "observed_cases")
    sum_cols = ["imported_cases", "relayed_cases", "visitors", "outbreak_articles"]
    forward_filled_cases = last("recent_cases", True).over(
        Window.partitionBy("state_code").orderBy("week_start")
    )
    population_millions = zeroifnull("residents") / 1e6
    return (
        union_all(
            [_build_state_week_grid(lagged_events, star), lagged_events, observed]
        )
        .groupBy(_STATE_WEEK_KEYS)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in sum_cols),
            *(
                F.max(name).alias(name)
                for name in ("recent_cases", "observed_cases", "is_listed")
            ),
            F.max("gateway")["from_state"].alias("main_gateway_state"),
        )
        .filter("is_listed")
        .join(residents, "state_code", "left")
        .withColumn("recent_cases", zeroifnull(forward_filled_cases))
        .withColumn("million_residents", population_millions)
        .withColumn(
            "articles_by_population", population_millions * col("outbreak_articles")
        )
    )


def fit_weekly_weights(features: DataFrame) -> DataFrame:
    """Fit `weight_of_<feature>` columns for each `week_start` on all preceding weeks.

    Spark aggregates each week into the Gram matrix needed for least squares. Fitting on the driver
    is safe because the number of weeks is bounded and there is only one unknown per feature.
    """
    terms = [
        col(name).cast("double") for name in (*FEATURE_PRIORS, "observed_cases")
    ] + [lit(1.0)]
    is_observed = isnotnull("observed_cases")
    product_sums = [
        F.sum(when(is_observed, a * b).otherwise(0)) for a, b in product(terms, terms)
    ]
    weekly_stats = (
        features.groupBy("week_start").agg(array(product_sums).alias("sums")).toArrow()
    )
    weekly_stats = weekly_stats.sort_by("week_start")
    gram_matrices = np.array(weekly_stats["sums"].to_pylist()).reshape(
        -1, len(terms), len(terms)
    )
    weights = _fit_nonnegative_ridge(
        np.concatenate([np.zeros_like(gram_matrices[:1]), gram_matrices[:-1]]).cumsum(
            axis=0
        )
    )
    weight_cols = {
        f"weight_of_{name}": column for name, column in zip(FEATURE_PRIORS, weights.T)
    }
    return features.sparkSession.createDataFrame(
        pa.table({"week_start": weekly_stats[0], **weight_cols})
    )


def predict_spread(star: Star, news: DataFrame, cases: DataFrame) -> DataFrame:
    """Return `predicted_cases` and `risk_rank` by state and week, with the main features.

    `risk` is the prediction per 100,000 residents of the state's cities, or null if the population
    is unknown. `observed_cases` holds the week's reported cases, for evaluating the prediction.
    """
    features = materialize(build_weekly_features(star, news, cases))
    prediction = sum(col(name) * col(f"weight_of_{name}") for name in FEATURE_PRIORS)
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("predicted_cases"), "state_code"
    )
    return (
        broadcast_join_daily(features, fit_weekly_weights(features), "week_start")
        .withColumn("predicted_cases", prediction)
        .select(
            *_STATE_WEEK_KEYS,
            row_number().over(rank_window).alias("risk_rank"),
            "predicted_cases",
            per_100k_residents(col("predicted_cases")).alias("risk"),
            *("recent_cases", "imported_cases", "visitors", "outbreak_articles"),
            "main_gateway_state",
            "observed_cases",
        )
    )


def outbreak_spread_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Rank all states by predicted cases for each week, up to one week past the end of the data."""
    star = open_star(spark, root)
    local_articles = Deliveries(spark, root).table_or_empty("local_articles")
    return predict_spread(
        star, merge_news_feeds(star, local_articles), open_weekly_cases(spark, root)
    )


def _estimate_relayed_cases(
    arrivals: DataFrame, state_cases: DataFrame, star: Star
) -> DataFrame:
    """Estimate weekly cases carried from each port-of-entry state to each destination state."""
    gateway_cases = state_cases.withColumnRenamed("state_code", "from_state")
    return (
        filter_interstate_arrivals(arrivals, star.labels)
        .groupBy(
            trunc_to_week("imm_arrival_date").alias("week_start"),
            "from_state",
            "to_state",
        )
        .count()
        .join(gateway_cases, ["week_start", "from_state"], "left")
        .select(
            "week_start",
            col("to_state").alias("state_code"),
            (col("count") / col("residents") * col("new_cases")).alias("relayed_cases"),
            struct("count", "from_state").alias("gateway"),
        )
    )


def _build_state_week_grid(events: DataFrame, star: Star) -> DataFrame:
    def generate_weeks(start: Column, end: Column) -> Column:
        epoch_days = sequence(unix_date(start), unix_date(end), lit(7))
        return transform(epoch_days, lambda day: date_from_unix_date(day))

    week_range = generate_weeks(F.min("week_start"), F.max("week_start")).alias("weeks")
    weeks_by_year = events.groupBy(year("week_start")).agg(week_range)
    weeks = weeks_by_year.agg(flatten(collect_list("weeks"))).scalar()
    states = star.labels.state_codes().withColumns(
        {"is_listed": lit(True), "week_start": weeks}
    )
    return states.withColumn("week_start", explode("week_start"))


def _fit_nonnegative_ridge(gram_matrices: np.ndarray) -> np.ndarray:
    """Fit non-negative ridge weights per week by coordinate descent, shrinking towards the priors."""
    num_features = len(FEATURE_PRIORS)
    prior = np.array(list(FEATURE_PRIORS.values()))
    xtx = gram_matrices[:, :num_features, :num_features]
    xty = gram_matrices[:, :num_features, num_features]
    xtx_diag = np.einsum("wcc->wc", xtx)
    num_observations = gram_matrices[:, -1, -1:]
    penalty = np.where(
        xtx_diag > 0, _PRIOR_WEEKS * xtx_diag / np.maximum(num_observations, 1), 1
    )
    weights = np.tile(prior, (len(gram_matrices), 1))
    for _, j in product(range(_FIT_ITERATIONS), range(num_features)):
        neg_gradient = xty[:, j] - (xtx[:, j] * weights).sum(axis=1)
        neg_gradient += penalty[:, j] * (prior[j] - weights[:, j])
        step = neg_gradient / (xtx_diag[:, j] + penalty[:, j])
        weights[:, j] = np.maximum(weights[:, j] + step, 0)
    return weights
