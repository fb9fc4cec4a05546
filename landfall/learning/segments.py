"""Cluster travellers into audience segments by age and length of stay.

Age and stay length are bounded integers, so any number of travellers reduces to at most
111 x 366 points. Spark counts the travellers per point, weighted k-means runs on those points with
several initializations in parallel, and the lowest-cost result is joined back.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, min_by, sequence, struct

from landfall.learning.stay_length import MAX_STAY_DAYS, valid_stay_days
from landfall.model.attributes import MAX_AGE, plausible_age
from landfall.model.star import open_star
from landfall.model.tables import ARRIVAL_ID
from landfall.operators.joins import join_lookup
from landfall.storage.scratch import materialize

_FEATURE_COLS = ["age", "stay_days"]
_GRID_BYTES = (MAX_AGE + 1) * (MAX_STAY_DAYS + 1) * 32
_MAX_ITERATIONS = 200


def cluster_points(points: DataFrame, segments: int, n_init: int = 16) -> DataFrame:
    """Assign a `segment` to each (`age`, `stay_days`) point, weighted by `count`.

    Age and log stay length are scaled to unit variance. Each initialization is seeded, so the
    result is deterministic.
    """

    def fit_kmeans(grid: pd.DataFrame) -> pd.DataFrame:
        grid = grid.sort_values(_FEATURE_COLS)
        weights = grid["count"].to_numpy() / grid["count"].sum()
        features = np.column_stack(
            [grid["age"], np.log1p(grid["stay_days"].to_numpy(float))]
        )
        has_variance = np.ptp(features, axis=0) > 0
        features = (features - weights @ features) * has_variance
        features /= np.where(has_variance, np.sqrt(weights @ features**2), 1)

        def squared_distances(centroids: np.ndarray) -> np.ndarray:
            return np.stack(
                [((features - centroid) ** 2) @ [1, 1] for centroid in centroids]
            )

        rng = np.random.default_rng(grid["start"].iloc[0])
        centroids = features[rng.choice(len(grid), 1, p=weights)]
        while len(centroids) < min(segments, len(grid)):
            costs = weights * squared_distances(centroids).min(axis=0)
            centroids = np.vstack(
                [centroids, features[rng.choice(len(grid), p=costs / costs.sum())]]
            )
        labels = squared_distances(centroids).argmin(axis=0)
        for _ in range(_MAX_ITERATIONS):
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ features / member_weights.sum(axis=1, keepdims=True)
            )
            labels, previous_labels = (
                squared_distances(centroids).argmin(axis=0),
                labels,
            )
            if (labels == previous_labels).all():
                break
        return grid.assign(
            segment=labels, cost=weights @ squared_distances(centroids).min(axis=0)
        )

    runs = points.withColumn("start", explode(sequence(lit(1), lit(n_init))))
    schema = "age int, stay_days int, count bigint, start int, segment int, cost double"
    return (
        runs.repartition(n_init, "start")
        .groupBy("start")
        .applyInPandas(fit_kmeans, schema)
        .groupBy(_FEATURE_COLS)
        .agg(min_by("segment", struct("cost", "start")).alias("segment"))
    )


def segment_travellers(travellers: DataFrame, segments: int = 6) -> DataFrame:
    """Assign a `segment` to each traveller with a plausible age and a stay of at most a year."""
    features = travellers.select(
        ARRIVAL_ID, plausible_age().alias("age"), valid_stay_days().alias("stay_days")
    ).dropna()
    features = materialize(features)
    clusters = cluster_points(features.groupBy(_FEATURE_COLS).count(), segments)
    segmented = join_lookup(features, clusters, _FEATURE_COLS, size_bytes=_GRID_BYTES)
    return segmented.select(ARRIVAL_ID, *_FEATURE_COLS, "segment")


def traveller_segments(spark: SparkSession, root: str, segments: int = 6) -> DataFrame:
    """Load travellers and group them into audience segments for messaging."""
    travellers = open_star(spark, root).travellers(
        "imm_arrival_date", "imm_departure_date"
    )
    return segment_travellers(travellers, segments)
