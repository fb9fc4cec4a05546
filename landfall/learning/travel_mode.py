"""Impute missing travel modes (air, sea or land) for use in spread reports."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    when,
    zeroifnull,
)

from landfall.functions.dates import date_literal
from landfall.learning.traits import trait_value, with_feature_parameters
from landfall.model.attributes import AIR, LAND, SEA
from landfall.model.star import open_star
from landfall.model.tables import ARRIVAL_ID
from landfall.storage.scratch import materialize

FEATURE_COLS = ["imm_port", "carrier"]
_SMOOTHING = 0.1


def with_carrier(arrivals: DataFrame) -> DataFrame:
    """Add `carrier`: whether an airline is set, plus the flight number ('#' if it has digits)."""
    airline = when(col("imm_airline") != "", "airline").otherwise("none")
    flight = col("imm_flight_no")
    return arrivals.withColumn(
        "carrier",
        concat_ws(" ", airline, when(flight.rlike("[0-9]"), "#").otherwise(flight)),
    )


@dataclass(frozen=True)
class ModeModel:
    """Naive Bayes classifier that predicts travel mode from port and carrier.

    `counts` holds traveller counts by mode for each feature value, `values` is the number of
    distinct feature values, and `travellers` holds the total for each observed mode.
    """

    counts: DataFrame
    values: int
    travellers: dict[int, int]

    @classmethod
    def fit(cls, arrivals: DataFrame) -> "ModeModel":
        """Fit on `FEATURE_COLS` and `imm_model`. With no training rows, predict air."""
        modes = AIR, SEA, LAND
        counts = materialize(
            arrivals.withColumn(
                "trait", explode(array(*map(trait_value, FEATURE_COLS)))
            )
            .groupBy("trait")
            .agg(
                *(
                    count_if(col("imm_model") == mode).alias(f"by_{mode}")
                    for mode in modes
                )
            )
        )
        n_values, *sums = counts.agg(
            count("*"), *(F.sum(f"by_{mode}") for mode in modes)
        ).first()
        mode_totals = {
            mode: total // len(FEATURE_COLS)
            for mode, total in zip(modes, sums)
            if total
        }
        return cls(counts, n_values, mode_totals or {AIR: 1})

    def predict(self, arrivals: DataFrame) -> DataFrame:
        """Add `predicted_mode` to arrivals with `FEATURE_COLS`, ignoring unseen feature values."""
        scored = arrivals.withColumns(
            {
                f"for_{mode}": lit(math.log(total))
                for mode, total in self.travellers.items()
            }
        )
        for feature in FEATURE_COLS:
            scored = with_feature_parameters(scored, feature, self.counts)
            for mode, total in self.travellers.items():
                likelihood = (col(f"by_{mode}") + _SMOOTHING) / (
                    total + _SMOOTHING * self.values
                )
                log_score = col(f"for_{mode}") + zeroifnull(log(likelihood))
                scored = scored.withColumn(f"for_{mode}", log_score)
            scored = scored.drop(*self.counts.columns)
        scores = [
            f"named_struct('score', for_{mode}, 'mode', {mode})"
            for mode in self.travellers
        ]
        best_mode = array_max(array(*map(expr, scores)))["mode"]
        return scored.select(*arrivals.columns, best_mode.alias("predicted_mode"))


def impute_modes(arrivals: DataFrame, train_before: date) -> DataFrame:
    """Train on arrivals with a known mode before `train_before`, and score all other arrivals."""
    is_before_cutoff = col("imm_arrival_date") < date_literal(train_before)
    is_training = (is_before_cutoff & col("imm_model").isin(AIR, SEA, LAND)).eqNullSafe(
        True
    )
    examples = materialize(
        with_carrier(arrivals.filter(isnotnull(ARRIVAL_ID))).select(
            ARRIVAL_ID, *FEATURE_COLS, "imm_model", is_training.alias("trains")
        )
    )
    model = ModeModel.fit(examples.filter("trains"))
    predictions = model.predict(examples.filter(~col("trains")))
    return predictions.select(ARRIVAL_ID, "imm_model", "predicted_mode")


def travel_mode_imputation(
    spark: SparkSession, root: str, train_before: date = date(2016, 10, 1)
) -> DataFrame:
    """Predict the most likely travel mode for every arrival not used for training."""
    return impute_modes(open_star(spark, root).arrivals(), train_before)
