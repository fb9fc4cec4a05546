"""Predict length of stay, so that messages reach travellers before they depart."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from landfall.functions.dates import date_literal
from landfall.learning.traits import trait_value, with_feature_parameters
from landfall.model.attributes import age_band, stay_days
from landfall.model.star import open_star
from landfall.model.tables import ARRIVAL_ID
from landfall.storage.scratch import Scratch, materialize

MAX_STAY_DAYS = 365
FEATURE_COLS = ["imm_visatype", "imm_visa", "imm_model", "imm_cntyl", "age_band"]
_DEFAULT_STAY_DAYS = 7.0
_PRIOR_TRAVELLER_COUNT = 10


def valid_stay_days() -> Column:
    """Return the stay length in days if it is between 0 and 365, otherwise null."""
    return when(stay_days().between(0, MAX_STAY_DAYS), stay_days())


@dataclass(frozen=True)
class StayModel:
    """Additive model of log stay length: a mean plus visa, travel mode, origin and age effects.

    Stay lengths are skewed and the effects are multiplicative, so the mean in log space
    approximates the median stay, which minimizes absolute error. Each feature is fitted to the
    residuals of the previous ones, and the effects of rare values are shrunk towards zero.
    """

    mean: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, travellers: DataFrame) -> "StayModel":
        """Fit on `FEATURE_COLS` and `stay_days`. With no training rows, predict one week."""
        count = F.sum("travellers")
        residual_sum = F.sum(col("left") * col("travellers"))
        with Scratch(travellers.sparkSession) as scratch:
            groups = scratch.keep(
                travellers.groupBy(FEATURE_COLS).agg(
                    F.count("*").alias("travellers"),
                    avg(log1p("stay_days")).alias("left"),
                )
            )
            mean = groups.agg(residual_sum / count).first()[0]
            if mean is None:
                return cls(math.log1p(_DEFAULT_STAY_DAYS), {})
            groups, effects = groups.withColumn("left", col("left") - mean), {}
            effect = (residual_sum / (count + _PRIOR_TRAVELLER_COUNT)).alias("effect")
            for feature in FEATURE_COLS:
                effects[feature] = materialize(
                    groups.groupBy(trait_value(feature)).agg(effect)
                )
                groups = with_feature_parameters(groups, feature, effects[feature])
                groups = groups.withColumn("left", col("left") - col("effect")).drop(
                    "effect"
                )
            return cls(mean, effects)

    def predict(self, travellers: DataFrame) -> DataFrame:
        """Add `predicted_days`, clamped to [0, 365], to travellers with `FEATURE_COLS`."""
        scored = travellers.withColumn("sum", lit(self.mean))
        for feature, effects in self.effects.items():
            scored = with_feature_parameters(scored, feature, effects)
            scored = scored.withColumn("sum", col("sum") + zeroifnull("effect")).drop(
                "effect"
            )
        days = least(greatest(expm1("sum"), lit(0)), lit(MAX_STAY_DAYS))
        return scored.select(*travellers.columns, days.alias("predicted_days"))


def predict_stays(travellers: DataFrame, train_before: date) -> DataFrame:
    """Train on valid stays that begin before `train_before`, and score all other dated arrivals."""
    is_before_cutoff = col("imm_arrival_date") < date_literal(train_before)
    examples = materialize(
        travellers.filter(isnotnull("imm_arrival_date"))
        .withColumns({"age_band": age_band(), "stay_days": valid_stay_days()})
        .withColumn("trains", is_before_cutoff & isnotnull("stay_days"))
        .select(ARRIVAL_ID, *FEATURE_COLS, "stay_days", "trains")
    )
    model = StayModel.fit(examples.filter("trains"))
    predictions = model.predict(examples.filter(~col("trains")))
    return predictions.select(ARRIVAL_ID, "stay_days", "predicted_days")


def stay_length_model(
    spark: SparkSession, root: str, train_before: date = date(2016, 10, 1)
) -> DataFrame:
    """Predict stays for arrivals on or after `train_before` or without a valid departure date."""
    travellers = open_star(spark, root).travellers(
        "imm_cntyl", "imm_visa", "imm_arrival_date", "imm_departure_date", "imm_model"
    )
    return predict_stays(travellers, train_before)
