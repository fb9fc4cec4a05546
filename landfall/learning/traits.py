"""Helpers for categorical models that store parameters in tables to support any cardinality.

Travellers are first counted by feature value, the parameters are aggregated from those counts, and
rows are scored by joining to the parameters. Null is treated as its own category.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from landfall.operators.joins import join_lookup


def trait_value(name: str) -> Column:
    """Encode a feature as the join key `trait`, e.g. 'visa=B2', or just its name if null."""
    return concat_ws("=", lit(name), col(name).cast("string")).alias("trait")


def with_feature_parameters(
    df: DataFrame, name: str, parameters: DataFrame
) -> DataFrame:
    """Left join the model parameters for feature `name`; unseen values get nulls."""
    return join_lookup(
        df.select("*", trait_value(name)), parameters, ["trait"], "left"
    ).drop("trait")
