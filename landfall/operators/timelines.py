"""Cumulative daily metrics and as-of lookups against them.

A range or as-of join on dates becomes an equi-join against a table with one row per day, which
avoids joining each row to all preceding events.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, trunc, when

from landfall.functions.dates import date_literal
from landfall.operators.frames import union_all
from landfall.operators.joins import join_lookup, estimate_row_bytes


@dataclass(frozen=True)
class Timeline:
    """Metrics for every `day` of the `years` with events, and for 1 January of the years between.

    An outlier date in year 1 or 9999 therefore adds thousands of rows, not millions.
    """

    days: DataFrame
    years: list[int]
    size_bytes: int

    def as_of(self, df: DataFrame, day: Column, **metrics: Column) -> DataFrame:
        """Add the named metrics as of `day`, or nulls if `day` is null or precedes all events."""
        last_day = date_literal(date(self.years[-1], 12, 31))
        lookup_day = (
            when(F.year(day).isin(self.years), day)
            .when(day > last_day, last_day)
            .otherwise(trunc(day, "year"))
        )
        lookup = self.days.select(
            col("day").alias("_day"),
            *[value.alias(name) for name, value in metrics.items()]
        )
        keyed_df = df.withColumn("_day", lookup_day)
        return join_lookup(keyed_df, lookup, ["_day"], "left", self.size_bytes).drop(
            "_day"
        )


def build_cumulative_timeline(
    events: DataFrame, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> Timeline:
    """Compute running aggregates such as `sum` or `max` over events with a non-null `day`.

    `agg_funcs` maps each column to its aggregate function. Windows are partitioned by year, and
    each year's total is carried forward to the first day of every later year. `events` is read
    more than once.
    """
    year = F.year("day")
    years, max_row_bytes = events.agg(
        collect_set(year), F.max(estimate_row_bytes(events))
    ).first()
    years = sorted(years) or [date.min.year]
    totals = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    years_df = events.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(years)).alias("year")
    )
    calendar = years_df.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
    )
    carried_forward = (
        events.filter(year < years[-1])
        .groupBy(year.alias("year"))
        .agg(*totals)
        .withColumn("year", explode(sequence(col("year") + 1, lit(years[-1]))))
        .selectExpr("make_date(year, 1, 1) AS day", *agg_funcs)
    )
    daily = union_all(
        [events.select("day", *agg_funcs), carried_forward, calendar]
    ).groupBy("day")
    ytd_window = Window.partitionBy(year).orderBy("day")
    running_aggs = [
        agg_func(name).over(ytd_window).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    row_count = 366 * len(years) + years[-1] - years[0]
    return Timeline(
        daily.agg(*totals).select("day", *running_aggs),
        years,
        row_count * (max_row_bytes or 0),
    )
