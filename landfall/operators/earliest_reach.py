"""Earliest arrival times in a temporal graph, whose edges exist only on certain days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    date_add,
    isnotnull,
    least,
)

from landfall.functions.dates import date_literal
from landfall.operators.frames import union_all
from landfall.operators.joins import join_lookup, estimate_df_bytes
from landfall.storage.scratch import Scratch, materialize


def compute_earliest_arrival(
    nodes: DataFrame, edges: DataFrame, start_day: date
) -> DataFrame:
    """Return the earliest arrival date, `reached_on`, of each `node` reachable from each `start`.

    Every node is used as a start and reaches itself on `start_day`. An edge (`source`, `target`,
    `day`) can be traversed if its source was reached by that day, and arrives at its target the
    next day. Each iteration extends the pairs that improved in the previous one by a single edge.
    """
    start = date_literal(start_day)
    timetable = (
        edges.filter(col("day") >= start).select("source", "target", "day").distinct()
    )
    next_departure = array_min(F.filter("days", lambda day: day >= col("day")))
    with Scratch(nodes.sparkSession) as scratch:
        # Each route's days are collected into one array, bounded by the number of calendar days.
        by_route = timetable.groupBy(col("source").alias("node"), "target")
        routes = scratch.keep(by_route.agg(collect_list("day").alias("days")))
        routes_bytes = estimate_df_bytes(routes)
        reached = frontier = nodes.select(
            col("node").alias("start"), "node", start.alias("day")
        )
        while not frontier.isEmpty():
            candidates = join_lookup(
                frontier, routes, ["node"], size_bytes=routes_bytes
            ).select(
                "start",
                col("target").alias("node"),
                date_add(next_departure, 1).alias("offer"),
            )
            earliest = scratch.keep(
                union_all([reached, candidates])
                .groupBy("start", "node")
                .agg(F.min("day").alias("before"), F.min("offer").alias("offer"))
                .withColumn("day", least("before", "offer"))
                .filter(isnotnull("day"))
            )
            reached = earliest.select("start", "node", "day")
            frontier = earliest.filter(~col("day").eqNullSafe(col("before")))
        return materialize(reached.withColumnRenamed("day", "reached_on"))
