"""Weighted PageRank implemented with joins.

Teleportation and dangling-node mass are routed through a virtual relay node linked to every other
node. Each iteration is then a single join that reads the scores once, so several iterations can be
chained between checkpoints. The real nodes' stationary scores keep their proportions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, struct, when

from landfall.operators.frames import union_all
from landfall.operators.joins import (
    join_lookup,
    join_salting_hot_keys,
    estimate_df_bytes,
)
from landfall.storage.scratch import Scratch, materialize

_CHECKPOINT_INTERVAL = 6
_MAX_RELAY_FRACTION = 0.99


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the `score` of each `node` from distinct (`source`, `target`, `weight`) edges.

    A node distributes its score in proportion to its outgoing edge weights, or uniformly to all
    nodes if it has none. Iteration stops when the L1 change in scores is below `tolerance`.
    """
    with Scratch(nodes.sparkSession) as scratch:
        edges = scratch.keep(edges)
        totals = F.sum("weight").alias("out"), count("*").alias("links")
        outgoing = edges.groupBy("source").agg(*totals)
        nodes = scratch.keep(nodes.toDF("source").join(outgoing, "source", "left"))
        num_nodes, num_non_dangling = nodes.agg(
            greatest(count("*"), lit(1)), count("out")
        ).first()
        # The relay retains the fraction it would receive from uniform scores, so its own score
        # converges immediately instead of oscillating.
        relay_fraction = min(
            1 - damping * num_non_dangling / num_nodes, _MAX_RELAY_FRACTION
        )
        transitions = scratch.keep(
            _build_transitions(nodes, num_nodes, edges, damping, relay_fraction).hint(
                "rebalance"
            )
        )
        initial_score = when(col("source.is_relay"), relay_fraction).otherwise(
            (1 - relay_fraction) / num_nodes
        )
        scores = scratch.keep(
            transitions.select("source", initial_score.alias("score")).distinct()
        )
        scores_bytes = estimate_df_bytes(scores)
        # Each iteration shrinks the error by the damping factor, which bounds the iteration count.
        for _ in range(
            math.ceil(math.log(tolerance / 2, damping) / _CHECKPOINT_INTERVAL)
        ):
            negated_previous = scores.withColumn("score", -col("score"))
            for _ in range(_CHECKPOINT_INTERVAL):
                scores = (
                    join_lookup(
                        transitions, scores, ["source"], size_bytes=scores_bytes
                    )
                    .groupBy(col("target").alias("source"))
                    .agg(F.sum(col("score") * col("share")).alias("score"))
                )
            scores = scratch.keep(scores)
            deltas = (
                scores.union(negated_previous)
                .groupBy("source")
                .agg(F.abs(F.sum("score")).alias("by"))
            )
            if (deltas.agg(F.sum("by")).first()[0] or 0) < tolerance:
                break
        node_scores = scores.filter(~col("source.is_relay"))
        normalized_score = col("score") / node_scores.agg(F.sum("score")).scalar()
        return materialize(
            node_scores.select("source.node", normalized_score.alias("score"))
        )


def _build_transitions(
    nodes: DataFrame,
    num_nodes: int,
    edges: DataFrame,
    damping: float,
    relay_fraction: float,
) -> DataFrame:
    """Build transition probabilities (`share`) from `source` to `target`, including the relay."""

    def make_vertex(node: Column, is_relay: bool = False) -> Column:
        return struct(lit(is_relay).alias("is_relay"), node.alias("node"))

    source = make_vertex(col("source"))
    relay = make_vertex(lit(None).cast(nodes.schema["source"].dataType), is_relay=True)
    weighted = join_salting_hot_keys(edges, nodes, ["source"], size="links")
    transitions = [
        weighted.select(
            source, make_vertex(col("target")), damping * col("weight") / col("out")
        ),
        nodes.select(source, relay, when(isnull("out"), 1.0).otherwise(1 - damping)),
        nodes.select(relay, source, lit((1 - relay_fraction) / num_nodes)),
        nodes.limit(1).select(relay, relay, lit(relay_fraction)),
    ]
    return union_all(df.toDF("source", "target", "share") for df in transitions)
