"""Connected components using partition-aware alternating star operations.

Every edge points from a node to a smaller one. Each iteration shuffles edges by their larger
endpoint and then by both endpoints; after each shuffle, tasks contract their edges into stars. The
iteration count is roughly logarithmic in the longest path (Kiveris et al., "Connected components
in MapReduce and beyond", 2014). Stars have two levels: a node points to the smallest member in its
own hash bucket, and only those local roots point to the centre, so a giant component is
distributed across all tasks (Park et al., "Partition aware connected component computation in
distributed systems", 2016).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from landfall.operators.batches import coalesce_batches, map_batches
from landfall.session import get_parallelism, tuned
from landfall.storage.scratch import Scratch, materialize

_EDGES_PER_TASK = 1_000_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Label each `node` in the two-column `edges` with its `component` (smallest reachable node).

    Edges with a null endpoint and nodes with only self-loops are excluded. The result is
    materialized in `scratch` if given; otherwise it lasts until the application ends.
    """
    spark, (src, dst), node_type = edges.sparkSession, edges.columns, edges.dtypes[0][1]
    link_schema = f"node {node_type}, parent {node_type}"
    labelled_schema = (
        f"{link_schema}, component {node_type}, at_home boolean, settled boolean"
    )
    endpoint_buckets = explode(array_distinct(array("node_bucket", "parent_bucket")))
    links = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    with Scratch(spark) as checkpoints:
        links = checkpoints.keep(links.filter("node != parent"))
        num_buckets = max(get_parallelism(spark), links.count() // _EDGES_PER_TASK)
        links = map_batches(
            _bucket_edges(links, num_buckets), _contract_local_edges, link_schema
        )
        with tuned(spark, {_INITIAL_PARTITIONS_KEY: str(num_buckets)}):
            while True:
                # Multiple tasks may link the same parents; the second merge deduplicates the edges.
                for _ in range(2):
                    by_node = _bucket_edges(links, num_buckets).repartition(
                        "node_bucket"
                    )
                    links = map_batches(by_node, _merge_parents, link_schema)
                by_endpoint = (
                    _bucket_edges(links, num_buckets)
                    .withColumn("home", endpoint_buckets)
                    .repartition("home")
                )
                links = checkpoints.keep(
                    map_batches(by_endpoint, _propagate_parents, labelled_schema)
                )
                if links.filter(~col("settled")).isEmpty():
                    break
        components = links.filter("at_home").select("node", "component")
        return scratch.keep(components) if scratch else materialize(components)


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges with a vectorized union-find and return each index's smallest connected index.

    `labels` is a previous result, or `arange(n)` on the first call.
    """
    while (differs := labels[src] != labels[dst]).any():
        src = labels[src[differs]]
        dst = labels[dst[differs]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _bucket_edges(edges: DataFrame, num_buckets: int) -> DataFrame:
    bucket_cols = {
        f"{endpoint}_bucket": pmod(xxhash64(endpoint), lit(num_buckets))
        for endpoint in ("node", "parent")
    }
    return (
        edges.filter("node != parent").select("node", "parent").withColumns(bucket_cols)
    )


class _StarForest:
    """Two-level stars with the input edges' connectivity. Nodes are indexed in sorted order."""

    def __init__(self, edges: pa.Table):
        endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        self.names = pc.unique(endpoints).sort()
        self.node, self.parent = np.split(
            pc.index_in(endpoints, self.names).to_numpy(), 2
        )
        indices = np.arange(len(self.names))
        self.centre = merge_labels(indices, self.node, self.parent)
        bucket = np.zeros_like(indices)
        bucket[self.node], bucket[self.parent] = (
            edges["node_bucket"],
            edges["parent_bucket"],
        )
        group_key = self.centre * (bucket.max() + 1) + bucket
        _, local_roots, group_ids = np.unique(
            group_key, return_index=True, return_inverse=True
        )
        self.above = np.where(
            local_roots[group_ids] == indices, self.centre, local_roots[group_ids]
        )

    def links(self, **extra_cols: object) -> pa.RecordBatch:
        return pa.record_batch(
            {"node": self.names, "parent": self.names.take(self.above), **extra_cols}
        )


def _contract_local_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _EDGES_PER_TASK):
        yield _StarForest(edges).links()


def _merge_parents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches):
        yield _StarForest(edges).links()


def _propagate_parents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relink a partition's own nodes and their children. Converged once no partition changes."""
    for edges in coalesce_batches(batches):
        forest = _StarForest(edges)
        owns_node, owns_parent = (
            edges["home"].to_numpy() == edges[bucket_col].to_numpy()
            for bucket_col in ("node_bucket", "parent_bucket")
        )
        is_local, is_child = np.zeros((2, len(forest.names)), bool)
        is_local[forest.node[owns_node]] = is_local[forest.parent[owns_parent]] = True
        is_child[forest.node[owns_parent]] = True
        converged = np.full(
            len(is_local), (forest.above[forest.node] == forest.parent).all()
        )
        component = forest.names.take(forest.centre)
        relinked = forest.links(
            component=component, at_home=is_local, settled=converged
        )
        yield relinked.filter(is_local | is_child)
