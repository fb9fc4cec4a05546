"""Find near-duplicate embeddings per label using collision counting and exact cosine similarity.

Identical vectors are deduplicated before the search. A collision window covers a fixed fraction of
all vectors, so counting over a whole label would be quadratic. Large labels are therefore hashed
into buckets (`cell`) by random hyperplanes, in several hash tables (`cutting`), and collisions are
counted within each bucket. Oversized buckets are split into tiles of bounded size. A pair is
verified only in the first hash table where it shares a bucket, and each tile returns link counts
and a spanning forest instead of every pair.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from landfall.llm.collisions import CollisionSearch
from landfall.operators.batches import map_batches
from landfall.operators.components import connected_components, merge_labels
from landfall.operators.joins import join_group_aggregates, join_salting_hot_keys
from landfall.session import get_parallelism
from landfall.storage.scratch import Scratch, materialize

_GROUP_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_GROUP_KEYS, "cutting", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low_block", "high_block"]


def group_similar_embeddings(
    vectors: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Group near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they share a `label` and the cosine similarity of their `embedding`, in
    double precision, is greater than or equal to the search threshold. `n_links` counts the other
    directly linked rows, `component_id` is the smallest id in the connected component, and `kept`
    marks the row with that id.

    A row has no links if its id or label is null, or its vector is null, empty, all zeros, or
    contains a null or non-finite value. Vectors of different lengths are never linked. Duplicate
    rows are linked to each other and are all returned. Other columns are ignored, and empty input
    produces no rows.
    """
    is_valid = (
        _is_finite_nonzero(col("embedding")) & isnotnull("label") & isnotnull("vec_id")
    )
    # Two hashes form a 128-bit surrogate key, used wherever the label and vector are not needed.
    key = struct(
        *(xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )
    keyed = vectors.select(
        "vec_id", "label", "embedding", when(is_valid, key).alias("key")
    )
    with Scratch(vectors.sparkSession) as scratch:
        deduplicated = scratch.keep(
            keyed.filter(isnotnull("key"))
            .groupBy("key", "label", "embedding", size("embedding").alias("dimensions"))
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        tiles = _assign_tiles(
            _assign_cells(deduplicated, search, scratch), search, scratch
        )
        links = scratch.keep(_search_tiles(tiles, search))
        vector_stats = (
            deduplicated.select("key", "node", "copies")
            .join(
                links.groupBy("key").agg(F.sum("partners").alias("partners")),
                "key",
                "left",
            )
            .join(
                connected_components(links.select("node", "parent"), scratch),
                "node",
                "left",
            )
        )
        component = coalesce("component", "node", "vec_id")
        return materialize(
            join_salting_hot_keys(
                keyed.select("vec_id", "key"),
                vector_stats,
                ["key"],
                "left",
                size="copies",
            ).select(
                "vec_id",
                (zeroifnull("partners") + zeroifnull(col("copies") - 1)).alias(
                    "n_links"
                ),
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    return forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )


def _assign_cells(
    vectors: DataFrame, search: CollisionSearch, scratch: Scratch
) -> DataFrame:
    """Return one row per vector and hash table (`cutting`), with its LSH bucket (`cell`)."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimensions"].to_numpy()
            bits = batch["bits"].to_numpy()
            for n_dims, n_bits in set(zip(dimensions.tolist(), bits.tolist())):
                group = batch.filter((dimensions == n_dims) & (bits == n_bits))
                buckets = search.cells(_normalize_vectors(group["embedding"]), n_bits)
                yield group.append_column("cells", pa.array(list(buckets)))

    group_sizes = scratch.keep(vectors.groupBy(_GROUP_KEYS).count())
    bits = greatest(ceil(log2(col("count") / search.cell_rows)), lit(0))
    df = join_group_aggregates(vectors, group_sizes, _GROUP_KEYS, "inner", size="count")
    df = df.select(*vectors.columns, bits.alias("bits"))
    schema = StructType([*df.schema, StructField("cells", ArrayType(LongType()))])
    buckets = posexplode("cells").alias("cutting", "cell")
    return scratch.keep(map_batches(df, hash_batches, schema)).select(
        *df.columns, buckets
    )


def _assign_tiles(
    bucketed: DataFrame, search: CollisionSearch, scratch: Scratch
) -> DataFrame:
    """Hash-partition oversized buckets into blocks and create one tile per pair of blocks."""
    bucket_sizes = bucketed.groupBy(_CELL_KEYS).count()
    oversized = scratch.keep(bucket_sizes.filter(col("count") > 2 * search.cell_rows))
    n_blocks = coalesce(ceil(col("count") / search.cell_rows), lit(1))
    return (
        join_group_aggregates(bucketed, oversized, _CELL_KEYS, "left", size="count")
        .withColumn("block", pmod("key.a", n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("count", "other")
    )


def _search_tiles(tiles: DataFrame, search: CollisionSearch) -> DataFrame:
    dtypes = dict(tiles.dtypes)
    schema = f"key {dtypes['key']}, node {dtypes['node']}, parent {dtypes['node']}, partners long"
    partitioned = tiles.repartition(get_parallelism(tiles.sparkSession), *_TILE_KEYS)
    return partitioned.groupBy(_TILE_KEYS).applyInArrow(
        lambda tile: _link_tile(tile, search), schema
    )


def _link_tile(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    """Return the linked row count and spanning forest edge for each linked vector in a tile."""
    bits, table_idx, low, high = (
        tile[name][0].as_py() for name in ("bits", "cutting", *_TILE_KEYS[-2:])
    )
    vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    copies = tile["copies"].to_numpy()
    earlier_buckets = search.cells(vectors, bits)[:, :table_idx]
    queries, targets = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for query_idx, candidates in search.candidates(
        vectors[queries], None if low == high else vectors[targets]
    ):
        row_idx = queries[query_idx]
        candidates = targets[candidates]
        unseen = candidates[
            (earlier_buckets[candidates] != earlier_buckets[row_idx]).all(axis=1)
        ]
        linked = unseen[
            np.einsum("vd,d->v", vectors[unseen], vectors[row_idx]) >= search.threshold
        ]
        link_counts[row_idx] += copies[linked].sum()
        link_counts[linked] += copies[row_idx]
        labels = merge_labels(labels, np.full_like(linked, row_idx), linked)
    nodes = tile["node"]
    result = {
        "key": tile["key"],
        "node": nodes,
        "parent": nodes.take(labels),
        "partners": link_counts,
    }
    return pa.table(result).filter(link_counts > 0)


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
