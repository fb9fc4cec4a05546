"""Test embedding groups against brute-force cosine similarity, and collision count calibration."""

import math

import numpy as np
import pytest

from landfall.llm.collisions import CollisionSearch
from landfall.llm.embeddings import group_similar_embeddings
from landfall.llm.queries import near_duplicate_embeddings
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows, query_tables, collect_sorted_rows
from tests.support.plans import assert_plans_scale, written_frames

COLUMNS = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_cosine_groups(rows):
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    group_ids = ids
    while (
        (next_ids := np.where(adjacency, group_ids, ids.max()).min(axis=1)) != group_ids
    ).any():
        group_ids = next_ids
    return list(zip(ids, adjacency.sum(axis=1) - 1, group_ids, group_ids == ids))


def test_groups_match_brute_force_with_small_cells_and_tiles(spread_spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((60, 24)))
    chain = [base[:1]]
    for _ in range(20):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.95))
    cluster = generate_vectors_at_cosine(rng, np.repeat(base[1:2], 150, axis=0), 0.97)
    near, far = (
        generate_vectors_at_cosine(rng, base[2:32], cosine)
        for cosine in (0.9301, 0.9299)
    )
    vectors = np.vstack(
        [base, *chain, cluster, cluster[:5], 3 * cluster[:5], near, far]
    )
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate(rng.permutation(vectors))
    ]
    rows += [(1000 + n, vector.tolist(), 1) for n, vector in enumerate(cluster[:9])]
    with written_frames() as written:
        df = spread_spark.createDataFrame(rows, COLUMNS).coalesce(2)
        groups = group_similar_embeddings(df, CollisionSearch(cell_rows=40))
    assert collect_sorted_rows(groups) == brute_force_cosine_groups(rows)
    assert_plans_scale(*written)


def test_groups_match_brute_force_on_sample_data(spark, sample_root):
    rows = query_tables(sample_root, "FROM embeddings").fetchall()
    assert collect_sorted_rows(
        near_duplicate_embeddings(spark, sample_root)
    ) == brute_force_cosine_groups(rows)


def test_search_meets_target_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    search = CollisionSearch(recall=0.95)
    queries = normalize_vectors(rng.standard_normal((2000, 64)))
    neighbours = generate_vectors_at_cosine(rng, queries, search.threshold)
    candidates = dict(search.candidates(queries, neighbours))
    shares_cell = (search.cells(queries, 8) == search.cells(neighbours, 8)).any(axis=1)
    hits = [
        query in candidates.get(query, ()) and shares_cell[query]
        for query in range(2000)
    ]
    assert search.recall <= np.mean(hits) < 1
    assert sum(map(len, candidates.values())) < 2 * len(queries)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    rows += [(None, [1.0, 1.0], 0)]
    similar_rows = [
        (30, [1e200, 1e200], 0),
        (31, [1e-200, 1e-200], 0),
        (31, [1e-200, 1e-200], 0),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows + similar_rows, COLUMNS).coalesce(2)
    )
    expected = [(row[0], 0, row[0], True) for row in rows]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert_same_rows(group_similar_embeddings(df).collect(), expected)


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert group_similar_embeddings(spark.createDataFrame([], COLUMNS)).isEmpty()
    with pytest.raises(ValueError):
        CollisionSearch(recall=1)
