"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from landfall.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    group_by_simhash,
)
from landfall.operators import joins
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import assert_plans_scale, written_frames


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    nodes = [(doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(nodes, 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in fingerprints}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, f"{bits:016x}", component_ids[doc_id]) for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize(
    "text", ["", "A", "a b", "a b c", "a b c d", "a a a a b", "É é\x0bÉ x"]
)
def test_fingerprint_matches_reference_for_short_texts_and_tied_bits(text):
    assert fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_groups_near_duplicates_and_edge_case_documents(spark):
    text = generate_random_text(1, 2000)
    rows = [
        (3, text),
        (2, text.upper()),
        (1, text + " and more"),
        (4, generate_random_text(4)),
        *EDGE_CASE_DOCUMENTS,
    ]
    with written_frames() as written_dfs:
        groups = group_by_simhash(
            with_conflicting_columns(documents(spark, rows))
        ).collect()
    assert_same_rows(
        groups, reference_groups([(i, reference_fingerprint(text)) for i, text in rows])
    )
    component_ids = {row.doc_id: row.component_id for row in groups}
    assert [component_ids[i] for i in (1, 2, 3, 4, 902, 903)] == [1, 1, 1, 4, 901, 901]
    assert_plans_scale(*written_dfs)


@pytest.mark.parametrize(("distance", "broadcast_limit"), [(3, 2**20), (6, 0)])
def test_splitting_every_bucket_preserves_all_matches(
    spread_spark, monkeypatch, distance, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng, fingerprints = random.Random(0), []
    for num_flips in (distance, distance + 1):
        for byte_positions in combinations(range(8), num_flips):
            bits = rng.getrandbits(64)
            fingerprints += [
                bits,
                bits ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_positions),
            ]
    fingerprints += [
        fingerprints[0] ^ sum(1 << 3 * i for i in rng.sample(range(21), 6))
        for _ in range(200)
    ]
    rng.shuffle(fingerprints)
    signed_rows = [
        (doc_id, (bits + 2**63) % 2**64 - 2**63)
        for doc_id, bits in enumerate(fingerprints)
    ]
    fingerprints_df = spread_spark.createDataFrame(
        signed_rows, "doc_id long, bits long"
    ).coalesce(2)
    groups_df = group_fingerprints(fingerprints_df, distance, longest_list=1)
    assert collect_sorted_rows(groups_df) == reference_groups(
        list(enumerate(fingerprints)), distance
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (2, generate_random_text(1)),
        (1, generate_random_text(1)),
        (1, generate_random_text(1)),
        (3, generate_random_text(3)),
        (4, None),
        (None, generate_random_text(5)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, generate_random_text(1)),
        (3, generate_random_text(3)),
        (4, None),
    ]


def test_handles_empty_table_and_rejects_invalid_distance(spark):
    assert group_by_simhash(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        group_by_simhash(documents(spark, []), max_distance=8)
