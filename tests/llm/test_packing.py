"""Test token chunking against the tokenizer, and packing against a reference best-fit algorithm."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from landfall.llm.packing import assemble_sequences, pack_pieces, plan_slots
from landfall.llm.queries import PACKING_TOKENIZER, build_packing_manifest
from landfall.llm.token_pieces import WordCache, tokenize_and_chunk
from landfall.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import assert_plans_scale


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_validated_loads(slots):
    """Check that (sequence, offset, length) slots are contiguous; return sorted sequence lengths."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def reference_pieces(rows, tokenizer_name, chunk_size):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


@pytest.mark.parametrize("seed", range(30))
def test_histogram_plan_matches_reference_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.randrange(1, 60)
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=12), k=rng.randrange(300)
    )
    slots = [
        (
            run.first_sequence + sequence,
            run.first_offset + slot * run.slot_length,
            run.slot_length,
        )
        for run in plan_slots(Counter(lengths), capacity)
        for rank in range(run.end_rank - run.first_rank)
        for sequence, slot in [divmod(rank, run.per_sequence)]
    ]
    assert get_validated_loads(slots) == best_fit_loads(lengths, capacity)


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert len(list(plan_slots(histogram, 4096))) < 50_000


def test_full_word_cache_returns_correct_ids_despite_hash_collisions():
    rng = random.Random(0)
    cache = WordCache(capacity=40)
    hits = 0
    for _ in range(100):
        numbers = rng.sample(range(90), rng.randrange(12))
        words = pa.array([b"w%d" % number for number in numbers], pa.binary())
        ids = pa.array([bytes(number) for number in numbers], pa.binary())
        hashes = np.array(numbers, np.uint64) % 70
        cached_ids = cache.find(words, hashes)
        assert cached_ids.drop_null() == ids.filter(cached_ids.is_valid())
        hits = hits + len(cached_ids.drop_null())
        misses = np.flatnonzero(cached_ids.is_null())
        cache.add(words.take(misses), hashes[misses], ids.take(misses))
    assert hits > 50


def test_manifest_matches_reference_for_edge_case_documents(spread_spark):
    rows = [
        *((n, generate_random_text(n, n * 37 % 900)) for n in range(60)),
        (60, "a ~ b~"),
        *EDGE_CASE_DOCUMENTS,
    ]
    manifest_df = build_packing_manifest(
        with_conflicting_columns(documents(spread_spark, rows))
    )
    actual = manifest_df.collect()
    expected = [
        (*fields, zlib.crc32(ids))
        for *fields, ids in reference_pieces(rows, PACKING_TOKENIZER, 4096)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    slots = [(row.sequence_id, row.offset, row.length) for row in actual]
    assert get_validated_loads(slots) == best_fit_loads(
        [row.length for row in actual], 4096
    )
    assert_plans_scale(manifest_df)


def test_sequences_contain_ids_from_whitespace_preserving_tokenizer(spark):
    rows = [(n, "a" + " b" * n) for n in range(20)] + [
        (20, "two  spaces\n\nand lines ")
    ]
    pieces_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_path("byte_bpe_50k.json"), 8
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == sorted(
        reference_pieces(rows, "byte_bpe_50k.json", 8)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_slots_do_not_depend_on_partitions_or_extra_columns(spark, spread_spark):
    def make_pieces(session, num_partitions):
        pieces_df = session.range(0, 500, 1, num_partitions).toDF("doc_id")
        return pieces_df.withColumns({"piece": lit(0), "length": col("doc_id") % 3 + 2})

    columns = "doc_id", "sequence_id", "offset"
    single_partition_df = pack_pieces(make_pieces(spark, 1), 10)
    multi_partition_df = pack_pieces(
        with_conflicting_columns(make_pieces(spread_spark, 3)), 10
    )
    assert collect_sorted_rows(single_partition_df, *columns) == collect_sorted_rows(
        multi_partition_df, *columns
    )
    with pytest.raises(ValueError):
        pack_pieces(make_pieces(spark, 1), 3)


def test_handles_empty_table_and_null_text(spark):
    assert collect_sorted_rows(
        build_packing_manifest(documents(spark, [(1, None)])), "length", "offset"
    ) == [(1, 0)]
    assert build_packing_manifest(documents(spark, [])).isEmpty()
