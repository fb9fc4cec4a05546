"""Test sampled encodings against exhaustive segmentation and the SentencePiece decoder."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from landfall.llm.piece_lattice import PieceModel
from landfall.llm.queries import SAMPLING_TOKENIZER
from landfall.llm.segmentations import decode_ids, sample_encodings
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], SAMPLING_TOKENIZER)


def enumerate_segmentations(model_file, text, alpha):
    """Return a mapping from every segmentation of the text to its probability."""
    processor = SentencePieceProcessor(model_file=model_file)
    scores = PieceModel(Path(model_file).read_bytes()).log_probabilities

    def segment(remaining):
        if not remaining:
            yield ()
        for end in range(1, len(remaining) + 1):
            if (
                piece_id := processor.piece_to_id(remaining[:end])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *suffix_ids) for suffix_ids in segment(remaining[end:])
                )

    paths = segment("▁" + text.replace(" ", "▁"))
    weights = {ids: math.exp(alpha * scores[list(ids)].sum()) for ids in paths}
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_samples_without_replacement_with_unbiased_weights(spark, model_file):
    text, num_trials = "at the", 6000
    exact_probs = enumerate_segmentations(model_file, text, alpha=0.1)
    docs_df = documents(spark, [(n, text) for n in range(num_trials)])
    frequencies = defaultdict(Counter)
    estimated_probs = Counter()
    for row in sample_encodings(docs_df, model_file, samples=4, alpha=0.1).collect():
        ids = tuple(row.ids)
        assert math.isclose(math.exp(row.log_probability), exact_probs[ids])
        frequencies[row.sample][ids] += 1 / num_trials
        estimated_probs[ids] += (
            math.exp(row.log_probability - row.log_inclusion) / num_trials
        )
    for ids, prob in exact_probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for first_ids, p in exact_probs.items()
            if first_ids != ids
        )
        assert frequencies[0][ids] == pytest.approx(prob, abs=0.02)
        assert frequencies[1][ids] == pytest.approx(second_draw_prob, abs=0.02)
        assert estimated_probs[ids] == pytest.approx(prob, abs=0.02)
    assert estimated_probs.total() == pytest.approx(1, abs=0.02)


def test_short_text_returns_each_encoding_once(spark, model_file):
    exact_probs = enumerate_segmentations(model_file, "in a  b", alpha=0.5)
    rows = sample_encodings(
        documents(spark, [(1, "in a  b")]), model_file, samples=500
    ).collect()
    assert sorted(tuple(row.ids) for row in rows) == sorted(exact_probs)
    assert {row.log_inclusion for row in rows} == {0}


def test_edge_case_texts_round_trip_through_distinct_encodings(spark, model_file):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "a" * 5000), (2, "<s> <0x41> 𓀀")]
    processor = SentencePieceProcessor(model_file=model_file)
    encodings_by_doc = defaultdict(list)
    docs_df = with_conflicting_columns(documents(spark, rows))
    for row in sample_encodings(docs_df, model_file).collect():
        assert row.round_trip and row.log_inclusion <= 0
        encodings_by_doc[row.doc_id, processor.decode(row.ids)].append(tuple(row.ids))
    doc_counts = Counter((doc_id, text or "") for doc_id, text in rows)
    assert encodings_by_doc.keys() == doc_counts.keys()
    # Null or empty text has one encoding. The blank text has two: leading spaces merged or split.
    encoding_counts = {901: 1, 902: 1, 903: 2}
    for (doc_id, text), encodings in encodings_by_doc.items():
        assert list(Counter(encodings).values()) == [
            doc_counts[doc_id, text]
        ] * encoding_counts.get(doc_id, 3)


def test_sampling_is_deterministic_per_seed_and_doc_id(spark, model_file):
    def collect_samples(df, seed=0):
        encodings_df = sample_encodings(df, model_file, seed=seed)
        return collect_sorted_rows(
            encodings_df.filter("doc_id < 5"), "doc_id", "sample", "ids"
        )

    rows = [(n, generate_random_text(n) + " something else") for n in range(30)]
    docs_df = documents(spark, rows)
    assert (
        collect_samples(docs_df)
        == collect_samples(documents(spark, rows[4::-1]))
        != collect_samples(docs_df, seed=1)
    )


def test_decodes_null_special_and_invalid_ids(spark, model_file):
    hello_ids = SentencePieceProcessor(model_file=model_file).encode(" Hello")
    cases = [(None, None), ([], ""), ([1, *hello_ids, 2], " Hello"), ([3 + 0xFF], "�")]
    cases += [([*hello_ids, None, -1, 10**6], " Hello" + " ⁇ " * 3)]
    rows = [(number, ids, "old") for number, (ids, _) in enumerate(cases)]
    df = spark.createDataFrame(
        rows, "number int, ids array<int>, text string"
    ).coalesce(1)
    decoded_df = decode_ids(with_conflicting_columns(df), model_file).select(
        "number", "text"
    )
    assert_same_rows(
        decoded_df.collect(), [(n, text) for n, (_, text) in enumerate(cases)]
    )


def test_handles_empty_table_and_null_text(spark, model_file):
    assert sample_encodings(documents(spark, []), model_file).isEmpty()
    encodings_df = sample_encodings(documents(spark, [(1, None)]), model_file)
    assert collect_sorted_rows(encodings_df) == [(1, 0, [], 0, 0, True)]
