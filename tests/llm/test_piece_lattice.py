"""Test lattice edges, weights and sampling against a recursive enumeration of tokenizations."""

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from landfall.llm.piece_lattice import NO_PIECE, Lattice, PieceModel
from landfall.llm.queries import SAMPLING_TOKENIZER


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], SAMPLING_TOKENIZER).read_bytes()


@pytest.fixture(scope="module")
def model(definition):
    return PieceModel(definition)


@pytest.fixture(scope="module")
def library(definition):
    return SentencePieceProcessor(model_proto=definition)


def enumerate_tokenizations(processor, word):
    """Yield every token ID sequence for a word, using byte fallback for unknown characters."""
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        prefix_ids = [processor.piece_to_id(word[:end].replace(" ", "▁"))]
        if prefix_ids == [processor.unk_id()]:
            if end > 1:
                continue
            prefix_ids = [
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in word[0].encode()
            ]
        yield from (
            (*prefix_ids, *suffix_ids)
            for suffix_ids in enumerate_tokenizations(processor, word[end:])
        )


def build_lattice(model, words, alpha):
    return Lattice(
        model, pa.array([word.encode() for word in words], pa.binary()), alpha
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    words=st.lists(st.text(" thein.é漢𓀀\n", min_size=1, max_size=7), max_size=5),
    alpha=st.sampled_from([0.0, 0.5, 200.0]),
)
def test_word_weight_equals_sum_over_tokenizations(model, library, words, alpha):
    lattice = build_lattice(model, words, alpha)
    for word, node in zip(words, lattice.word_nodes, strict=True):
        tokenizations = list(enumerate_tokenizations(library, word))
        log_weights = [
            alpha * model.log_probabilities[list(ids)].sum() for ids in tokenizations
        ]
        assert lattice.onward[node] == pytest.approx(np.logaddexp.reduce(log_weights))
        assert sorted(lattice.edges(node)) == sorted({ids[0] for ids in tokenizations})


def test_word_weight_is_identical_alone_and_in_a_batch(model):
    words = [f" the{number}thing" for number in range(9000)] + ["a" * 40_000, " last"]
    batch_lattice = build_lattice(model, words, 0.5)
    for index in (0, 4500, -2, -1):
        expected = build_lattice(model, [words[index]], 0.5).onward[0]
        assert (
            math.isfinite(expected)
            and batch_lattice.onward[batch_lattice.word_nodes[index]] == expected
        )


def test_sample_frequencies_match_tokenization_probabilities(model, library):
    word = " there𓀀in"
    num_samples = 50_000
    alpha = 0.1
    lattice = build_lattice(model, [word], alpha)
    num_bytes = len(word.encode())
    random_values = np.random.default_rng(0).random(num_samples * num_bytes, np.float32)
    sampled_ids = lattice.walk(
        np.zeros(num_samples, np.intp),
        np.arange(num_samples) * num_bytes,
        random_values,
    )
    counts = Counter(
        tuple(row[row != NO_PIECE].tolist())
        for row in sampled_ids.reshape(num_samples, num_bytes)
    )
    tokenizations = set(enumerate_tokenizations(library, word))
    assert counts.keys() <= tokenizations
    for ids in tokenizations:
        probability = math.exp(
            alpha * model.log_probabilities[list(ids)].sum() - lattice.onward[0]
        )
        assert counts[ids] / num_samples == pytest.approx(probability, abs=0.005)
