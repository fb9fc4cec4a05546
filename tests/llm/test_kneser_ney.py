"""Test the Kneser-Ney model against a pure-Python reference, and test its array storage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import hash_arrays
from landfall.llm.count_rows import pack_block, sum_by_key, unpack_block
from landfall.llm.hash_arrays import HashArrays
from landfall.llm.kneser_ney import (
    LanguageModel,
    discounts,
    score_texts,
    train_language_model,
)
from landfall.llm.queries import document_perplexities
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows

START, END = ("start",), ("end",)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.after, self.discounts = defaultdict(dict), {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = [0]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
            self.discounts[length - 1] = (
                [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(successors.values()),
                sum(self.discount(context, c) for c in successors.values()),
            )
            for context, successors in self.after.items()
        }

    def discount(self, context, count):
        return self.discounts[len(context)][min(count, 3)]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(lower_ascii(text)) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if context not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context].get(ngram[-1], 0),
            self.masses[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, doc_id, text):
        ngrams = self.grams(text)
        total = self.words.total() + 0.1 * (len(self.words) + 1)
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        base_score = sum(math.log10((count + 0.1) / total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return doc_id, len(ngrams), sum(map(bool, counts)), base_score, score


def generate_markov_text(seed):
    """Generate synthetic text from a Markov chain where each word has a few likely successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(rng.randrange(120)):
        word_id = (word_id * 7 + int(rng.paretovariate(0.7))) % 900
        words.append(f"W{word_id}")
    return " ".join(words)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_rows = [
        *((n, generate_markov_text(n)) for n in range(150)),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = [*train_rows, (500, generate_markov_text(500)), (501, "never seen w1 w8")]
    train_language_model(
        with_conflicting_columns(documents(spark, train_rows)), str(tmp_path), order
    )
    model = LanguageModel.load(spark, str(tmp_path))
    scored = score_texts(with_conflicting_columns(documents(spark, rows)), model).drop(
        "perplexity"
    )

    reference = ReferenceModel([text for _, text in train_rows], order)
    assert_same_rows(scored.collect(), [reference.scores(*row) for row in rows])
    assert discounts(model.totals[-1]) == pytest.approx(
        reference.discounts[order - 1][1:]
    )
    context = reference.grams(train_rows[0][1])[5][:-1]
    probs = [
        reference.probability((*context, word))
        for word in [*reference.words, "unknown"]
    ]
    assert sum(probs) == pytest.approx(1)
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, train_rows), str(tmp_path))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, tmp_path):
    rows = [*((n, generate_markov_text(n)) for n in range(1000)), (None, "no id")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sums = [F.sum(name) for name in ("n_tokens", "base_score", "score")]
    scored = document_perplexities(spark, str(tmp_path)).groupBy(
        "held_out", "train_tokens"
    )
    (_, train_tokens, summed_tokens, *_), (*_, base_score, score) = sorted(
        scored.agg(*sums).collect()
    )
    assert train_tokens == summed_tokens
    assert score > 0.7 * base_score


def test_handles_empty_training_set(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path), order=2)
    assert score_texts(documents(spark, []), model).isEmpty()
    assert tuple(score_texts(documents(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0,
        0,
        1,
    )


def test_sum_by_key_and_pack_round_trip_with_large_keys():
    rng = np.random.default_rng(0)
    rows = np.vstack(
        [rng.choice([0, 5, 2**40, 2**62], (3, 500)), np.ones((1, 500), np.int64)]
    )
    summed = sum_by_key(rows, 3)
    expected = sorted(
        (*key, count) for key, count in Counter(map(tuple, rows[:3].T)).items()
    )
    assert list(map(tuple, summed.T)) == expected
    assert np.array_equal(unpack_block(pack_block(summed)), summed)


def test_lookup_returns_stored_values_and_zeros_for_missing_hashes(tmp_path):
    rng = np.random.default_rng(1)
    table = HashArrays(f"{tmp_path}/table", shards=3, width=2)
    hashes, missing_hashes = rng.integers(2**64, size=(2, 30_000), dtype=np.uint64)
    values = rng.integers(1, 2**40, size=(2, 30_000))
    for shard, indices in table.by_shard(hashes):
        table.write(shard, hashes[indices], values[:, indices])
    assert np.array_equal(table.look_up(hashes), values)
    assert not table.look_up(missing_hashes).any()


def test_remote_shard_is_downloaded_and_memory_mapped(tmp_path, monkeypatch):
    table = HashArrays(f"{tmp_path}/remote/table", shards=1, width=1)
    local_dir = tmp_path / "fetched"
    hashes = np.array([3, 2**63 + 5], np.uint64)
    table.write(0, hashes, np.array([[7, 9]]))
    monkeypatch.setattr(hash_arrays, "mounted_path", lambda uri: None)
    monkeypatch.setattr(
        hash_arrays.SparkFiles, "get", lambda name: str(local_dir / name)
    )
    assert table.look_up(hashes).tolist() == [[7, 9]]
    assert len(list(local_dir.iterdir())) == 1
