"""Train an interpolated modified Kneser-Ney language model and use it to compute perplexity.

The model follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Each text is one sequence: start tokens, its words (A-Z lowercased, split on
ASCII whitespace), and one end token. Spark writes all n-gram counts to sorted hash arrays on
shared storage. Workers memory-map the arrays, so scoring needs no shuffle or broadcast.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from landfall.llm.count_rows import extend_hash, hash_rows
from landfall.llm.hash_arrays import HashArrays
from landfall.llm.ngram_counts import (
    TALLY_WIDTH,
    OrderTotals,
    Tokens,
    count_words,
    store_ngrams,
    store_vocabulary,
    tokenize_texts,
)
from landfall.llm.text_batches import sum_runs, text_or_empty, iter_text_slices
from landfall.operators.batches import map_batches
from landfall.session import tuned
from landfall.storage.paths import StoragePath
from landfall.storage.scratch import Scratch

_METADATA_FILE = "model.json"
_WORDS_PER_SHARD = 100_000
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BASELINE_PSEUDOCOUNT = 0.1
# Without this, the word count shuffle files would stay on disk while n-grams are counted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LanguageModel:
    """Storage location and summary metadata for a model's hash arrays."""

    folder: str
    order: int
    train_tokens: int
    distinct_tokens: int
    word_shards: int
    ngram_shards: int
    totals: tuple[OrderTotals, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a complete model written to `folder` by `train_language_model`."""
        model_path = StoragePath(spark, folder)
        if not (model_path / _METADATA_FILE).exists():
            raise FileNotFoundError(f"{folder} holds no complete language model")
        model = cls(**json.loads((model_path / _METADATA_FILE).read_text()))
        totals = tuple(OrderTotals(*values) for values in model.totals)
        return replace(model, folder=model_path.qualified(), totals=totals)

    @property
    def vocabulary(self) -> HashArrays:
        """The lookup table holding each word's count and ID."""
        return HashArrays(f"{self.folder}/words", self.word_shards, 2, exact=True)

    @property
    def tables(self) -> list[HashArrays]:
        """One n-gram table per order, starting with unigrams."""
        return [
            HashArrays(
                f"{self.folder}/{order}-grams",
                self.word_shards if order == 1 else self.ngram_shards,
                1 if order == self.order else 1 + TALLY_WIDTH,
            )
            for order in range(1, self.order + 1)
        ]

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return each token's probability, interpolating each order from a uniform base upwards.

        All out-of-vocabulary words share one extra vocabulary entry. Contexts not seen in
        training back off entirely to the lower order.
        """
        probs = np.full(len(tokens.indexes), 1 / (self.distinct_tokens + 1))
        total, distinct, ones, twos, *_ = self.totals[0]
        context_stats = np.array([[total], [ones], [twos], [distinct - ones - twos]])
        for entries, totals in zip(self._entries(tokens), self.totals):
            counts, discount_by_count = entries[0], np.array([0, *discounts(totals)])
            probs = probs[-len(counts) :]
            backoff_mass = sum(
                discount * n
                for discount, n in zip(discount_by_count[1:], context_stats[1:])
            )
            smoothed_counts = (
                counts
                - discount_by_count.take(counts, mode="clip")
                + backoff_mass * probs
            )
            np.divide(
                smoothed_counts, context_stats[0], out=probs, where=context_stats[0] > 0
            )
            context_stats = entries[1:, :-1]
        return probs.take(tokens.places - (self.order - 1))

    def _entries(self, tokens: Tokens) -> Iterator[np.ndarray]:
        """Yield the stored values for every n-gram in `tokens`, one array per order."""
        unigram_table, *higher_order_tables = self.tables
        hashes = hash_rows([tokens.distinct_ids])
        yield unigram_table.look_up(hashes).T.take(tokens.indexes, axis=0).T
        ids = tokens.distinct_ids.take(tokens.indexes)
        hashes = hashes.take(tokens.indexes)
        for offset, table in enumerate(higher_order_tables, 1):
            hashes = extend_hash(hashes[:-1], ids[offset:])
            yield table.look_up(hashes)


def discounts(totals: OrderTotals) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+, using defaults if there is no valid estimate."""
    count_of_counts = [None, totals.ones, totals.twos, totals.threes, totals.fours]
    if not all(count_of_counts[1:]):
        return _FALLBACK_DISCOUNTS
    scale = totals.ones / (totals.ones + 2 * totals.twos)
    estimates = tuple(
        k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def train_language_model(
    docs_df: DataFrame, folder: str, order: int = 3, tokens_per_shard: int = 1_500_000
) -> LanguageModel:
    """Count all n-grams in `text` and write the model to `folder`, which must be new or empty.

    Null text is treated as empty and contributes only an end token. Rows are not deduplicated.
    A model trained on empty input contains only the unknown word, with probability 1.
    """
    spark = docs_df.sparkSession
    model_path = StoragePath(spark, folder)
    texts_df = docs_df.select(text_or_empty())
    if order < 1:
        raise ValueError("the order must be at least 1")
    if model_path.names():
        raise FileExistsError(f"{folder} is not empty")
    parallelism = spark.sparkContext.defaultParallelism
    with Scratch(spark) as scratch, tuned(spark, _SHUFFLE_CLEANUP_CONF):
        word_counts_df = scratch.keep(count_words(texts_df))
        token_count, vocab_size = word_counts_df.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        shard_counts = max(parallelism, vocab_size // _WORDS_PER_SHARD), max(
            parallelism, token_count // tokens_per_shard
        )
        model = LanguageModel(
            model_path.qualified(), order, token_count, vocab_size, *shard_counts
        )
        store_vocabulary(word_counts_df, model.vocabulary)
    model = replace(
        model, totals=tuple(store_ngrams(texts_df, model.vocabulary, model.tables))
    )
    (model_path / _METADATA_FILE).write_text(json.dumps(asdict(model)))
    return model


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the full text, including its end token. `base_score` is
    the same under a unigram baseline with add-0.1 smoothing, to show how much context contributes.
    `n_known` is the number of tokens that are in the training vocabulary.

    Null or empty text is scored as a single end token. Duplicate rows and rows with a null ID are
    all scored. Other columns are ignored. Empty input returns no rows.
    """
    baseline_total = model.train_tokens + _BASELINE_PSEUDOCOUNT * (
        model.distinct_tokens + 1
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens = tokenize_texts(batch["text"], model.vocabulary, model.order)
            token_metrics = {
                "n_known": tokens.counts > 0,
                "base_score": np.log10(
                    (tokens.counts + _BASELINE_PSEUDOCOUNT) / baseline_total
                ),
                "score": np.log10(model.probabilities(tokens)),
            }
            doc_metrics = {
                name: sum_runs(values, tokens.per_text)
                for name, values in token_metrics.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": tokens.per_text, **doc_metrics}
            )

    texts_df = docs_df.select("doc_id", text_or_empty())
    metrics_schema = "n_tokens long, n_known long, base_score double, score double"
    scored_df = map_batches(
        texts_df, score_batches, f"doc_id {texts_df.dtypes[0][1]}, {metrics_schema}"
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )
