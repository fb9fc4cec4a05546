"""Count a corpus's words and n-grams in Spark and write them directly to sorted hash arrays.

Tasks pre-aggregate their n-gram counts and shuffle them by hash as packed blocks of word IDs. The
task that receives a shard merges and writes it, then sends the counts needed by the next lower
order to the next shuffle. Counts are always pre-aggregated before grouping by word or context, so
frequent keys do not cause skew. No n-grams are pruned.

Each n-gram stores its count, followed by context statistics for the longer n-grams it prefixes.
Below the highest order, the count is the continuation count (the number of distinct preceding
words). The context statistics are the sum of the counts and how many of them are 1, 2 and 3+.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from landfall.llm.count_rows import hash_rows, pack_block, sum_by_key, unpack_block
from landfall.llm.hash_arrays import HashArrays
from landfall.llm.text_batches import Words, split_words, iter_text_slices
from landfall.operators.batches import map_batches
from landfall.operators.frames import union_all

TALLY_WIDTH = 4
# ID 0 is reserved for out-of-vocabulary words.
_START_ID = 1
_FIRST_WORD_ID = 2
_MERGE_THRESHOLD_ROWS = 2_000_000
# Each message contains either a block of rows for a shard or the totals of a written shard.
_MESSAGE_SCHEMA = "shard long, block binary, `order` long, totals array<long>"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.binary(),
        "order": pa.int64(),
        "totals": pa.list_(pa.int64()),
    }
)


class OrderTotals(NamedTuple):
    """Statistics for one order: total count, distinct n-grams, and counts of counts for 1 to 4."""

    total: int
    distinct: int
    ones: int
    twos: int
    threes: int
    fours: int


class Tokens(NamedTuple):
    """Texts dictionary-encoded as `indexes` into `distinct_ids`, each left-padded with start tokens.

    `places` holds the positions of the words and end tokens, and `counts` their training counts.
    """

    distinct_ids: np.ndarray
    indexes: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    per_text: np.ndarray


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return the `hash` and `count` of each distinct word, including the end token."""

    def count_batch_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words, hashes = _hash_words(batch["text"])
            counts = np.bincount(words.indexes)
            yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    partial_counts_df = map_batches(
        texts_df, count_batch_words, "hash long, count long"
    )
    return partial_counts_df.groupBy("hash").agg(F.sum("count").alias("count"))


def store_vocabulary(word_counts_df: DataFrame, vocabulary: HashArrays) -> None:
    """Write each word's count and ID. Frequent words get small IDs, which pack more compactly."""

    def write_shard(words: pa.Table) -> pa.Table:
        shard = words["shard"][0].as_py()
        words = words.drop_null()
        words = words.sort_by([("count", "descending"), ("hash", "ascending")])
        ids = _FIRST_WORD_ID + np.arange(len(words)) * vocabulary.shards + shard
        hashes = words["hash"].to_numpy().view(np.uint64)
        vocabulary.write(shard, hashes, np.stack([words["count"].to_numpy(), ids]))
        return pa.table({"shard": [shard]})

    sharded_df = word_counts_df.withColumn("shard", col("hash") % vocabulary.shards)
    written_df = (
        _with_empty_shards(sharded_df, vocabulary)
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long")
    )
    written_df.write.format("noop").mode("append").save()


def tokenize_texts(texts: pa.Array, vocabulary: HashArrays, order: int) -> Tokens:
    """Map words to vocabulary IDs and prepend `order` - 1 start tokens to each text."""
    words, hashes = _hash_words(texts)
    counts, ids = vocabulary.look_up(hashes)
    padding = np.repeat(np.arange(1, len(texts) + 1) * (order - 1), words.per_text)
    positions = np.arange(len(padding)) + padding
    indexes = np.full(positions[-1] + 1, len(ids))
    indexes[positions] = words.indexes
    return Tokens(
        np.append(ids, _START_ID),
        indexes,
        positions,
        counts[words.indexes],
        words.per_text,
    )


def store_ngrams(
    texts_df: DataFrame, vocabulary: HashArrays, tables: Sequence[HashArrays]
) -> list[OrderTotals]:
    """Populate `tables` (lowest order first) with one shuffle per order and return their totals."""
    max_order = len(tables)

    def count_batch_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            distinct_ids, indexes, positions, *_ = tokenize_texts(
                batch["text"], vocabulary, max_order
            )
            ids = distinct_ids.take(indexes)
            word_ids = [
                ids[positions - offset] for offset in reversed(range(max_order))
            ]
            yield _pack_shard_blocks(
                np.stack([*word_ids, np.ones_like(positions)]), max_order, tables[-1]
            )

    messages_df = map_batches(texts_df, count_batch_ngrams, _MESSAGE_SCHEMA)
    for order, table in reversed(list(enumerate(tables, 1))):
        sharded_df = _with_empty_shards(messages_df, table).repartition(
            table.shards, "shard"
        )
        write_shards = partial(_store_shards, tables[:order])
        messages_df = map_batches(
            sharded_df.sortWithinPartitions("shard"), write_shards, _MESSAGE_SCHEMA
        )
    sum_exprs = [F.sum(col("totals")[i]) for i in range(len(OrderTotals._fields))]
    return [
        OrderTotals(*row[1:])
        for row in sorted(messages_df.groupBy("order").agg(*sum_exprs).collect())
    ]


def _hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lowercase and split the texts, then hash each distinct word.

    Hashes are limited to 63 bits so they map to the same shard as Spark's signed longs.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return words, np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64
    ) >> np.uint64(1)


def _with_empty_shards(df: DataFrame, table: HashArrays) -> DataFrame:
    """Add a placeholder row per shard so empty shards are written and a missing file is always an error."""
    return union_all([df, df.sparkSession.range(0, table.shards, 1, 1).toDF("shard")])


def _pack_shard_blocks(
    rows: np.ndarray, order: int, table: HashArrays
) -> pa.RecordBatch:
    rows = sum_by_key(rows, order)
    messages = [
        {"shard": shard, "block": pack_block(rows.take(row_indexes, axis=1))}
        for shard, row_indexes in table.by_shard(hash_rows(rows[:order]))
    ]
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)


def _store_shards(
    tables: Sequence[HashArrays], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge and write the last table's shards, yielding totals and blocks for the next lower order."""
    order, table = len(tables), tables[-1]
    messages = (message for batch in batches for message in batch.to_pylist())
    for shard, shard_messages in groupby(messages, itemgetter("shard")):
        merger = _BlockMerger(order, table.width)
        totals_messages = []
        for message in shard_messages:
            if message["block"]:
                merger.add(unpack_block(message["block"]))
            elif message["totals"]:
                totals_messages.append(message)
        rows = merger.merged()
        table.write(shard, hash_rows(rows[:order]), rows[order:])
        *word_ids, counts = rows[: order + 1].compress(rows[order] > 0, axis=1)
        totals = [
            counts.sum(),
            len(counts),
            *(np.sum(counts == k) for k in range(1, 5)),
        ]
        totals_messages.append({"shard": shard, "order": order, "totals": totals})
        yield pa.RecordBatch.from_pylist(totals_messages, _MESSAGE_ARROW_SCHEMA)
        if order > 1:
            context_stats = [
                np.zeros_like(counts),
                counts,
                counts == 1,
                counts == 2,
                counts > 2,
            ]
            yield _pack_shard_blocks(
                np.stack([*word_ids[1:], np.ones_like(counts)]), order - 1, tables[-2]
            )
            yield _pack_shard_blocks(
                np.stack([*word_ids[:-1], *context_stats]), order - 1, tables[-2]
            )


class _BlockMerger:
    """Aggregates blocks incrementally so memory usage scales with a shard's distinct n-grams."""

    def __init__(self, order: int, width: int):
        self._order, self._columns = order, order + width
        self._parts: list[np.ndarray] = []
        self._room = _MERGE_THRESHOLD_ROWS

    def add(self, rows: np.ndarray) -> None:
        """Buffer a block of rows. Missing trailing columns are treated as zero."""
        self._parts.append(rows)
        self._room -= rows.shape[1]
        if self._room < 0:
            self._parts = [self.merged()]
            self._room = max(_MERGE_THRESHOLD_ROWS, self._parts[0].shape[1])

    def merged(self) -> np.ndarray:
        """Drain the buffer and return the summed counts, one row per n-gram."""
        rows = np.zeros((self._columns, sum(p.shape[1] for p in self._parts)), np.int64)
        end = 0
        while self._parts:
            part = self._parts.pop()
            start, end = end, end + part.shape[1]
            rows[: len(part), start:end] = part
        return sum_by_key(rows, self._order)
