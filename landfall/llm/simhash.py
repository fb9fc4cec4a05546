"""Near-duplicate detection with SimHash, using an inverted index over fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. The index
is keyed by (position, byte). For each pair in a posting list, matching bytes are counted, and pairs
with at least 8 - d matches are verified by exact Hamming distance. There are no false negatives.

Three optimizations avoid quadratic growth with corpus size:

- Identical fingerprints are deduplicated before indexing.
- A long posting list is replaced by its intersections with the lists of later positions, until it
  is short or its members already share 8 - d bytes. The t-th matching byte of a near-duplicate
  pair lies in the first d + t positions, so only those need to be checked.
- Each task emits a spanning forest of its verified pairs instead of every pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from landfall.llm.corpus import qualified_column
from landfall.llm.text_batches import map_texts
from landfall.operators.batches import coalesce_batches, map_batches
from landfall.operators.components import connected_components, merge_labels
from landfall.operators.frames import union_all
from landfall.operators.joins import join_group_aggregates, join_salting_hot_keys
from landfall.session import get_parallelism
from landfall.storage.scratch import Scratch, materialize

_FINGERPRINT_BYTES = 8
_SEED = 42
_HASH_BATCH_SIZE = 60_000
_POSTING_BATCH_SIZE = 50_000
# A posting list is keyed by a mask of the byte positions its members share, and those byte values.
_POSTING_LIST_KEYS = ["mask", "bytes"]


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is 1 if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with
    fewer than `shingle_words` words is a single shingle, and a text with no words hashes to zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row of `docs`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the smallest id in the document's connected component.

    Null and empty texts have fingerprint zero and are linked like any other. Texts are never
    truncated. Duplicate rows are preserved. A row with a null id creates no links; it gets the
    component of an identical fingerprint, or null if there is none. Other columns are ignored,
    and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = map_texts(
        docs,
        "doc_id",
        "text",
        lambda text: (fingerprint(text, shingle_words),),
        "bits long",
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, longest_list: int = 512
) -> DataFrame:
    """Group precomputed (`doc_id`, `bits`) rows as described in `group_by_simhash`.

    `longest_list` is the length above which posting lists are split. It only affects performance.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("the distance must be from 0 to 7 bits")
    with Scratch(fingerprints.sparkSession) as scratch:
        fingerprints = scratch.keep(fingerprints)
        aggregates = F.min("doc_id").alias("node"), F.count("*").alias("copies")
        distinct = scratch.keep(fingerprints.groupBy("bits").agg(*aggregates))
        index = _build_inverted_index(
            distinct.dropna(), max_distance, longest_list, scratch
        )
        components = connected_components(
            _find_verified_links(index, max_distance), scratch
        )
        component_lookup = distinct.join(components, "node", "left")
        return materialize(
            join_salting_hot_keys(
                fingerprints, component_lookup, ["bits"], size="copies"
            ).select(
                "doc_id",
                lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                coalesce("component", "node").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns.

    Ties on id are broken by the smallest row hash. Rows with a null id are dropped.
    """
    groups = group_by_simhash(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    row_struct = struct([qualified_column(docs, name) for name in docs.columns]).alias(
        "row"
    )
    row_number = expr("row_number() OVER (PARTITION BY doc_id ORDER BY tie)")
    packed = docs.select("doc_id", row_struct).withColumn(
        "tie", xxhash64(expr("string(row)"))
    )
    deduplicated = packed.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(canonical_ids.hint("merge"), "doc_id", "left_semi").select(
        "row.*"
    )


def _build_inverted_index(
    fingerprints: DataFrame, max_distance: int, max_list_size: int, scratch: Scratch
) -> DataFrame:
    """Build (`node`, `bits`) postings so that every near-duplicate pair shares a posting list."""
    initial_columns = lit(0).cast("long").alias("mask"), lit(-1).alias("position")
    postings = _split_by_next_byte(
        fingerprints.select("node", "bits", *initial_columns), max_distance
    )
    short_lists = []
    for shared_bytes in range(1, _FINGERPRINT_BYTES - max_distance):
        long_lists = scratch.keep(
            postings.groupBy(_POSTING_LIST_KEYS)
            .count()
            .filter(col("count") > max_list_size)
        )
        if long_lists.isEmpty():
            break
        with_counts = join_group_aggregates(
            postings, long_lists, _POSTING_LIST_KEYS, "left", size="count"
        )
        short_lists.append(with_counts.filter(isnull("count")))
        postings = _split_by_next_byte(
            with_counts.filter(isnotnull("count")), max_distance + shared_bytes
        )
    return union_all([*short_lists, postings]).select(
        "node", "bits", *_POSTING_LIST_KEYS
    )


def _split_by_next_byte(postings: DataFrame, last_position: int) -> DataFrame:
    next_position = explode(sequence(col("position") + 1, lit(last_position)))
    return (
        postings.select("node", "bits", "mask", next_position.alias("position"))
        .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
        .withColumn("bytes", expr("bits & mask"))
    )


def _find_verified_links(index: DataFrame, max_distance: int) -> DataFrame:
    node_type = dict(index.dtypes)["node"]
    sorted_postings = index.repartition(
        get_parallelism(index.sparkSession), *_POSTING_LIST_KEYS
    ).sortWithinPartitions(_POSTING_LIST_KEYS)
    return map_batches(
        sorted_postings,
        partial(_link_posting_lists, max_distance),
        f"one {node_type}, other {node_type}",
    )


def _link_posting_lists(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges from sorted postings, in chunks of complete posting lists."""
    pending = None
    for postings in coalesce_batches(batches, _POSTING_BATCH_SIZE):
        if pending is not None:
            postings = pa.concat_tables([pending, postings])
        list_ids = _assign_posting_list_ids(postings)
        last_start = np.searchsorted(list_ids, list_ids[-1])
        yield from _build_spanning_forest(postings[:last_start], max_distance)
        pending = postings[last_start:]
    if pending is not None:
        yield from _build_spanning_forest(pending, max_distance)


def _assign_posting_list_ids(postings: pa.Table) -> np.ndarray:
    mask, masked_bits = (postings[name].to_numpy() for name in _POSTING_LIST_KEYS)
    return np.cumsum(
        (np.diff(mask, prepend=0) != 0) | (np.diff(masked_bits, prepend=0) != 0)
    )


def _build_spanning_forest(
    postings: pa.Table, max_distance: int
) -> list[pa.RecordBatch]:
    """Build a spanning forest of the near-duplicate pairs within each posting list.

    Pairs are prefiltered by matching byte count, then verified by Hamming distance.
    """
    bits = postings["bits"].to_numpy()
    list_ids = _assign_posting_list_ids(postings)
    left = row_indices = labels = np.arange(len(bits))
    remaining_in_list = np.searchsorted(list_ids, list_ids, "right") - row_indices - 1
    for offset in count(1):
        left = left[remaining_in_list[left] >= offset]
        if not len(left):
            break
        diff_bits = bits[left] ^ bits[left + offset]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        distances = np.bitwise_count(diff_bits[candidates].view(np.uint64))
        matches = left[candidates[distances <= max_distance]]
        labels = merge_labels(labels, matches, matches + offset)
    forest = pa.table({"one": postings["node"], "other": postings["node"].take(labels)})
    return forest.filter(labels != row_indices).to_batches()
