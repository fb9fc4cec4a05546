"""Tokenize documents and split them into chunks that fit a training sequence."""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from landfall.llm.text_batches import (
    concat_ranges,
    split_words,
    sum_runs,
    text_or_empty,
    iter_text_slices,
)
from landfall.llm.tokenizer_files import broadcast_tokenizer
from landfall.operators.batches import map_batches

ID_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 100
_WORD_MARK = "~"
_WORD_CACHE_SIZE = 1_500_000
_BYTES_PER_CACHED_WORD = 32
_WHITESPACE_TEST_TEXT = " It's  1 2\tof\n\n'em, \r\n(all) .\x0b-\x0cdone "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1
) -> DataFrame:
    """Return `doc_id`, `piece`, `start`, `length` and `ids` for each chunk of each document.

    The full text is encoded with a `tokenizers` JSON file, without adding special tokens, and
    `end_id` is appended. Only documents longer than `max_tokens` are split, into full chunks plus
    a remainder. `start` is the chunk's token offset in the document, and `ids` holds little-endian
    unsigned 32-bit integers.

    A null or empty text encodes to just `end_id`. Duplicate rows and rows with a null id each
    produce their own chunks. Other columns are ignored, and empty input returns no rows.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value, end_id)
        for batch in iter_text_slices(batches):
            ids, token_counts = encoder.encode(batch["text"])
            chunk_counts = -(-token_counts // max_tokens)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * max_tokens, max_tokens
            )
            offsets = pa.array(
                np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize, pa.int32()
            )
            buffers = [None, offsets.buffers()[1], ids]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(chunk_indices), buffers
                    ),
                }
            )

    texts = docs.select("doc_id", text_or_empty())
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return map_batches(texts, tokenize_batches, schema)


class _Encoder:
    """Encodes texts, using a bounded per-word cache if the tokenizer discards whitespace."""

    def __init__(self, definition: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE).tobytes()
        text_ids, *word_ids = map(
            self._encode, [_WHITESPACE_TEST_TEXT, *_WHITESPACE_TEST_TEXT.split()]
        )
        self._drops_spacing = text_ids == b"".join(word_ids)
        self._mark = np.frombuffer(self._encode(_WORD_MARK), ID_TYPE)
        self._cache = WordCache(_WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text counts."""
        pa.default_memory_pool().release_unused()
        if self._drops_spacing:
            words = split_words(texts)
            encoded = self._recall(words.distinct).take(words.indexes)
            byte_sizes = sum_runs(pc.binary_length(encoded).to_numpy(), words.per_text)
        else:
            encoded = pa.array(
                [self._encode(text) + self._end for text in texts.to_pylist()]
            )
            byte_sizes = pc.binary_length(encoded).to_numpy().astype(np.int64)
        return encoded.buffers()[2], byte_sizes // ID_TYPE.itemsize

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's ids, encoding cache misses. The first word is the end marker."""
        words = distinct_words[1:].cast(pa.binary())
        word_bytes = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)
        cached_ids = self._cache.find(words, hashes)
        misses = np.flatnonzero(cached_ids.is_null())
        encoded_batches = map(
            self._encode_words, batched(word_bytes[misses], _WORDS_PER_CALL)
        )
        ids = pa.array([ids for batch in encoded_batches for ids in batch], pa.binary())
        self._cache.add(words.take(misses), hashes[misses], ids)
        all_ids = pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)
        return pa.concat_arrays([pa.array([self._end]), all_ids])

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode delimited words in one call, or one at a time if the delimiter is ambiguous."""
        ids = self._encode(f" {_WORD_MARK} ".encode().join([*words, b""]).decode())
        ends = (
            np.flatnonzero(np.isin(np.frombuffer(ids, ID_TYPE), self._mark))
            * ID_TYPE.itemsize
        )
        if len(ends) != len(words):
            return [self._encode(word.decode()) for word in words]
        starts = [0, *(ends + ID_TYPE.itemsize).tolist()]
        return [ids[start:end] for start, end in zip(starts, ends.tolist())]

    def _encode(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()


class WordCache:
    """Caches words and their ids, interleaved in a fixed-size buffer with a sorted hash index."""

    def __init__(self, capacity: int):
        self._content = np.empty(capacity * _BYTES_PER_CACHED_WORD, np.uint8)
        self._edges = np.zeros(2 * capacity + 1, np.int32)
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        if not len(self._hashes):
            return pa.nulls(len(words), pa.binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._content)]
        entries = pa.Array.from_buffers(pa.binary(), 2 * len(self._hashes), buffers)
        order = hashes.argsort()
        slots = np.empty(len(words), np.int32)
        slots[order] = self._places.take(
            self._hashes.searchsorted(hashes[order]), mode="clip"
        )
        return entries.take(
            pc.if_else(pc.equal(entries.take(slots), words), slots + 1, None)
        )

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache the words if they fit; otherwise skip them and evict the newest quarter of entries.

        The oldest entries are kept because frequent words tend to be seen first.
        """
        interleaved = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        new_entries = pa.concat_arrays([words, ids]).take(interleaved)
        first_slot = 2 * len(self._hashes)
        offsets = (
            self._edges[first_slot]
            + np.append(0, pc.binary_length(new_entries)).cumsum()
        )
        if first_slot + len(offsets) > len(self._edges) or offsets[-1] > len(
            self._content
        ):
            keep_mask = self._places < first_slot * 3 // 4
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )
            return
        self._edges[first_slot : first_slot + len(offsets)] = offsets
        content = np.frombuffer(
            new_entries.buffers()[2], np.uint8, offsets[-1] - offsets[0]
        )
        self._content[offsets[0] : offsets[-1]] = content
        order = hashes.argsort()
        insertion_points = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(self._places, insertion_points, first_slot + 2 * order)


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, end_id: int) -> _Encoder:
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return _Encoder(definition, end_id)
