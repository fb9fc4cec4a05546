"""Executor-side text helpers: size-bounded Arrow slices, word splitting and ragged NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.operators.batches import map_batches

_SLICE_BYTES = 4 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return `column` as `text`, replacing nulls with "" and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most `size` bytes plus one text."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).to_numpy()
        yield from (batch[start:end] for start, end in iter_chunk_bounds(lengths, size))


def iter_chunk_bounds(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) indices of chunks of consecutive runs, each at most `size` plus a run."""
    split_points = np.flatnonzero(np.diff(run_start_offsets(lengths) // size)) + 1
    return pairwise([0, *split_points.tolist(), len(lengths)])


def map_texts(
    df: DataFrame,
    key_column: str,
    text_column: str,
    func: Callable[[str], tuple],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each row's full text; return `key_column` and the `result_ddl` columns."""
    schema = StructType(
        [df.select(key_column).schema[0], *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_to_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            results = zip(*map(func, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch.column(0), *map(list, results)], schema=arrow_schema
            )

    return map_batches(
        df.select(key_column, text_or_empty(text_column)), apply_to_batches, schema
    )


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of multiple texts."""

    distinct: pa.Array
    indexes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and append an empty word to each text as an end-of-text marker."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pa.concat_arrays(
        [pa.array([""], texts.type), word_lists.flatten()]
    ).dictionary_encode()
    indices = encoded.indices.to_numpy()[1:]
    is_word = indices != 0
    counts = sum_runs(is_word, pc.list_value_length(word_lists).to_numpy())
    return Words(
        encoded.dictionary,
        np.insert(indices[is_word], np.cumsum(counts), 0),
        counts + 1,
    )


def run_start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of values. Runs must be non-empty."""
    return np.add.reduceat(
        values, run_start_offsets(lengths), dtype=np.result_type(values, np.int64)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - run_start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )
