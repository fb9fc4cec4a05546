"""Hash integer rows, sum them by key and compress them for a shuffle, all within a task.

Rows are stored as a two-dimensional array of non-negative integers with shape (columns, rows).
"""

import struct
from collections.abc import Iterable
from functools import cache

import numpy as np
import zstandard

_DENSE_RANGE_PER_VALUE = 16
_BLOCK_HEADER = struct.Struct("<BQ")


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each row."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = extend_hash(hashes, column)
    return hashes


def extend_hash(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Mix another column into the row hashes, using the SplitMix64 constants."""
    mixed = hashes + (column + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def build_sort_keys(columns: np.ndarray) -> np.ndarray:
    """Encode each row as a single integer that preserves equality and lexicographic order."""
    keys = np.zeros(columns.shape[1], np.int64)
    key_range = 1
    for column in columns:
        column_range = int(column.max(initial=0)) + 1
        if key_range * column_range >= 2**63:
            column, column_range = compute_dense_ranks(column, column_range)
        if key_range * column_range >= 2**63:
            keys, key_range = compute_dense_ranks(keys, key_range)
        keys = keys * column_range + column
        key_range = key_range * column_range
    return keys


def compute_dense_ranks(values: np.ndarray, limit: int) -> tuple[np.ndarray, int]:
    """Return zero-based dense ranks and the distinct count. All values must be below `limit`."""
    if limit > _DENSE_RANGE_PER_VALUE * len(values):
        distinct, ranks = np.unique(values, return_inverse=True)
        return ranks, len(distinct)
    present = np.zeros(limit, bool)
    present[values] = True
    return present.cumsum(dtype=np.int32).take(values).astype(np.int64) - 1, int(
        present.sum()
    )


def sum_by_key(rows: np.ndarray, n_key_columns: int) -> np.ndarray:
    """Group by the first `n_key_columns` columns and sum the rest. Output is sorted by key."""
    keys = build_sort_keys(rows[:n_key_columns])
    order = np.argsort(keys)
    is_first = np.diff(keys.take(order), prepend=-1) != 0
    summed = rows.take(order.compress(is_first), axis=1)
    duplicates = np.flatnonzero(~is_first)
    groups = duplicates - np.arange(1, len(duplicates) + 1)
    duplicates = order.take(duplicates)
    for source, target in zip(rows[n_key_columns:], summed[n_key_columns:]):
        np.add.at(target, groups, source.take(duplicates))
    return summed


def pack_block(rows: np.ndarray) -> bytes:
    """Serialize sorted rows: delta-encode the first column and compress byte planes separately."""
    rows = np.array(rows, "<i8", order="C")
    rows[0, 1:] -= rows[0, :-1]
    widths = bytes(
        -(-int(largest).bit_length() // 8) for largest in rows.max(axis=1, initial=0)
    )
    stream = _get_compressor().compressobj(size=sum(widths) * rows.shape[1])
    parts = [_BLOCK_HEADER.pack(*rows.shape), widths]
    for column, width in zip(rows.view(np.uint8), widths):
        for byte in range(width):
            parts.append(stream.compress(column[byte::8].tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack_block(block: bytes) -> np.ndarray:
    """Deserialize a block produced by `pack_block`."""
    n_columns, n_rows = _BLOCK_HEADER.unpack_from(block)
    payload_offset = _BLOCK_HEADER.size + n_columns
    widths = block[_BLOCK_HEADER.size : payload_offset]
    planes = np.frombuffer(
        _get_decompressor().decompress(block[payload_offset:]), np.uint8
    )
    planes = iter(planes.reshape(sum(widths), n_rows))
    rows = np.zeros((n_columns, n_rows), "<i8")
    for column, width in zip(rows.view(np.uint8), widths):
        for byte in range(width):
            column[byte::8] = next(planes)
    np.cumsum(rows[0], out=rows[0])
    return rows


@cache
def _get_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def _get_decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
