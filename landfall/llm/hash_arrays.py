"""Counts keyed by 64-bit hash, stored in sorted arrays that tasks write and workers memory-map.

Part of each hash selects the shard file and another part selects a bucket of about eight entries,
so only the remainder is stored. With 32-bit remainders, the false-positive rate is about two per
billion lookups. Few rows of counts are distinct, so they are dictionary-encoded and each entry
stores only a row index.
"""

import hashlib
import os
import shutil
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from landfall.llm.count_rows import build_sort_keys
from landfall.storage.task_files import create_file, mounted_path, open_file

_ENTRIES_PER_BUCKET = 12
_MAX_MAPPED_FILES = 20_000


class _Shard(NamedTuple):
    bucket_starts: np.ndarray
    remainders: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """Sharded lookup table that maps each hash to `width` values, in `<prefix>-<shard>.arrow`.

    If `exact` is set, the full remainder is stored, so distinct hashes never collide.
    """

    prefix: str
    shards: int
    width: int
    exact: bool = False

    def by_shard(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition hashes by shard, yielding (shard, ascending indices) per non-empty group."""
        n_shards = np.uint64(self.shards)
        shard_ids = (hashes - hashes // n_shards * n_shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(shard_ids)))
        for shard, (start, end) in enumerate(pairwise(offsets.tolist())):
            if end > start:
                yield shard, order[start:end]

    def write(self, shard: int, hashes: np.ndarray, columns: np.ndarray) -> None:
        """Write a complete shard from its hashes and their value columns."""
        bits = (len(hashes) // _ENTRIES_PER_BUCKET).bit_length()
        buckets, remainders = self._split(hashes, bits)
        order = np.argsort(
            (buckets.view(np.uint64) << np.uint64(64 - bits)) | remainders
        )
        keys = build_sort_keys(columns)
        sorted_keys = np.sort(keys)
        distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
        row_numbers = distinct_keys.searchsorted(keys)
        distinct_indices = np.empty(len(distinct_keys), np.intp)
        distinct_indices[row_numbers] = np.arange(len(hashes))
        rows = columns.T[distinct_indices]
        offsets = np.append(0, np.cumsum(np.bincount(buckets, minlength=1 << bits)))
        arrays = (
            _downcast(offsets),
            remainders[order],
            _downcast(row_numbers)[order],
            _downcast(rows),
        )
        lists = [
            pa.LargeListArray.from_arrays([0, array.size], array.ravel())
            for array in arrays
        ]
        batch = pa.record_batch(lists, list(_Shard._fields))
        with create_file(self._file(shard)) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values as a (width, len(hashes)) array, with zeros for missing hashes."""
        values = np.zeros((len(hashes), self.width), np.int64)
        inverse_order = np.empty(len(hashes), np.intp)
        end = 0
        for shard_id, indices in self.by_shard(hashes):
            shard = _memory_map_shard(self._file(shard_id))
            start = end
            end = end + len(indices)
            inverse_order[indices] = np.arange(start, end)
            if len(shard.remainders):
                is_missing, entries = self._search(shard, hashes.take(indices))
                rows = shard.rows.reshape(-1, self.width)
                values[start:end] = rows.take(
                    shard.row_numbers.take(entries, mode="clip"), axis=0
                )
                values[start + np.flatnonzero(is_missing)] = 0
        return values.take(inverse_order, axis=0).T

    def _search(
        self, shard: _Shard, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search; return a mask of missing hashes and the entry indices."""
        buckets, targets = self._split(
            hashes, (len(shard.bucket_starts) - 2).bit_length()
        )
        pos, end = (
            shard.bucket_starts[shift:].take(buckets).astype(np.intp)
            for shift in (0, 1)
        )
        for power in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + (1 << power)
            advance = (probe < end) & (
                shard.remainders.take(probe, mode="clip") <= targets
            )
            pos += advance * (1 << power)
        return (pos == end) | (shard.remainders.take(pos, mode="clip") != targets), pos

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        quotients = hashes // np.uint64(self.shards)
        buckets = (quotients & np.uint64((1 << bucket_bits) - 1)).view(np.int64)
        return buckets, (quotients >> np.uint64(bucket_bits)).astype(
            "u8" if self.exact else "u4"
        )

    def _file(self, shard: int) -> str:
        return f"{self.prefix}-{shard:06d}.arrow"


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


@lru_cache(maxsize=_MAX_MAPPED_FILES)
def _memory_map_shard(uri: str) -> _Shard:
    """Memory-map a shard once per worker. All workers on the same host share the pages."""
    with pa.memory_map(mounted_path(uri) or _fetch_to_local(uri)) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return _Shard(*(column.values.to_numpy() for column in batch.columns))


def _fetch_to_local(uri: str) -> str:
    """Cache a remote file in the executor's SparkFiles directory so it can be memory-mapped."""
    local_path = os.path.abspath(
        SparkFiles.get(hashlib.sha256(uri.encode()).hexdigest())
    )
    if not os.path.exists(local_path):
        with open_file(uri) as source, create_file(local_path) as target:
            shutil.copyfileobj(source, target)
    return local_path
