"""Read WARC archives in parallel byte ranges, verifying every record boundary.

A payload may contain anything, even complete records, so record boundaries cannot be determined
from a single range. Each task therefore emits every candidate record offset along with the offset
of its successor. The actual records form the chain that begins at the start of the file. Pointer
jumping finds this chain: first within each range, leaving each candidate with a pointer to where
its chain exits the range, and then across ranges in Spark, using O(log n) joins for a file with n
ranges.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence, struct

from landfall.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Reader,
    iter_records,
    next_record_offset,
)
from landfall.operators.batches import map_batches
from landfall.operators.joins import join_salting_hot_keys
from landfall.storage.scratch import Scratch, materialize
from landfall.storage.task_files import open_file

logger = logging.getLogger(__name__)

_BYTES_PER_TASK = 64 << 20
_LOCATION_COLUMNS = ["file", "offset"]
_RECORD_SCHEMA = "file string, offset long, headers map<string, string>, payload binary"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain breaks before the end of the file."""


def read_warc(
    spark: SparkSession,
    paths: str | Sequence[str],
    range_bytes: int = 8 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files at or under `paths`.

    The columns are `file`, `offset`, `record_type`, `record_id`, `refers_to`, `url`, `headers`
    (keyed by lowercase name) and `payload`. Missing fields are null. Compressed files must have
    one gzip member per record. Each task holds one range and one record in memory at a time.

    A corrupt or truncated file fails the job. With `strict=False`, the records before the
    corruption are returned and its offset is logged. Empty files and directories produce no rows.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load(paths, pathGlobFilter="*.{warc,warc.gz}")
    files = listing.select(col("path").alias("file"), col("length").alias("size"))
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    starts = explode(sequence(lit(0), col("size") - 1, lit(range_bytes).cast("long")))
    ranges = files.filter("size > 0").select("file", starts.alias("offset"))
    with Scratch(spark) as scratch:
        candidates = map_batches(
            ranges.repartition(num_partitions, *_LOCATION_COLUMNS),
            partial(_find_candidates, range_bytes),
            "file string, offset long, jump long",
        )
        entry_points = materialize(
            _find_range_starts(scratch.keep(candidates), scratch)
        )
    read_records = partial(_read_chains, range_bytes, strict)
    return map_batches(
        entry_points.repartition(num_partitions, *_LOCATION_COLUMNS),
        read_records,
        _RECORD_SCHEMA,
    ).select(
        *_LOCATION_COLUMNS,
        col("headers")["warc-type"].alias("record_type"),
        col("headers")["warc-record-id"].alias("record_id"),
        col("headers")["warc-refers-to"].alias("refers_to"),
        col("headers")["warc-target-uri"].alias("url"),
        "headers",
        "payload",
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct with `columns` from the record that holds each record's payload.

    For a revisit this is the referenced record, or null if it is missing. For any other record it
    is the record itself. `records` is scanned multiple times, so materialize it first.
    """
    original = struct(*columns)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).withColumn("original", original)
    originals_by_id = originals.selectExpr(
        "record_id AS refers_to", "original"
    ).dropDuplicates(["refers_to"])
    revisits = records.filter(is_revisit).drop("original")
    return originals.unionByName(
        join_salting_hot_keys(revisits, originals_by_id, ["refers_to"], "left")
    )


def _find_range_starts(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the offset of the first actual record in each range that has one.

    After k iterations, each `jump` spans 2^k ranges along the chain, and the first 2^k entry
    points of each file are marked as reached.
    """
    is_start = col("offset") == 0

    def get_jump_targets(pointers: DataFrame) -> DataFrame:
        return pointers.select("file", col("jump").alias("offset")).dropna().distinct()

    entry_points = get_jump_targets(candidates).union(
        candidates.filter(is_start).select(_LOCATION_COLUMNS)
    )
    pointers = candidates.join(entry_points, _LOCATION_COLUMNS, "left_semi").withColumn(
        "reached", is_start
    )
    pointers = scratch.keep(pointers)
    while not pointers.filter(is_start & isnotnull("jump")).isEmpty():
        reachable = get_jump_targets(pointers.filter("reached")).withColumn(
            "marked", lit(True)
        )
        next_pointers = pointers.select(
            "file", col("offset").alias("jump"), col("jump").alias("further")
        )
        pointers = scratch.keep(
            pointers.join(reachable, _LOCATION_COLUMNS, "left")
            .join(next_pointers, ["file", "jump"], "left")
            .selectExpr(
                *_LOCATION_COLUMNS,
                "further AS jump",
                "reached OR marked IS NOT NULL AS reached",
            )
        )
    return pointers.filter("reached").select(_LOCATION_COLUMNS)


def _find_candidates(
    range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record with the offset where its chain enters a later range, or null."""
    for file, start in _places(batches):
        stop, compressed = start + range_bytes, file.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with _open_range_reader(file, start, stop + len(magic)) as (read, size):
            matches = re.finditer(
                re.escape(magic), read(start, range_bytes + len(magic) - 1)
            )
            match_offsets = (start + match.start() for match in matches)
            # Always emit offset 0 so that corruption at the start of a file is also detected.
            chain = {0: size} if start == 0 else {}
            chain |= {
                offset: successor
                for offset in match_offsets
                if (successor := next_record_offset(read, offset, compressed))
            }
        if chain:
            offsets = np.fromiter(chain, np.int64)
            exit_offsets = _find_chain_ends(
                offsets, np.fromiter(chain.values(), np.int64)
            )
            jumps = pa.array(
                exit_offsets, mask=(exit_offsets < stop) | (exit_offsets >= size)
            )
            yield pa.record_batch(
                {"file": [file] * len(chain), "offset": offsets, "jump": jumps}
            )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each chain to its first successor not in `offsets`, which must be sorted ascending."""
    successor_indices = np.searchsorted(offsets, successors)
    has_next = offsets.take(successor_indices, mode="clip") == successors
    pointers = np.where(has_next, successor_indices, np.arange(len(offsets)))
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return successors[pointers]


def _read_chains(
    range_bytes: int, strict: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file, start in _places(batches):
        stop = (start // range_bytes + 1) * range_bytes
        compressed = file.endswith(".gz")
        rows, buffered_bytes, end = [], 0, start
        with _open_range_reader(file, start, stop) as (read, size):
            for offset, end, headers, payload in iter_records(
                read, start, stop, compressed
            ):
                rows.append(
                    {
                        "file": file,
                        "offset": offset,
                        "headers": headers,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(payload)
                if buffered_bytes >= range_bytes:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
            if end < size and (
                end < stop or not next_record_offset(read, end, compressed)
            ):
                if strict:
                    raise CorruptArchiveError(
                        f"{file} has no readable record at byte {end}"
                    )
                logger.warning("%s has no readable record at byte %d", file, end)
        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    for batch in batches:
        yield from zip(batch["file"].to_pylist(), batch["offset"].to_pylist())


@contextmanager
def _open_range_reader(uri: str, start: int, stop: int) -> Iterator[tuple[Reader, int]]:
    """Yield a reader and the file size, prefetching [`start`, `stop`) in a single request."""
    with open_file(uri) as file:
        size = file.size()
        buffer = file.read_at(min(stop, size) - start, start)

        def read(offset: int, count: int) -> bytes:
            end = min(offset + count, size)
            if end <= offset or start <= offset and end <= stop:
                return buffer[offset - start : end - start]
            return file.read_at(end - offset, offset)

        yield read, size
