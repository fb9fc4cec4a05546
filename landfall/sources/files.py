"""Represent source files as DataFrame rows.

A file table stores each file's `content` inline. Path-based rows have a `path` and a `length`
instead, and reader tasks fetch only the byte ranges they need, so files can be of any size.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    sha2,
    substring_index,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from landfall.operators.batches import map_batches
from landfall.storage.task_files import open_file

# Input size limit for one streaming micro-batch.
BATCH_BYTES = 16 * 1024**3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ISSUE_MONTH_PATTERN = r"(?<![0-9])([0-9]{4})[-_]([0-9]{2})(?![0-9])"
_IDS_PER_MILLISECOND = 2**20
_TASK_BYTES = 64 * 1024 * 1024


def load_files(
    spark: SparkSession, paths: str | Sequence[str], glob: str = "*"
) -> DataFrame:
    """List files recursively as `file_id`, `file_name`, `received_at`, `path` and `length`."""
    return _select_file_metadata(_list_files(spark, paths, glob), "path", "length")


def stream_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Stream the files arriving in a folder, with the same schema as `load_files`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(pathGlobFilter=glob, recursiveFileLookup=True)
    return _select_file_metadata(
        reader.load(folder, maxBytesPerTrigger=BATCH_BYTES), "path", "length"
    )


def load_code_books(
    spark: SparkSession, paths: str | Sequence[str], glob: str = "*"
) -> DataFrame:
    """Load UTF-8 label files as code book editions, using the `code_books` table schema.

    The issue date comes from the month in the file name, e.g. `formats_2016_04.sas`, and falls
    back to the received date. Files received later have a higher `edition_id`.
    """
    year, month = (
        regexp_extract("file_name", _ISSUE_MONTH_PATTERN, group) for group in (1, 2)
    )
    file_name_date = concat_ws("-", year, month, lit("01")).try_cast("date")
    received_ms = unix_millis(col("received_at").cast("timestamp"))
    edition_id = received_ms * _IDS_PER_MILLISECOND + pmod(
        "file_id", lit(_IDS_PER_MILLISECOND)
    )
    return _select_file_metadata(_list_files(spark, paths, glob), "content").select(
        edition_id.alias("edition_id"),
        "file_name",
        coalesce(file_name_date, col("received_at").cast("date")).alias("issued_on"),
        col("content").cast("string"),
    )


def is_path_based(files: DataFrame) -> bool:
    """Return whether the rows reference files by path rather than storing their content inline."""
    return "path" in files.columns


def get_read_task_count(files: DataFrame, range_bytes: int) -> int:
    """Return the number of tasks to use for reading the byte ranges of path-based files."""
    range_count = files.agg(F.sum(ceil(col("length") / range_bytes))).first()[0] or 0
    cores = files.sparkSession.sparkContext.defaultParallelism
    return max(min(range_count, cores), range_count * range_bytes // _TASK_BYTES, 1)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time within a task, since each may contain an entire file."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def open_source_file(row: dict) -> pa.NativeFile:
    """Open a row's file within a task, from either its path or its inline content."""
    return (
        open_file(row["path"]) if row.get("path") else pa.BufferReader(row["content"])
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add a `digest` column with the SHA-256 hash of each file's content."""
    if not is_path_based(files):
        return files.withColumn("digest", sha2(col("content").cast("binary"), 256))
    schema = StructType([*files.schema, StructField("digest", StringType())])
    return map_batches(files, _add_digests, schema)


def _add_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(path: str) -> str:
        with open_file(path) as file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    for batch in batches:
        digests = pa.array(map(compute_digest, batch["path"].to_pylist()), pa.string())
        yield batch.append_column("digest", digests)


def _list_files(
    spark: SparkSession, paths: str | Sequence[str], glob: str
) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob, recursiveFileLookup=True
    )
    return reader.load([paths] if isinstance(paths, str) else list(paths))


def _select_file_metadata(files: DataFrame, *columns: str) -> DataFrame:
    return files.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        *columns,
    )
