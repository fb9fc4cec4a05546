"""Run this library's Python code on Arrow batches inside Spark tasks."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.storage.scratch import Scratch

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package so executors don't need it installed."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: float = math.inf
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of roughly `target_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, resources.files("landfall"), "landfall")
        zip_path = Scratch.until_exit(spark).path / "landfall-tasks.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.qualified())
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(
    archive: zipfile.ZipFile, package_dir: Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
