"""Scratch directories on shared storage, for results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.session import is_local, run_concurrently
from landfall.storage.paths import StoragePath


def get_checkpoint_dir(spark: SparkSession) -> StoragePath:
    """Return the directory set in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return StoragePath(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")


class Scratch:
    """A new, uniquely named directory under `parent`, which defaults to the checkpoint directory.

    Scratch directories are the only thing the library ever deletes. When used as a context manager,
    the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: StoragePath | None = None):
        self.path = (
            parent or get_checkpoint_dir(spark)
        ) / f"landfall-{uuid.uuid4().hex}"
        self._system, self._made = self.path.handles()
        self._system.mkdirs(self._made)

    @classmethod
    def until_exit(cls, spark: SparkSession) -> "Scratch":
        """Create a directory deleted on application exit, for DataFrames returned to the caller."""
        scratch = cls(spark)
        scratch._system.deleteOnExit(scratch._made)
        return scratch

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory that this instance created."""
        self._system.delete(self._made, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet, truncating its lineage and giving Spark its size."""
        output_uri = (self.path / uuid.uuid4().hex).uri
        rows.write.parquet(output_uri)
        return rows.sparkSession.read.schema(rows.schema).parquet(output_uri)

    def keep_all(self, dfs: Sequence[DataFrame]) -> list[DataFrame]:
        """Call `keep` on several independent DataFrames concurrently."""
        return run_concurrently(
            dfs[0].sparkSession, [partial(self.keep, df) for df in dfs]
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in the checkpoint directory until application exit."""
    return Scratch.until_exit(rows.sparkSession).keep(rows)


def materialize_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently. See `materialize`."""
    return Scratch.until_exit(dfs[0].sparkSession).keep_all(dfs)
