"""A data lake of plain Parquet tables under one root, read by name with their declared schemas."""

import json
import secrets
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from landfall.operators.dedupe import first_per_key
from landfall.operators.frames import create_empty_df, union_all
from landfall.operators.joins import bloom_anti_join
from landfall.session import run_concurrently, get_parallelism, tuned
from landfall.storage.paths import StoragePath
from landfall.storage.scratch import Scratch
from landfall.storage.table import BATCH_COLUMN, VERSION_COLUMN, Table, is_replacement

_SUCCESS_MARKER = "_SUCCESS"
_FIRST_LOAD = "_FIRST_LOAD"
_STREAM_METADATA_DIR = "_spark_metadata"

# With fewer shuffle partitions, several of the twelve months would hash to the same writer.
_MIN_WRITE_TASKS = 64
# Opening many partition directories is slow even for little data, so spread them across tasks.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# Maximum number of partitions that one task can write row versions to concurrently.
_MAX_OPEN_PARTITIONS = 32
# By default, Spark first sorts a task's rows by partition, which spills a whole file's rows.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_PARTITIONS + 1)
}
# On a mounted disk Hadoop adds a checksum file to every file, though Parquet has its own checksums.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class MissingTableError(LookupError):
    """Raised when a table was never written or its write did not complete."""


@dataclass(frozen=True)
class Rewrite:
    """Replacement rows for the given partitions of a table, or for the whole table."""

    table: Table
    rows: DataFrame
    partitions: list[str] | None = None
    rebalance: bool = True


class Lake:
    """Reads and writes declared tables. Each table supports one writer at a time.

    If no root is given, the lake uses a temporary directory on shared storage that is deleted when
    the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Scratch.until_exit(spark).path if root is None else StoragePath(spark, root)
        )

    def path(self, table: Table) -> StoragePath:
        """Return the table's directory."""
        return self.root / table.layer / table.name

    def has(self, table: Table) -> bool:
        """Return whether the table was completely written. A directory alone does not count."""
        is_committed = any(
            (self.path(table) / marker).exists()
            for marker in (_SUCCESS_MARKER, _STREAM_METADATA_DIR)
        )
        return is_committed or bool(self._recorded_rewrites(table))

    def is_new(self, table: Table) -> bool:
        """Return whether the table was never written or has only an incomplete initial load."""
        table_dir = self.path(table)
        return not self.has(table) and (
            not table_dir.exists() or (table_dir / _FIRST_LOAD).exists()
        )

    def start_if_new(self, table: Table) -> None:
        """Initialize a partitioned table as empty if it is new."""
        if self.is_new(table):
            self.replace_partitions(table, create_empty_df(self.spark, table.columns))

    def read(self, table: Table) -> DataFrame:
        """Read a committed table with its declared types and column order."""
        if not self.has(table):
            raise MissingTableError(f"no finished table at {self.path(table).uri}")
        return self.stored_rows(table)

    def stored_rows(self, table: Table) -> DataFrame:
        """Read any rows stored so far, merged with pending versions, for incremental jobs."""
        base_df = self.settled_rows(table)
        if not self.pending_batches(table):
            return base_df
        pending_df = self._scan(table.pending)
        key_columns = list(table.key)
        # After an interrupted update, the base rows may already include the inserted versions.
        is_update = lit(True) if self._recorded_rewrites(table) else is_replacement()
        inserts_df = pending_df.filter(~is_update)
        updates_df = pending_df.filter(is_update)
        combined_df = base_df.union(inserts_df.select(*table.columns))
        latest_df = first_per_key(updates_df, key_columns, [desc(BATCH_COLUMN)])
        return bloom_anti_join(combined_df, col(*key_columns), updates_df).union(
            latest_df.select(*table.columns)
        )

    def pending_batches(self, table: Table) -> list[int]:
        """Return the IDs of the pending batches awaiting compaction."""
        name_parts = (name.partition("=") for name in self.path(table.pending).names())
        return [
            int(batch_id)
            for column, _, batch_id in name_parts
            if column == BATCH_COLUMN
        ]

    def settled_rows(self, table: Table) -> DataFrame:
        """Read the table's base partitions, ignoring pending versions."""
        staged_rewrites = self._recorded_rewrites(table)
        if not staged_rewrites:
            return self._scan(table)
        rewrite = staged_rewrites[0]
        is_unaffected = (
            lit(False)
            if rewrite.partitions is None
            else ~table.within(rewrite.partitions)
        )
        return union_all(
            [self._scan(table).filter(is_unaffected), rewrite.rows]
        ).select(*table.columns)

    def laid_out(
        self, table: Table, df: DataFrame, size_estimate_df: DataFrame
    ) -> DataFrame:
        """Distribute row versions for a write with `rebalance=False`.

        Rows in the few large partitions are not shuffled; the rest are rebalanced to limit the file
        count. `size_estimate_df` is a cheaper DataFrame with about the same partition sizes.
        """
        counts_df = size_estimate_df.groupBy(*table.partition_by).agg(
            F.count("*").alias("_rows")
        )
        partition_sizes = dict(
            counts_df.select(table.partition_of(), "_rows").collect()
        )
        size_threshold = sum(partition_sizes.values()) / _MAX_OPEN_PARTITIONS
        large_partitions = [
            partition
            for partition, size in partition_sizes.items()
            if size >= size_threshold
        ]
        if len(large_partitions) == len(partition_sizes):
            return df
        is_large = table.within(large_partitions)
        return df.filter(is_large).union(self._rebalanced(table, df.filter(~is_large)))

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite a whole table. `df` must not read from that table.

        Rebalancing coalesces small partitions into one file each and splits large ones across many
        tasks. Disable it for data that is already well distributed.
        """
        self._write(table, df, "overwrite", rebalance)
        self._clear_record(table)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *item) for item in tables.items()]
        )

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows to a table, creating it if needed."""
        self._write(table, df, "append", rebalance)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `partitions`.

        A new table is committed once its initial load completes. A table left uncommitted by
        another kind of write stays uncommitted.
        """
        table_dir = self.path(table)
        if not table_dir.exists():
            (table_dir / _FIRST_LOAD).write_text("")
        existing_files = {
            partition: (table_dir / partition).names() for partition in partitions
        }
        self._write(table, df, "overwrite", rebalance, overwrite="dynamic")
        # A dynamic overwrite skips partitions that get no rows, so their old files remain.
        for partition, file_names in existing_files.items():
            if file_names and (table_dir / partition / file_names[-1]).exists():
                empty_df = create_empty_df(self.spark, table.columns).drop(
                    *table.partition_by
                )
                empty_df.write.mode("overwrite").parquet((table_dir / partition).uri)
        if (table_dir / _FIRST_LOAD).exists():
            (table_dir / _SUCCESS_MARKER).write_text("")

    def update(self, rewrite: Rewrite, *related_rewrites: Rewrite) -> None:
        """Rewrite a table from its own rows, without data loss if the job is interrupted.

        The new rows are fully staged, then recorded in a manifest, and only then copied into place.
        A failure before the manifest is written leaves the tables unchanged. After that point,
        reading the first table returns the new rows, and `finish_update` completes the copy.
        `related_rewrites` cover other tables that must change with the first one or not at all.
        """
        rewrites = (rewrite, *related_rewrites)
        scratch = Scratch(self.spark, self.root / "_updates")
        try:
            staging_pairs = zip(self._stages(scratch.path), rewrites)
            write_jobs = [
                partial(staging.replace, r.table, r.rows, r.rebalance)
                for staging, r in staging_pairs
            ]
            run_concurrently(self.spark, write_jobs)
            self.finish_update(rewrite.table)
        except Exception:
            scratch.remove()
            raise
        manifest = {
            "staged_in": scratch.path.uri.rpartition("/")[2],
            "rewrites": [[asdict(r.table), r.partitions] for r in rewrites],
        }
        self._record(rewrite.table).write_text(json.dumps(manifest))
        self.finish_update(rewrite.table)
        scratch.remove()

    def finish_update(self, table: Table) -> None:
        """Apply any rewrites in the table's manifest, including those of related tables."""
        staged_rewrites = self._recorded_rewrites(table)
        if staged_rewrites:
            run_concurrently(
                self.spark,
                [partial(self._copy_in, rewrite) for rewrite in staged_rewrites],
            )
            self._clear_record(table)

    def _copy_in(self, rewrite: Rewrite) -> None:
        if rewrite.partitions is None:
            self._write(rewrite.table, rewrite.rows, "overwrite", rebalance=False)
        else:
            self.replace_partitions(
                rewrite.table, rewrite.rows, rewrite.partitions, rebalance=False
            )

    def _stages(self, staging_dir: StoragePath) -> Iterator["Lake"]:
        """Generate a separate staging lake per updated table, since table paths may be nested."""
        return (Lake(self.spark, (staging_dir / str(index)).uri) for index in count())

    def _record(self, table: Table) -> StoragePath:
        return self.root / "_updates" / f"{table.layer}.{table.name}.json"

    def _clear_record(self, table: Table) -> None:
        if self._record(table).exists():
            self._record(table).write_text("")

    def _recorded_rewrites(self, table: Table) -> list[Rewrite]:
        try:
            manifest = json.loads(self._record(table).read_text())
        except json.JSONDecodeError:
            # An empty manifest means the update completed; a partially written one was never applied.
            return []
        staging_lakes = self._stages(self.root / "_updates" / manifest["staged_in"])
        targets = [
            (Table(**fields), partitions) for fields, partitions in manifest["rewrites"]
        ]
        return [
            Rewrite(t, staging.read(t), parts)
            for staging, (t, parts) in zip(staging_lakes, targets)
        ]

    def _scan(self, table: Table) -> DataFrame:
        table_dir = self.path(table)
        if not table_dir.exists():
            return create_empty_df(self.spark, table.columns)
        # By default, Spark runs a separate listing task for each of thousands of daily partitions.
        with tuned(
            self.spark, {_LISTING_PARALLELISM_KEY: str(get_parallelism(self.spark))}
        ):
            df = (
                self.spark.read.options(**_PAGE_CHECKSUM_OPTIONS)
                .schema(table.schema)
                .parquet(table_dir.uri)
            )
        return df.selectExpr(*table.columns)

    def _rebalanced(self, table: Table, df: DataFrame) -> DataFrame:
        num_partitions_arg = (
            [max(get_parallelism(self.spark), _MIN_WRITE_TASKS)]
            if table.partition_by
            else []
        )
        return df.hint("rebalance", *num_partitions_arg, *table.partition_by)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        rebalance: bool,
        overwrite: str = "static",
    ) -> None:
        df = df.selectExpr(
            *[
                f"CAST({name} AS {data_type})"
                for name, data_type in table.columns.items()
            ]
        )
        if rebalance:
            df = self._rebalanced(table, df)
        options = {
            "partitionOverwriteMode": overwrite,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            # A job commit includes every completed task with its attempt ID, even from a killed write.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        spark_conf = {}
        if table.partition_by:
            options |= _NO_CHECKSUM_FILE_OPTIONS
            spark_conf |= _SMALL_PARTITION_CONF
        if table.partition_by and VERSION_COLUMN in table.columns:
            # Each row version is written three times: to pending, to staging and to its partition.
            options["compression"] = "zstd"
            spark_conf |= {} if rebalance else _CONCURRENT_WRITERS_CONF
        writer = df.write.mode(mode).options(**options).partitionBy(*table.partition_by)
        with tuned(df.sparkSession, spark_conf):
            writer.parquet(self.path(table).uri)
