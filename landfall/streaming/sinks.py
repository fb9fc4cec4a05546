"""Streaming sinks that write to lake tables and keep each query's checkpoint in the same lake."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.session import SHUFFLE_PARTITIONS, get_parallelism, tuned
from landfall.storage.lake import Lake
from landfall.storage.table import Table


@dataclass(frozen=True)
class StreamSink:
    """Starts streaming queries that write to a lake and resume from their checkpoints on restart.

    With a trigger `interval` such as '1 minute', queries run until stopped; without one they
    process all available data and terminate.
    """

    lake: Lake
    interval: str | None = None

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append to an unpartitioned table exactly once, using Spark's transactional file sink."""
        writer = df.select(*table.columns).writeStream.format("parquet")
        return self._start(writer.option("path", self.lake.path(table).uri), table)

    def each_batch(
        self,
        df: DataFrame,
        table: Table,
        write_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Update a table by calling `write_batch` per micro-batch. A restart may replay a batch."""
        writer = df.writeStream.outputMode(mode).foreachBatch(
            lambda batch, _: write_batch(batch)
        )
        return self._start(writer, table)

    def _start(self, writer: DataStreamWriter, table: Table) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.lake.root / "_checkpoints" / table.layer / table.name
        with tuned(
            self.lake.spark, {SHUFFLE_PARTITIONS: str(get_parallelism(self.lake.spark))}
        ):
            return (
                writer.option("checkpointLocation", checkpoint.uri)
                .trigger(**trigger)
                .start()
            )
