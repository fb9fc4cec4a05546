"""Streaming sources: landing directories of Parquet files, live or replayed from history."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import timestamp_literal
from landfall.operators.frames import to_ddl_schema, union_all
from landfall.session import run_concurrently
from landfall.sources.deliveries import read_source
from landfall.sources.files import BATCH_BYTES
from landfall.sources.tables import SOURCE_COLUMNS
from landfall.storage.scratch import Scratch

REPLAY_BATCHES = 3
_POLL_SECONDS = 5


def open_feed(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a landing directory as a stream with the declared schema of raw table `table_name`.

    A backlog is processed oldest file first, in micro-batches of about `batch_bytes`.
    """
    reader = spark.readStream.schema(to_ddl_schema(SOURCE_COLUMNS[table_name]))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def replay(
    source_dfs: Mapping[str, DataFrame],
    start_queries: Callable[..., list[StreamingQuery]],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay raw tables through a streaming job in `received_at` order, to backfill or rebuild it.

    The data is split into `num_batches` periods with roughly equal row counts. After each one
    lands, `start_queries` is called with one stream per table, and the job resumes from its
    checkpoint and runs until it has caught up.
    """
    spark = next(iter(source_dfs.values())).sparkSession
    batch_filters = _build_replay_filters(source_dfs.values(), num_batches)
    with Scratch(spark) as scratch:
        staging_dir = scratch.path / "held"
        landing_dir = scratch.path / "landed"
        write_jobs = [
            partial(
                _stage_rows,
                df.filter(batch_filter),
                (staging_dir / f"{batch_id}/{name}").uri,
            )
            for batch_id, batch_filter in enumerate(batch_filters)
            for name, df in source_dfs.items()
        ]
        run_concurrently(spark, write_jobs)
        for batch_id in map(str, range(len(batch_filters))):
            (staging_dir / batch_id).move_to(landing_dir / batch_id)
            feeds = [
                open_feed(spark, (landing_dir / "*" / name).uri, name)
                for name in source_dfs
            ]
            await_all(start_queries(*feeds))


def replay_sources(
    spark: SparkSession,
    source_root: str,
    table_names: Iterable[str],
    start_queries: Callable[..., list[StreamingQuery]],
) -> None:
    """Call `replay` on the named raw tables under `source_root`."""
    replay(
        {name: read_source(spark, source_root, name) for name in table_names},
        start_queries,
    )


def _stage_rows(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, compression="zstd")


def _build_replay_filters(
    source_dfs: Iterable[DataFrame], num_batches: int
) -> list[Column]:
    """Build filters that split the rows by `received_at` into batches of roughly equal size."""
    received_at = col("received_at")
    timestamps_df = union_all(df.select(received_at) for df in source_dfs)
    quantiles = percentile_approx(
        received_at, [index / num_batches for index in range(num_batches)], 100
    )
    cutoffs = [
        timestamp_literal(cutoff)
        for cutoff in (timestamps_df.agg(quantiles).first()[0] or [])[1:]
    ]
    cumulative_filters = [
        lit(False),
        *[received_at <= cutoff for cutoff in cutoffs],
        lit(True),
    ]
    return [~previous & current for previous, current in pairwise(cumulative_filters)]
