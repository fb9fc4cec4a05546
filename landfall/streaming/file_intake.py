"""Ingest SAS arrival files as they land, exactly once, deduplicating them by content."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    min_by,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.model.dimensions import cast_arrivals
from landfall.model.tables import ARRIVAL_ID, ARRIVALS
from landfall.operators.joins import join_lookup, null_safe_anti_join
from landfall.sources.deliveries import log_unreadable_files
from landfall.sources.files import with_digest
from landfall.sources.sas import scan_sas
from landfall.sources.tables import ARRIVAL_FIELDS
from landfall.storage.lake import Lake
from landfall.storage.scratch import Scratch
from landfall.storage.table import Table
from landfall.storage.upserts import append_new
from landfall.streaming.feeds import replay_sources
from landfall.streaming.sinks import StreamSink

STAGED_ARRIVALS = Table(
    "staging",
    "arrival_records",
    ARRIVALS.columns | {"file_id": "bigint", "load_id": "bigint"},
    partition_by=[*ARRIVALS.partition_by, "load_id"],
)
INGESTED_FILES = Table(
    "reports",
    "taken_arrival_files",
    {
        "digest": "string",
        "file_id": "bigint",
        "file_name": "string",
        "problem": "string",
        "load_id": "bigint",
    },
    key=["digest"],
)


def take_in(files: DataFrame, lake: Lake) -> None:
    """Stage the records from files with new content, and register those files in `INGESTED_FILES`.

    Duplicates are detected by digest, so they are neither shuffled nor decoded. Each micro-batch is
    one load, identified by a hash of its files, with its own partition under each month. A batch
    retried after a failure therefore overwrites its own rows instead of duplicating them.
    """
    ingested_df = lake.stored_rows(INGESTED_FILES)
    with Scratch(lake.spark) as scratch:
        distinct_digests_df = scratch.keep(
            with_digest(files)
            .groupBy("digest")
            .agg(
                F.min("file_id").alias("file_id"),
                min_by("file_name", "file_id").alias("file_name"),
            )
        )
        load_id = distinct_digests_df.agg(
            bit_xor(xxhash64("digest", "file_id"))
        ).first()[0]
        previous_loads_df = ingested_df.filter(col("load_id") != load_id)
        new_digests_df = scratch.keep(
            null_safe_anti_join(distinct_digests_df, previous_loads_df, ["digest"])
        )
        new_files_df = join_lookup(
            files, new_digests_df.select("file_id"), ["file_id"], "left_semi"
        )
        scanned_df = scratch.keep(scan_sas(new_files_df, ARRIVAL_FIELDS))

        load_id_col = lit(load_id).alias("load_id")
        records_df = cast_arrivals(
            scanned_df.filter(isnull("problem")), "file_id", load_id_col
        )
        lake.replace_partitions(STAGED_ARRIVALS, records_df)
        unreadable_df = scanned_df.filter(isnotnull("problem")).select(
            "file_id", "file_name", "problem"
        )
        log_unreadable_files(unreadable_df)
        entries_df = new_digests_df.join(
            unreadable_df, ["file_id", "file_name"], "left"
        ).select("*", load_id_col)
        append_new(lake, INGESTED_FILES, entries_df)


def start_file_intake(files: DataFrame, sink: StreamSink) -> list[StreamingQuery]:
    """Start ingesting a stream of delivered files. Unreadable files are reported and load no rows."""
    return [sink.each_batch(files, STAGED_ARRIVALS, partial(take_in, lake=sink.lake))]


def summarize_staged_by_month(staged_df: DataFrame) -> DataFrame:
    """Count the records, files and distinct travellers in each reporting month."""
    return staged_df.groupBy("imm_year", "imm_month").agg(
        count("*").alias("record_count"),
        count_distinct("file_id").alias("file_count"),
        count_distinct(ARRIVAL_ID).alias("travellers"),
    )


def stream_arrival_file_intake(spark: SparkSession, source_root: str) -> DataFrame:
    """Replay the delivered arrival files as a stream and summarize the staged records."""
    lake = Lake(spark)
    start_queries = partial(start_file_intake, sink=StreamSink(lake))
    replay_sources(spark, source_root, ["arrival_files"], start_queries)
    return summarize_staged_by_month(lake.read(STAGED_ARRIVALS))
