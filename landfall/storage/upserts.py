"""Upsert rows into stored tables, at a cost that scales with the incoming data.

A correction may move a record to another partition, so merging it means rewriting whole
partitions. Each delivery's newer versions are therefore first appended to the table's pending
rows, which are immediately visible (merge-on-read). `compact` later merges many deliveries into
the base partitions at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, struct

from landfall.operators.dedupe import latest_per_key, supersedes
from landfall.operators.frames import union_all
from landfall.operators.joins import (
    build_bloom_filter,
    narrow_to_keys,
    split_by_bloom_filter,
    null_safe_anti_join,
)
from landfall.storage.lake import Lake, Rewrite
from landfall.storage.scratch import Scratch
from landfall.storage.table import (
    BATCH_COLUMN,
    INSERTED_COLUMN,
    VERSION_COLUMN,
    Table,
    is_replacement,
)

BATCHES_PER_COMPACTION = 30


def find_newer_versions(
    existing_df: DataFrame, incoming: DataFrame, table: Table, scratch: Scratch
) -> DataFrame:
    """Return incoming rows that are the latest for their key, with the stored row as struct `previous`.

    The key must be a single non-null column. That column alone identifies the keys with multiple
    versions and the partitions with conflicting rows. Only those partitions are read in full, and
    only those versions are shuffled; rows with a unique key pass through without a shuffle. The
    result is valid only while `scratch` exists.
    """
    key = col(*table.key)
    incoming = incoming.select(*table.columns)
    existing_keys_df, _ = split_by_bloom_filter(
        existing_df.select(key), key, build_bloom_filter(incoming, key)
    )
    version_counts_df = (
        incoming.select(key)
        .union(existing_keys_df)
        .groupBy(key)
        .agg(count("*").alias("_versions"))
    )
    duplicate_key_filter = scratch.keep(
        build_bloom_filter(version_counts_df.filter(col("_versions") > 1), key)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        incoming, key, duplicate_key_filter
    )
    previous_df, _ = split_by_bloom_filter(existing_df, key, duplicate_key_filter)
    previous_df = previous_df.filter(
        table.within(get_partition_paths(previous_df, table))
    )
    previous_df = previous_df.select(key, struct(*table.columns).alias("previous"))
    latest_df = latest_per_key(candidates_df, table.key, VERSION_COLUMN)
    previous = col("previous")
    value_columns = [
        name for name in table.columns if name not in (*table.key, VERSION_COLUMN)
    ]
    newer_df = latest_df.join(
        previous_df.hint("merge"), list(table.key), "left"
    ).filter(
        previous[VERSION_COLUMN].isNull()
        | supersedes(previous, value_columns, VERSION_COLUMN)
    )
    return union_all([newer_df, unique_df])


def plan_pending_batch(lake: Lake, table: Table, newer_df: DataFrame) -> Rewrite:
    """Plan the write that adds the output of `find_newer_versions` to a table's pending rows."""
    batch_id = max(lake.pending_batches(table), default=0) + 1
    batch_df = newer_df.withColumns(
        {INSERTED_COLUMN: isnull("previous"), BATCH_COLUMN: lit(batch_id)}
    )
    return Rewrite(
        table.pending, batch_df, [table.pending.partition(batch_id)], rebalance=False
    )


def commit_newer_versions(lake: Lake, table: Table, newer_df: DataFrame) -> None:
    """Make the output of `find_newer_versions` visible to readers, and compact the table if due."""
    lake.finish_update(table)
    lake.append(
        table.pending, plan_pending_batch(lake, table, newer_df).rows, rebalance=False
    )
    compact(lake, table, BATCHES_PER_COMPACTION)


def upsert_newest(lake: Lake, table: Table, incoming: DataFrame) -> None:
    """Upsert the latest version of each key. Idempotent and independent of delivery order."""
    with Scratch(lake.spark) as scratch:
        if lake.is_new(table):
            latest_df = find_newer_versions(incoming.limit(0), incoming, table, scratch)
            output_df = lake.laid_out(table, latest_df.drop("previous"), incoming)
            lake.replace_partitions(table, output_df, rebalance=False)
        else:
            lake.finish_update(table)
            commit_newer_versions(
                lake,
                table,
                find_newer_versions(lake.read(table), incoming, table, scratch),
            )


def compact(lake: Lake, table: Table, min_batches: int = 1) -> None:
    """Merge pending rows into the affected partitions once at least `min_batches` are pending."""
    lake.finish_update(table)
    if len(lake.pending_batches(table)) >= min_batches:
        table = table.versioned
        pending_df = lake.stored_rows(table.pending)
        key = col(*table.key)
        base_df = lake.settled_rows(table)
        superseded_df = narrow_to_keys(
            base_df, key, pending_df.filter(is_replacement())
        )
        partitions = get_partition_paths(union_all([pending_df, superseded_df]), table)
        merged_df = lake.stored_rows(table).filter(table.within(partitions))
        all_versions_df = union_all(
            [base_df.filter(table.within(partitions)), pending_df]
        )
        empty_df = lake.stored_rows(table.pending).limit(0)
        compaction = Rewrite(
            table,
            lake.laid_out(table, merged_df, all_versions_df),
            partitions,
            rebalance=False,
        )
        lake.update(compaction, Rewrite(table.pending, empty_df))


def upsert(lake: Lake, table: Table, df: DataFrame) -> None:
    """Insert rows, replacing any with the same key. The key must determine the partition."""
    with Scratch(lake.spark) as scratch:
        df = scratch.keep(df)
        partitions = get_partition_paths(df, table)
        existing_df = lake.stored_rows(table).filter(table.within(partitions))
        merged_df = null_safe_anti_join(existing_df, df, table.key).unionByName(df)
        lake.update(Rewrite(table, merged_df, partitions))


def append_new(lake: Lake, table: Table, df: DataFrame) -> None:
    """Append the rows whose key is not already in the table.

    A retry deduplicates against whatever the failed attempt wrote, so nothing is appended twice.
    Only existing rows that match a new row on the first key column are shuffled, and if the key
    includes the partition columns, only the partitions present in `df` are read.
    """
    if not lake.path(table).exists():
        lake.append(table, df)
        return
    with Scratch(lake.spark) as scratch:
        df, existing_df = scratch.keep(df), lake.stored_rows(table)
        if table.partition_by and set(table.partition_by) <= set(table.key):
            existing_df = existing_df.filter(build_partition_filter(df, table))
        existing_keys_df = narrow_to_keys(
            existing_df.select(*table.key), col(table.key[0]), df
        )
        lake.append(table, null_safe_anti_join(df, existing_keys_df, table.key))


def build_partition_filter(df: DataFrame, table: Table) -> Column:
    """Build a filter that restricts a table to the partitions present in `df`."""
    return table.within(get_partition_paths(df, table))


def get_partition_paths(df: DataFrame, table: Table) -> list[str]:
    """Collect the distinct partition paths: no more values than Spark itself tracks for a write."""
    paths_df = df.select(*table.partition_by).distinct().select(table.partition_of())
    return sorted(path for (path,) in paths_df.collect())
