"""Full build of the ten lake tables from the delivered SAS, CSV and codebook files."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, struct

from landfall.model.notifications import DEFAULT_RULES, NotificationRules
from landfall.model.star import RawStar, Star, StoredStar, find_lake
from landfall.model.tables import (
    ARRIVALS,
    COMPLETE_LOOKUPS,
    DIMENSIONS,
    NOTIFICATIONS,
    PERSONAL,
    STAR_TABLES,
)
from landfall.operators.frames import union_all
from landfall.plans.dimensions import store_dimensions
from landfall.plans.facts import store_fact
from landfall.session import run_concurrently
from landfall.sources.deliveries import (
    FILE_SOURCE_BY_TABLE,
    Deliveries,
    log_unreadable_files,
)
from landfall.storage.lake import Lake
from landfall.storage.scratch import Scratch
from landfall.storage.table import Table

UNREADABLE_FILES = Table(
    "reports",
    "unreadable_files",
    {
        "source_name": "string",
        "file_id": "bigint",
        "file_name": "string",
        "problem": "string",
    },
)
_RUN_ID_MARKER = "_RUN_ID"


def build_star(
    star: Star,
    lake: Lake,
    rules: NotificationRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> None:
    """Overwrite the dimensions and complete lookups, then build the fact table from them.

    An interrupted build can be rerun without cleanup. A retry with the same `run_id` skips tables
    that were already completed. The run ID marker is written only once a table is complete and is
    stored in the table's directory, so overwriting the table removes it.
    """

    def is_done(table: Table) -> bool:
        marker = lake.path(table) / _RUN_ID_MARKER
        return bool(run_id) and lake.has(table) and marker.read_text() == run_id

    def mark_done(table: Table) -> None:
        if run_id:
            (lake.path(table) / _RUN_ID_MARKER).write_text(run_id)

    def write_table(table: Table, df: DataFrame) -> None:
        lake.replace(table, df)
        mark_done(table)

    def make_write_tasks(tables: Iterable[Table]) -> list[Callable[[], None]]:
        return [partial(write_table, table, star.dimension(table)) for table in tables]

    pending = [table for table in DIMENSIONS + COMPLETE_LOOKUPS if not is_done(table)]
    if pending and is_done(NOTIFICATIONS):
        # Invalidate the fact table: it is only complete alongside the dimensions it was built from.
        (lake.path(NOTIFICATIONS) / _RUN_ID_MARKER).write_text("")
    # Arrival files must be decoded before their dimensions are written; other tables need not wait.
    arrival_tables = [table for table in pending if table in (ARRIVALS, PERSONAL)]
    other_tasks = make_write_tasks(
        table for table in pending if table not in arrival_tables
    )
    run_concurrently(
        lake.spark,
        [
            lambda: run_concurrently(lake.spark, make_write_tasks(arrival_tables)),
            *other_tasks,
        ],
    )
    if not is_done(NOTIFICATIONS):
        store_fact(StoredStar(lake), lake, rules)
        mark_done(NOTIFICATIONS)


def get_table_sizes(lake: Lake, tables: Iterable[Table] = STAR_TABLES) -> DataFrame:
    """Return the row count and partition count of each stored table."""

    def get_size(table: Table) -> DataFrame:
        partition_count = lit(0).cast("bigint")
        if table.partition_by:
            partition_count = count_distinct(struct(*table.partition_by))
        return lake.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(table.layer).alias("layer"),
            count("*").alias("row_count"),
            partition_count.alias("partition_count"),
        )

    return union_all(get_size(table) for table in tables)


def build_lake(
    spark: SparkSession,
    source_root: str,
    lake_root: str | None = None,
    rules: NotificationRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Build all ten tables from the delivered files and return their sizes.

    Unreadable files are skipped, logged and recorded in `reports/unreadable_files`. If a required
    source is missing entirely, the build fails before overwriting any table.
    """
    lake = Lake(spark, lake_root)
    with Scratch(spark) as scratch:
        deliveries = Deliveries(spark, source_root, scratch)
        deliveries.require(*FILE_SOURCE_BY_TABLE.values())
        build_star(RawStar(deliveries.from_files), lake, rules, run_id)
        lake.replace(UNREADABLE_FILES, deliveries.unreadable())
    log_unreadable_files(lake.read(UNREADABLE_FILES))
    return get_table_sizes(lake)


def get_or_build_lake(spark: SparkSession, root: str, *tables: Table) -> Lake:
    """Return the lake at `root`, or build a temporary one with `tables` if it holds raw tables."""
    lake = find_lake(spark, root)
    if lake is None:
        star, lake = RawStar.at(spark, root), Lake(spark)
        tasks = [
            partial(
                store_dimensions, star, lake, [t for t in tables if t in DIMENSIONS]
            )
        ]
        if NOTIFICATIONS in tables:
            tasks.append(partial(store_fact, star, lake))
        run_concurrently(spark, tasks)
    return lake
