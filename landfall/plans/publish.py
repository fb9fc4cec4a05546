"""Write-audit-publish: readers only see a lake release that has passed its quality checks."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from landfall.model.notifications import DEFAULT_RULES, NotificationRules
from landfall.model.star import RawStar, StoredStar
from landfall.model.tables import COMPLETE_LOOKUPS, DIMENSIONS, NOTIFICATIONS
from landfall.operators.frames import create_literal_df
from landfall.plans.dimensions import store_dimensions
from landfall.plans.facts import store_fact
from landfall.quality.checks import profile_keys
from landfall.session import run_concurrently
from landfall.storage.lake import Lake
from landfall.storage.releases import ReleaseStore
from landfall.storage.table import Table

RELEASE_REPORT = Table(
    "reports",
    "release_checks",
    {
        "table_name": "string",
        "row_count": "bigint",
        "quarantined_rows": "bigint",
        "passed": "boolean",
        "published": "boolean",
    },
)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for a dimension's null-key rows."""
    return replace(table, layer="quarantine", partition_by=())


def publish_if_valid(
    star: RawStar, releases: ReleaseStore, rules: NotificationRules = DEFAULT_RULES
) -> DataFrame:
    """Build a new release, validate it, and publish it if every table passes.

    A dimension passes if it is non-empty, has no null or duplicate keys, and its row count equals
    its source's distinct key count. The report is stored in the release and returned either way.
    """
    release_name = releases.new_name()
    lake = releases.lake(release_name)
    steps = [
        partial(_write_and_validate, star, lake, t, star.dimension(t))
        for t in DIMENSIONS
    ]
    results = run_concurrently(lake.spark, steps)
    store_dimensions(star, lake, COMPLETE_LOOKUPS)
    store_fact(StoredStar(lake), lake, rules)
    results.append((NOTIFICATIONS.name, lake.read(NOTIFICATIONS).count(), 0, True))

    all_passed = all(passed for *_, passed in results)
    report = [(*result, all_passed) for result in results]
    lake.replace(
        RELEASE_REPORT, create_literal_df(lake.spark, report, RELEASE_REPORT.columns)
    )
    if all_passed:
        releases.publish(release_name)
    return lake.read(RELEASE_REPORT)


def publish_checked_lake(
    spark: SparkSession,
    source_root: str,
    lake_root: str | None = None,
    rules: NotificationRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the lake from the raw tables, and publish it only if all checks pass."""
    releases = ReleaseStore(spark, Lake(spark, lake_root).root.uri)
    return publish_if_valid(RawStar.at(spark, source_root), releases, rules)


def _write_and_validate(
    star: RawStar, lake: Lake, table: Table, rows: DataFrame
) -> tuple[str, int, int, bool]:
    has_key = isnotnull(*table.key)
    lake.replace_all(
        {
            table: rows.filter(has_key),
            get_quarantine_table(table): rows.filter(~has_key),
        }
    )
    stored_stats = profile_keys(lake.read(table), table.key).first()
    source_stats = profile_keys(star.source_keys(table), table.key).first()
    passed = (
        0
        < stored_stats.row_count
        == stored_stats.distinct_keys
        == source_stats.distinct_keys
    )
    return (
        table.name,
        stored_stats.row_count,
        lake.read(get_quarantine_table(table)).count(),
        passed,
    )
