"""Tests for full lake builds, restarts and publishing."""

import pytest

from landfall.catalog import discover_entry_points
from landfall.model.star import RawStar, find_lake
from landfall.model.tables import ARRIVALS, NEWS, NOTIFICATIONS, STAR_TABLES
from landfall.plain_sql import get_plain_sql
from landfall.plans.build import UNREADABLE_FILES, build_lake, build_star
from landfall.plans.publish import publish_if_valid, get_quarantine_table
from landfall.quality.file_audit import source_file_audit
from landfall.quality.relationships import fact_grain_report
from landfall.sources.deliveries import Deliveries, MissingSourceError
from landfall.storage.lake import Lake
from landfall.storage.releases import ReleaseStore
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.deliveries import EXPECTED_SIZES, write_delivered_files
from tests.support.faults import SimulatedCrash, inject_crash
from tests.support.records import make_arrival, make_article, make_raw_star


@pytest.fixture(scope="module")
def source_root(tmp_path_factory):
    return write_delivered_files(tmp_path_factory.mktemp("delivered"))


@pytest.fixture(scope="module")
def undisturbed(spark, source_root):
    lake = Lake(spark)
    return lake, build_lake(spark, source_root, lake.root.uri).collect()


@pytest.fixture(scope="module")
def awkward_lake(spark, awkward_root):
    lake = Lake(spark)
    build_star(RawStar.at(spark, awkward_root), lake)
    return lake


def test_builds_ten_tables_from_source_files(undisturbed):
    lake, sizes = undisturbed
    assert {
        row.table_name: (row.row_count, row.partition_count) for row in sizes
    } == EXPECTED_SIZES
    assert [row.table_name for row in sizes if row.layer == "fact_table"] == [
        "notification"
    ]
    skipped_files = collect_sorted_rows(lake.read(UNREADABLE_FILES), "file_name")
    assert skipped_files == [("june.sas7bdat",), ("keyless.csv",)]
    assert collect_sorted_rows(fact_grain_report(lake), "observed_rows", "passed") == [
        (0, True),
        (12, True),
    ]


def test_build_writes_no_tables_when_arrival_files_are_missing(
    spark, source_root, lake, monkeypatch
):
    original_table = Deliveries.table

    def fail_on_arrival_files(deliveries, name):
        if name == "arrival_files":
            raise MissingSourceError(name)
        return original_table(deliveries, name)

    monkeypatch.setattr(Deliveries, "table", fail_on_arrival_files)
    with pytest.raises(MissingSourceError):
        build_lake(spark, source_root, lake.root.uri)
    assert not lake.root.names()


def test_empty_sources_produce_empty_tables(spark, empty_root):
    row_counts = dict(
        collect_sorted_rows(build_lake(spark, empty_root), "table_name", "row_count")
    )
    assert row_counts.keys() == EXPECTED_SIZES.keys()
    assert row_counts[ARRIVALS.name] == row_counts[NOTIFICATIONS.name] == 0


@pytest.mark.parametrize(
    ("stop_at", "run_id"), [(NEWS, "nightly"), (NOTIFICATIONS, None)]
)
def test_restarted_build_matches_uninterrupted_build(
    spark, source_root, undisturbed, lake, stop_at, run_id
):
    with inject_crash(
        Lake, "replace", lambda table, *_: table == stop_at
    ), pytest.raises(SimulatedCrash):
        build_lake(spark, source_root, lake.root.uri, run_id=run_id)
    stale_partition = lake.path(stop_at) / stop_at.partition("2016-04-01")
    undisturbed[0].read(stop_at).drop(*stop_at.partition_by).write.parquet(
        stale_partition.uri
    )
    april_partition = lake.path(ARRIVALS) / ARRIVALS.partition(2016, 4)
    committed_files = april_partition.names()

    build_lake(spark, source_root, lake.root.uri, run_id=run_id)
    for table in STAR_TABLES:
        assert collect_sorted_rows(lake.read(table)) == collect_sorted_rows(
            undisturbed[0].read(table)
        )
    assert (april_partition.names() == committed_files) == bool(run_id)


def test_audit_detects_unreadable_empty_and_duplicate_files(spark, source_root):
    audit = {
        row.file_name: row for row in source_file_audit(spark, source_root).collect()
    }
    assert {name: (row.status, row.record_count) for name, row in audit.items()} == {
        "april.sas7bdat": ("ok", 4),
        "april_again.sas7bdat": ("ok", 4),
        "may.sas7bdat": ("ok", 1),
        "june.sas7bdat": ("unreadable", None),
        "metadata.csv": ("ok", 3),
        "none.csv": ("empty", 0),
        "keyless.csv": ("unreadable", None),
        "cities.csv": ("ok", 5),
    }
    original_id, duplicate_id = sorted(
        row.file_id for name, row in audit.items() if name.startswith("april")
    )
    duplicates = [
        (row.file_id, row.copy_of) for row in audit.values() if row.copy_of is not None
    ]
    assert duplicates == [(duplicate_id, original_id)]


def test_publishes_lake_only_when_validation_passes(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    valid_star = make_raw_star(
        spark,
        arrivals=[make_arrival(6), make_arrival(None)],
        articles=[make_article(), make_article(None)],
    )
    assert all(
        row.published for row in publish_if_valid(valid_star, releases).collect()
    )
    published_lake = releases.current()
    assert collect_sorted_rows(
        published_lake.read(get_quarantine_table(NEWS)), "news_cord_uid"
    ) == [(None,)]

    report_df = publish_if_valid(
        make_raw_star(spark, articles=[make_article(None)]), releases
    )
    assert collect_sorted_rows(report_df.filter("published OR NOT passed")) == [
        (NEWS.name, 0, 1, False, False)
    ]
    with inject_crash(Lake, "replace", lambda table, *_: table == NEWS), pytest.raises(
        SimulatedCrash
    ):
        publish_if_valid(valid_star, releases)

    current_lake = find_lake(spark, str(tmp_path))
    assert current_lake.root.uri == published_lake.root.uri
    fact_df = current_lake.read(NOTIFICATIONS)
    assert collect_sorted_rows(fact_df, "imm_per_cic_id", "news_cord_uid") == [
        ("6.0", "a1")
    ]


@pytest.mark.parametrize(
    "name",
    [
        "arrival_news_preview",
        "arrivals_decoded",
        "check_fact_grain",
        "check_foreign_keys",
        "fact_notification",
        "news_training_labels",
        "spread_by_travel_mode",
        "traveller_age_profile",
        "traveller_inbox",
    ],
)
def test_reports_on_built_lake_match_sql_on_raw_tables(
    spark, awkward_root, awkward_lake, name
):
    report_df = discover_entry_points()[name](spark, awkward_lake.root.uri)
    assert_matches_sql(report_df, awkward_root, get_plain_sql(name))
