"""Test table writes, overwrites, updates and releases, including crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, lit, raise_error, when

from landfall.operators.frames import create_literal_df, create_empty_df
from landfall.storage import upserts
from landfall.storage.lake import Lake, MissingTableError, Rewrite
from landfall.storage.releases import ReleaseStore
from landfall.storage.scratch import Scratch, get_checkpoint_dir
from landfall.storage.table import Table
from landfall.storage.upserts import append_new
from tests.support.compare import collect_sorted_rows
from tests.support.faults import SimulatedCrash, inject_crash

DAY_1, DAY_2 = date(1, 1, 1), date(2016, 4, 2)
NOTES = Table("layer", "notes", {"day": "date", "note": "string"}, ["note"], ["day"])
TOTALS = Table("layer", "totals", {"total": "bigint"})
INITIAL_NOTES = [(None, "undated"), (DAY_1, "one"), (DAY_2, "two")]


def notes(lake, rows):
    return create_literal_df(
        lake.spark, [(day and str(day), note) for day, note in rows], NOTES.columns
    )


@pytest.fixture
def filled(lake):
    lake.replace(NOTES, notes(lake, INITIAL_NOTES))
    return lake


def test_round_trip_preserves_null_partitions_column_order_and_empty_tables(filled):
    assert collect_sorted_rows(filled.read(NOTES)) == INITIAL_NOTES
    filled.replace(NOTES, create_empty_df(filled.spark, NOTES.columns))
    assert filled.read(NOTES).dtypes == list(NOTES.columns.items())
    assert filled.read(NOTES).isEmpty()


def test_table_without_success_marker_is_missing(lake):
    notes(lake, INITIAL_NOTES).drop("day").write.parquet(
        (lake.path(NOTES) / "day=2016-04-01").uri
    )
    lake.replace_partitions(
        NOTES, notes(lake, [(DAY_2, "a later partition finishes nothing")])
    )
    for table in (NOTES, TOTALS):
        with pytest.raises(MissingTableError):
            lake.read(table)


def test_table_is_missing_after_failed_initial_load_until_retry_succeeds(lake):
    failing_df = notes(lake, INITIAL_NOTES).withColumn(
        "note", raise_error(lit("made-up failure"))
    )
    with pytest.raises(PySparkException):
        lake.replace_partitions(NOTES, failing_df)
    with pytest.raises(MissingTableError):
        lake.read(NOTES)
    lake.replace_partitions(NOTES, notes(lake, INITIAL_NOTES))
    assert collect_sorted_rows(lake.read(NOTES)) == INITIAL_NOTES


def test_small_upserts_are_visible_immediately_and_defer_rewrites_until_compaction(
    filled, monkeypatch
):
    def upsert_note(day, note, year):
        received_at = lit(f"{year}-01-01").cast("timestamp_ntz")
        updates_df = notes(filled, [(day, note)]).withColumn("received_at", received_at)
        upserts.upsert_newest(filled, NOTES.versioned, updates_df)

    monkeypatch.setattr(upserts, "BATCHES_PER_COMPACTION", 3)
    partition_dir = filled.path(NOTES) / NOTES.partition(DAY_2)
    original_files = partition_dir.names()
    upsert_note(DAY_2, "one", 2017)
    upsert_note(None, "one", 2016)
    upsert_note(DAY_2, "new", 2016)
    expected = [(None, "undated"), (DAY_2, "new"), (DAY_2, "one"), (DAY_2, "two")]
    assert (
        collect_sorted_rows(filled.read(NOTES)) == expected
        and partition_dir.names() == original_files
    )

    with inject_crash(Lake, "replace_partitions"), pytest.raises(SimulatedCrash):
        upsert_note(DAY_2, "undated", 2016)
    expected = [*expected[1:], (DAY_2, "undated")]
    assert collect_sorted_rows(filled.read(NOTES)) == expected
    upsert_note(DAY_2, "undated", 2016)
    parquet_df = filled.spark.read.schema(NOTES.schema).parquet(filled.path(NOTES).uri)
    assert collect_sorted_rows(
        parquet_df, "day", "note"
    ) == expected and not filled.pending_batches(NOTES)

    upsert_note(DAY_2, "lost in a rebuild", 2016)
    filled.replace(NOTES, notes(filled, INITIAL_NOTES))
    assert collect_sorted_rows(filled.read(NOTES)) == INITIAL_NOTES


def test_replace_partitions_overwrites_or_clears_only_target_partitions(filled):
    untouched_dir = filled.path(NOTES) / NOTES.partition(DAY_1)
    original_files = untouched_dir.names()
    target_partitions = [
        NOTES.partition(day) for day in (None, DAY_2, date(2020, 1, 1))
    ]
    filled.replace_partitions(NOTES, notes(filled, [(DAY_2, "new")]), target_partitions)
    assert collect_sorted_rows(filled.read(NOTES)) == [(DAY_1, "one"), (DAY_2, "new")]
    assert untouched_dir.names() == original_files


def test_staging_failure_leaves_table_unchanged(filled):
    failing_df = filled.read(NOTES).withColumn(
        "note", raise_error(lit("made-up failure"))
    )
    with pytest.raises(PySparkException):
        filled.update(Rewrite(NOTES, failing_df))
    assert collect_sorted_rows(filled.read(NOTES)) == INITIAL_NOTES


@pytest.mark.parametrize(
    "partitions", [None, [NOTES.partition(DAY_1), NOTES.partition(DAY_2)]]
)
def test_update_interrupted_during_copy_recovers_without_data_loss(filled, partitions):
    updated_df = filled.read(NOTES).withColumn(
        "day", when(isnotnull("day"), lit(DAY_2))
    )
    rewrite = Rewrite(
        NOTES, updated_df.dropna() if partitions else updated_df, partitions
    )
    with inject_crash(Lake, "_copy_in"), pytest.raises(SimulatedCrash):
        filled.update(rewrite, Rewrite(TOTALS, filled.spark.range(3, 4).toDF("total")))
    # Simulate the worst case: a partition's old files are deleted and its new ones not yet copied.
    partition_dir = filled.path(NOTES) / NOTES.partition(DAY_2)
    create_empty_df(filled.spark, {"note": "string"}).write.mode("overwrite").parquet(
        partition_dir.uri
    )

    expected = [(None, "undated"), (DAY_2, "one"), (DAY_2, "two")]
    assert collect_sorted_rows(filled.read(NOTES)) == expected
    filled.finish_update(NOTES)
    parquet_df = filled.spark.read.schema(NOTES.schema).parquet(filled.path(NOTES).uri)
    assert collect_sorted_rows(parquet_df, "day", "note") == expected
    assert collect_sorted_rows(filled.read(TOTALS)) == [(3,)]


def test_replace_discards_interrupted_update(filled):
    with inject_crash(Lake, "_copy_in"), pytest.raises(SimulatedCrash):
        filled.update(Rewrite(NOTES, notes(filled, [(DAY_2, "stale")])))
    filled.replace(NOTES, notes(filled, [(DAY_2, "rebuilt")]))
    filled.finish_update(NOTES)
    assert collect_sorted_rows(filled.read(NOTES)) == [(DAY_2, "rebuilt")]


def test_append_excludes_uncommitted_files_from_killed_job(filled):
    new_df = notes(filled, [(DAY_2, "new")])
    # Spark's output committer keeps completed task files here until the whole job succeeds.
    uncommitted_dir = filled.path(NOTES) / "_temporary/0/task_of_a_killed_job"
    new_df.write.partitionBy("day").parquet(uncommitted_dir.uri)
    append_new(filled, NOTES, new_df)
    assert collect_sorted_rows(filled.read(NOTES).filter("note = 'new'")) == [
        (DAY_2, "new")
    ]


def test_current_release_is_most_recently_published(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    assert releases.current() is None
    for name in ("b", "c", "b"):
        releases.publish(name)
        assert releases.current().root.uri == releases.lake(name).root.uri


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_path(spark):
    with Scratch(spark) as other_scratch:
        with Scratch(spark) as scratch:
            assert scratch.keep(spark.range(3)).count() == 3
            assert Path(scratch.path.uri).parent == Path(get_checkpoint_dir(spark).uri)
        assert other_scratch.path.exists() and not scratch.path.exists()


def test_write_and_read_leave_session_config_unchanged(spark, lake):
    original_conf = spark.conf.getAll
    lake.replace_all(
        {NOTES: notes(lake, INITIAL_NOTES), TOTALS: spark.range(1).toDF("total")}
    )
    lake.read(NOTES)
    assert spark.conf.getAll == original_conf
