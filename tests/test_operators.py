"""Brute-force and data skew tests for deduplication, joins, timelines and histograms."""

import random
import re
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, expr, spark_partition_id

from landfall.operators import joins
from landfall.operators.dedupe import latest_per_key, min_row_per_key
from landfall.operators.histograms import median, quantile, build_cumulative_histogram
from landfall.operators.timelines import build_cumulative_timeline
from landfall.session import tuned
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import plan_of


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(1)
    pools = [[None, *range(30)], [None, 1, 2], [None, "", "a"], [1, 2]]
    rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(120)]
    return spark.createDataFrame(rows, "key int, a int, b string, version int").cache()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame split into thirds: key 0, null keys and evenly distributed keys."""
    key = expr("CASE WHEN id < 2000 THEN 0 WHEN id >= 4000 THEN id % 500 END")
    return spark.range(6000).withColumn("key", key)


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def brute_force_best_per_key(rows, sort_key):
    keys = {row.key for row in rows}
    return [min((row for row in rows if row.key == key), key=sort_key) for key in keys]


def nulls_last(values):
    return [(value is None, value) for value in values]


@pytest.mark.parametrize("partitions", [1, 7])
def test_min_row_per_key_is_independent_of_partitioning(versions, partitions):
    deduped_df = min_row_per_key(versions.repartition(partitions), ["key"])
    assert_same_rows(
        deduped_df.collect(), brute_force_best_per_key(versions.collect(), nulls_last)
    )
    assert collect_sorted_rows(
        min_row_per_key(deduped_df, ["key"])
    ) == collect_sorted_rows(deduped_df)


@pytest.mark.parametrize("columns", [["key"], ["a"], ["key", "b"]])
def test_min_row_per_key_keeps_same_rows_with_column_pruning(versions, columns):
    full_df = min_row_per_key(versions, ["key"])
    assert collect_sorted_rows(
        min_row_per_key(versions, ["key"], columns)
    ) == collect_sorted_rows(full_df, *columns)


def test_latest_per_key_breaks_ties_by_smallest_row(versions):
    expected = brute_force_best_per_key(
        versions.collect(), lambda row: (-row.version, nulls_last(row))
    )
    assert_same_rows(latest_per_key(versions, ["key"], "version").collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("size_bytes", [None, 2**40], ids=["broadcast", "salted"])
def test_lookup_join_matches_plain_join(spark, skewed, how, size_bytes):
    lookup_df = spark.range(600).selectExpr(
        "nullif(id % 300, 7) AS key", "string(id) AS label"
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how, size_bytes)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("size", ["count", None])
def test_salted_join_splits_hot_keys_without_losing_rows(spark, skewed, size):
    counts_df = skewed.filter("key != 7").groupBy("key").count()
    joined_df = joins.join_salting_hot_keys(
        skewed, counts_df, ["key"], "left", size, rows_per_task=50
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(counts_df, "key", "left")
    )
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("key_type", ["bigint", "int", "double"])
def test_salted_join_splits_all_hot_keys_when_slot_count_is_exceeded(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(joins, "_HOT_KEY_SLOTS", 3)
    df = spark.range(4200).withColumn("key", expr("if(id < 4000, id % 20, id)"))
    counts_df = df.groupBy(col("key").cast(key_type).alias("key")).count()
    joined_df = joins.join_salting_hot_keys(
        df, counts_df, ["key"], size="count", rows_per_task=20
    )
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = joined_df.select(
            "id", "key", "count", spark_partition_id().alias("task")
        ).collect()
    expected = [(n, n % 20, 200) if n < 4000 else (n, n, 1) for n in range(4200)]
    assert sorted(row[:3] for row in actual) == expected
    assert all(
        len({row.task for row in actual if row.key == key}) > 1 for key in range(20)
    )


def test_tiled_join_distributes_skewed_date_across_partitions(spark, skewed):
    day = expr("date_add(DATE '2016-04-01', int(key))").alias("day")
    left_df = skewed.select("id", day)
    right_df = (
        spark.range(60)
        .withColumn("key", expr("nullif(id % 3, 2)"))
        .select(-col("id"), day)
    )
    joined_df = joins.tiled_join_on_date(
        left_df,
        right_df.toDF("other", "day"),
        "day",
        rows_per_tile=500,
        right_rows_per_tile=7,
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "day")
    )
    assert largest_task_share(joined_df) < 0.3


def test_broadcast_join_daily_rejects_variable_width_columns(spark):
    daily_df = spark.sql("SELECT DATE '2016-04-01' AS day, 'text' AS title")
    with pytest.raises(TypeError):
        joins.broadcast_join_daily(daily_df, daily_df, "day")


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_narrow_to_keys_filters_before_shuffle_regardless_of_key_count(
    skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    keys_df = skewed.filter("key IS NULL OR key % 3 = 2")
    filtered_df = joins.narrow_to_keys(skewed, col("key"), keys_df)
    scan_stage_plan = plan_of(filtered_df).split("Range")[0].rpartition("Exchange")[2]
    assert "BroadcastHashJoin" in scan_stage_plan
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(keys_df)


def test_tiled_join_partition_count_scales_with_output_size(spark):
    def get_num_partitions(num_rows):
        left_df, right_df = (
            spark.range(n).withColumn("day", current_date()) for n in (num_rows, 5000)
        )
        plan = plan_of(joins.tiled_join_on_date(left_df, right_df, "day"))
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    assert (
        get_num_partitions(100) == 8
        and 300 < get_num_partitions(100_000) < get_num_partitions(1_000_000) / 9
    )


def test_timeline_returns_running_totals_as_of_any_date(spark):
    days = [
        date(2, 3, 4),
        date(2015, 12, 31),
        date(2016, 1, 1),
        date(2016, 1, 1),
        date(2019, 6, 1),
    ]
    probes = [
        day + timedelta(offset) for day in days for offset in (-400, -1, 0, 1, 400)
    ]
    events_df = spark.createDataFrame([(day, 1) for day in days], "day date, n bigint")
    probes_df = spark.createDataFrame(
        [(day,) for day in [*probes, date.max, None]], "probe date"
    )
    timeline = build_cumulative_timeline(events_df, {"n": F.sum})

    expected = [
        (probe, sum(day <= probe for day in days) or None)
        for probe in [*probes, date.max]
    ]
    actual_df = timeline.as_of(probes_df, col("probe"), total=col("n"))
    assert_same_rows(actual_df.collect(), [*expected, (None, None)])
    assert timeline.days.count() < 4_000


def test_histogram_statistics_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(9) for _ in range(size)) for size in range(1, 21)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    counts_df = (
        spark.createDataFrame(rows, "size int, value int")
        .groupBy("size", "value")
        .count()
    )
    actual_df = (
        build_cumulative_histogram(counts_df, ["size"], "value", "count")
        .groupBy("size")
        .agg(median("value"), quantile("value", 0.75))
    )
    expected = [
        (n, statistics.median(v), v[(3 * n + 3) // 4 - 1]) for n, v in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)
