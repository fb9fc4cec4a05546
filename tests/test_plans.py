"""Tests for the query plan properties that make the jobs scale."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank

from landfall.analytics.ports import port_surge_days
from landfall.model.notifications import build_notification_fact
from landfall.model.star import RawStar, StoredStar
from landfall.model.tables import ARRIVALS
from landfall.plans.dimensions import store_dimensions
from landfall.plans.monthly_load import load_months
from landfall.session import tuned
from tests.support.plans import assert_plans_scale, plan_of, written_frames


@pytest.fixture(scope="module")
def star(spark, awkward_root):
    with tuned(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield RawStar.at(spark, awkward_root)


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(3)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_plans_scale(unscalable_df)


def test_deduplication_applies_window_group_limit_before_single_shuffle(star):
    _, pre_shuffle_plan = plan_of(star.arrivals()).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_travellers_join_adds_no_shuffle_beyond_deduplication(star):
    assert plan_of(star.travellers()).count("Exchange") == 2


def test_report_prunes_columns_after_last_required_column(spark, star, awkward_root):
    plan = plan_of(port_surge_days(spark, awkward_root))
    assert "arrdate" in plan and not any(
        name in plan for name in ("depdate", "fltno", "gender")
    )


def test_load_months_pushes_down_month_filter(star, lake):
    with written_frames() as written_dfs:
        load_months(star.source("arrivals"), lake, [(2016, 4)])
    assert "GreaterThanOrEqual(i94mon,3.0)" in plan_of(written_dfs[0])


def test_fact_has_no_shuffle_or_sort_after_fan_out_join(star):
    plan = plan_of(
        build_notification_fact(star).sortWithinPartitions("news_publish_time")
    )
    post_join_plan, _ = plan.split("SortMergeJoin", 1)
    assert "Exchange" not in post_join_plan and "Sort" not in post_join_plan


def test_fact_prunes_stored_dimension_partitions_by_month_and_day(star, lake):
    store_dimensions(star, lake)
    with written_frames() as written_dfs:
        build_notification_fact(StoredStar(lake))
    scans = "".join(map(plan_of, written_dfs)).split("PartitionFilters: ")[1:]
    partition_filters = " ".join(scan.partition("]")[0] for scan in scans)
    assert (
        ARRIVALS.partition_by[1] in partition_filters
        and "news_publish_time" in partition_filters
    )
