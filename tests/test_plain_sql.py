"""Tests that every job with a reference SQL query matches it and has scalable query plans."""

from functools import partial

import pytest

from landfall.catalog import discover_entry_points
from landfall.operators import joins
from landfall.plain_sql import has_plain_sql, get_plain_sql
from landfall.session import run_concurrently
from tests.support.compare import assert_matches_sql
from tests.support.plans import assert_plans_scale, written_frames

JOBS = {
    name: job for name, job in discover_entry_points().items() if has_plain_sql(name)
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, sample_root, awkward_root, empty_root, name):
    def run_and_compare(root):
        result_df = JOBS[name](spark.newSession(), root)
        assert_matches_sql(result_df, root, get_plain_sql(name))
        return result_df

    # Small tables leave most cores idle, so check the three datasets concurrently.
    comparisons = [
        partial(run_and_compare, root)
        for root in (sample_root, awkward_root, empty_root)
    ]
    with written_frames() as written_dfs:
        result_dfs = run_concurrently(spark, comparisons)
    run_concurrently(
        spark, [partial(assert_plans_scale, df) for df in result_dfs + written_dfs]
    )


@pytest.mark.parametrize(
    "name",
    [
        "arrivals_decoded",
        "articles_during_stay",
        "fact_notification",
        "stream_feed_quality",
    ],
)
def test_job_matches_reference_sql_when_lookups_exceed_broadcast_limit(
    spark, awkward_root, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_matches_sql(
        JOBS[name](spark, awkward_root), awkward_root, get_plain_sql(name)
    )
