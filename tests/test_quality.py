"""Tests that data quality checks fail on invalid tables and estimates stay within tolerance."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from landfall.analytics.ports import approx_travellers_by_port
from landfall.model.tables import (
    ARRIVALS,
    DIMENSIONS,
    NEWS,
    NOTIFICATIONS,
    ORIGINS,
    STATES,
    VISAS,
)
from landfall.operators.frames import create_empty_df, union_all
from landfall.plain_sql import get_plain_sql
from landfall.plans.build import build_star
from landfall.plans.dimensions import store_dimensions
from landfall.quality import checks
from landfall.quality.assessment import approx_column_profile
from landfall.quality.relationships import fact_grain_report
from landfall.quality.validation import (
    QUARANTINED_ARRIVALS,
    VALID_ARRIVALS,
    validate_and_write,
)
from landfall.storage.lake import Lake
from tests.support.compare import query_tables, collect_sorted_rows
from tests.support.records import make_arrival, make_raw_star


@pytest.fixture(scope="module")
def damaged(spark):
    """Return a lake with three copies of one arrival, an empty news table and no states table."""
    star, lake = make_raw_star(spark), Lake(spark)
    store_dimensions(star, lake, set(DIMENSIONS) - {ARRIVALS, NEWS, STATES})
    lake.replace(ARRIVALS, union_all([star.arrivals()] * 3))
    lake.replace(NEWS, create_empty_df(spark, NEWS.columns))
    star.dimension(STATES).write.parquet(f"{lake.path(STATES).uri}_old")
    return lake


def test_full_report_lists_all_failures_including_missing_table(spark, damaged):
    report = checks.full_report(damaged, make_raw_star(spark)).collect()
    assert len(report) == 3 * len(DIMENSIONS)
    assert {row[:4] for row in report if not row.passed} == {
        (ARRIVALS.name, "duplicate_keys", 1, 0),
        (ARRIVALS.name, "row_count", 3, 1),
        (NEWS.name, "row_count", 0, 1),
        (NEWS.name, "rows_with_a_key", 0, 1),
        (ORIGINS.name, "rows_with_a_key", 1, 2),
        (STATES.name, "duplicate_keys", None, 0),
        (STATES.name, "row_count", None, 4),
        (STATES.name, "rows_with_a_key", None, 1),
    }


def test_expectations_are_configurable_and_blocking_failures_raise(spark, damaged):
    lenient_expectations = [checks.Expectation(ARRIVALS, repeated_keys=1, row_count=3)]
    checks.assert_checks_passed(
        checks.full_report(damaged, make_raw_star(spark), lenient_expectations)
    )
    duplicate_report_df = checks.source_duplicate_report(
        make_raw_star(spark, arrivals=[make_arrival(), make_arrival()])
    )
    assert not duplicate_report_df.first().passed
    checks.assert_checks_passed(duplicate_report_df)
    unmet_expectations = [checks.Expectation(VISAS, row_count=4)]
    with pytest.raises(checks.QualityError, match=VISAS.name):
        checks.assert_checks_passed(
            checks.row_count_report(damaged, make_raw_star(spark), unmet_expectations)
        )


def test_grain_check_detects_duplicate_and_orphaned_fact_rows(spark, lake):
    build_star(make_raw_star(spark), lake)
    modified_df = lake.read(NOTIFICATIONS).withColumn("cidemo_count", lit(None))
    lake.append(NOTIFICATIONS, modified_df)
    assert collect_sorted_rows(fact_grain_report(lake)) == [
        (date(2016, 4, 1), 2, 1, 1, 1, False),
        (date(2016, 4, 2), 0, 0, 0, 0, True),
    ]


def test_validation_stores_each_raw_record_in_exactly_one_table(spark, lake):
    invalid_row = make_arrival(None, i94mon=5, depdate=1, biryear=1905.5, i94port="alc")
    star = make_raw_star(
        spark,
        arrivals=[
            make_arrival(1.5),
            make_arrival(2, biryear=None, depdate=None),
            invalid_row,
            invalid_row,
        ],
    )
    validate_and_write(star.source("arrivals"), star.labels, lake)
    reasons = "no_id,wrong_period,early_departure,bad_birth_year,unknown_port"
    assert collect_sorted_rows(lake.read(VALID_ARRIVALS), "cicid") == [(1.5,), (2.0,)]
    assert (
        collect_sorted_rows(lake.read(QUARANTINED_ARRIVALS), "biryear", "reasons")
        == [(1905.5, reasons)] * 2
    )


@pytest.mark.parametrize("tables", ["sample_root", "awkward_root", "empty_root"])
def test_approx_column_profile_is_within_tolerance(spark, request, tables):
    root = request.getfixturevalue(tables)
    profile = approx_column_profile(spark, root).collect()
    assert len(profile) == 23
    for row in profile:
        column = pq.read_table(f"{root}/{row.source_name}.parquet")[
            row.column_name
        ].to_pandas()
        non_missing = column[column.notna() & (column != "")]
        assert (row.row_count, row.missing_rows) == (
            len(column),
            len(column) - len(non_missing),
        )
        assert row.distinct_values == pytest.approx(
            non_missing.nunique(), rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["sample_root", "awkward_root", "empty_root"])
def test_approx_traveller_counts_are_within_tolerance(spark, request, tables):
    root = request.getfixturevalue(tables)
    sql = f"""
        SELECT imm_port, date_trunc('month', imm_arrival_date)::DATE AS arrival_month,
            count(DISTINCT imm_main_cic_id)
        FROM ({get_plain_sql("arrival_records")})
        WHERE imm_main_cic_id IS NOT NULL AND imm_port IS NOT NULL AND imm_arrival_date IS NOT NULL
        GROUP BY CUBE (imm_port, arrival_month)
    """
    exact_counts = {row[:2]: row[2] for row in query_tables(root, sql).fetchall()}
    approx_counts = {
        row[:2]: row[2] for row in approx_travellers_by_port(spark, root).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
