"""Test that outbreak predictions beat a naive baseline, use local news, and avoid data leakage."""

from datetime import date

from landfall.learning.outbreak_risk import outbreak_spread_prediction
from tests.support.compare import assert_same_rows
from tests.support.records import (
    APRIL_1,
    make_arrival,
    make_article,
    make_case_report,
    city,
    write_sources,
)

NEXT_WEEK = date(2016, 4, 4)


def test_predicted_cases_outperform_previous_week_baseline(spark, sample_root):
    predictions = outbreak_spread_prediction(spark, sample_root).toArrow().to_pandas()
    assert set(predictions.groupby("week_start").size()) == {
        predictions.state_code.nunique()
    }
    eval_df = predictions[predictions.week_start >= date(2016, 3, 1)]
    model_mae = (eval_df.observed_cases - eval_df.predicted_cases).abs().mean()
    assert (
        model_mae < 0.75 * (eval_df.observed_cases - eval_df.recent_cases).abs().mean()
    )


def test_risk_ranks_reflect_travel_and_local_news_without_data_leakage(spark, tmp_path):
    historical_tables = {
        "arrivals": [make_arrival(key, i94addr="AL") for key in range(6)]
        + [make_arrival(6)],
        "city_demographics": [city(), city("Cody", state_code="WY")],
    }

    def run_prediction(scenario, **overrides):
        root = write_sources(tmp_path / scenario, **historical_tables | overrides)
        return outbreak_spread_prediction(spark, root).drop("observed_cases").collect()

    def get_next_week_by_rank(rows):
        return sorted(
            (r for r in rows if r.week_start == NEXT_WEEK), key=lambda r: r.risk_rank
        )

    baseline_rows = get_next_week_by_rank(run_prediction("quiet"))
    ranking = [(row.state_code, row.main_gateway_state) for row in baseline_rows]
    assert ranking == [("AL", "AK"), ("AK", None), ("AZ", None), ("WY", None)]
    outbreak_article = make_article("local", title="Covid-19 in Cody")
    assert (
        get_next_week_by_rank(
            run_prediction("warned", local_articles=[outbreak_article])
        )[0].state_code
        == "WY"
    )

    rows_with_future_data = run_prediction(
        "future",
        arrivals=[
            *historical_tables["arrivals"],
            make_arrival(9, arrdate=APRIL_1 + 70, i94addr="AZ"),
        ],
        local_articles=[outbreak_article | {"publish_time": str(NEXT_WEEK)}],
        state_cases=[make_case_report(1, 5000, state_code="AZ", week_start=NEXT_WEEK)],
    )
    assert_same_rows(get_next_week_by_rank(rows_with_future_data), baseline_rows)
    assert len(rows_with_future_data) == 4 * 11
