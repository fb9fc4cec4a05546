"""Tests that models beat baselines on held-out data, avoid leakage and handle edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landfall.learning.article_ranking import personal_article_ranking
from landfall.learning.news_classifier import (
    covid_news_classifier,
    score_newer_articles,
)
from landfall.learning.outbreak_risk import outbreak_spread_prediction
from landfall.learning.segments import segment_travellers, traveller_segments
from landfall.learning.stay_length import (
    predict_stays,
    stay_length_model,
    valid_stay_days,
)
from landfall.learning.travel_mode import impute_modes, travel_mode_imputation
from landfall.model.star import RawStar
from tests.support.compare import collect_sorted_rows
from tests.support.plans import assert_plans_scale, written_frames
from tests.support.records import APRIL_1, make_arrival, make_article, make_raw_star

OCTOBER = date(2016, 10, 1)
LATER_SAS_DATE = APRIL_1 + 200


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_news_classifier_meets_auc_threshold_on_held_out_articles(spark, sample_root):
    scored = to_pandas(covid_news_classifier(spark, sample_root))
    positive_scores, negative_scores = (
        scored.score[scored.is_covid == label].to_numpy() for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.75
    assert scored.score.between(0, 1).all()


def test_title_does_not_affect_article_score(spark):
    train_articles = [
        make_article("a", abstract="virus"),
        make_article("b", title="Flu", abstract="weather"),
    ]
    texts = [("covid", "virus"), ("Flu", "virus"), ("covid", "weather"), ("covid", "")]
    test_articles = [
        make_article(
            f"n{index}", title=title, abstract=abstract, publish_time="2021-01-01"
        )
        for index, (title, abstract) in enumerate(texts)
    ]
    news_df = make_raw_star(spark, articles=train_articles + test_articles).news()
    scores = [
        score
        for *_, score in collect_sorted_rows(
            score_newer_articles(news_df, date(2021, 1, 1))
        )
    ]
    assert scores[0] == scores[1] > scores[3] > scores[2]


def test_stay_length_model_beats_median_baseline(spark, sample_root):
    train_df = (
        RawStar.at(spark, sample_root)
        .arrivals()
        .where(col("imm_arrival_date") < OCTOBER)
    )
    median = train_df.agg(F.median(valid_stay_days())).first()[0]
    predictions = to_pandas(stay_length_model(spark, sample_root))
    mae = (predictions.stay_days - predictions.predicted_days).abs().mean()
    assert mae <= 0.85 * (predictions.stay_days - median).abs().mean()
    assert (
        predictions.predicted_days.between(0, 365).all()
        and predictions.stay_days.isna().any()
    )


def test_models_trained_on_one_row_handle_unseen_categories(spark):
    unseen = make_arrival(
        2, arrdate=LATER_SAS_DATE, visatype=None, i94cit=7, i94port="NEW", i94mode=1
    )
    star = make_raw_star(spark, arrivals=[make_arrival(1, i94mode=3), unseen])
    assert collect_sorted_rows(predict_stays(star.travellers(), OCTOBER)) == [
        (2, None, pytest.approx(10))
    ]
    assert collect_sorted_rows(impute_modes(star.arrivals(), OCTOBER)) == [(2, 1, 3)]


def test_models_learn_high_cardinality_ports_and_origins(spark):
    arrivals = []
    for key in range(36_000):
        place_id = key // 4
        day = APRIL_1 if key % 4 else LATER_SAS_DATE
        fields = {
            "i94port": f"P{place_id}",
            "i94mode": place_id % 3 + 1,
            "i94cit": place_id,
        }
        arrivals.append(
            make_arrival(key, arrdate=day, depdate=day + 90 * (place_id % 2), **fields)
        )
    star = make_raw_star(spark, arrivals=arrivals)
    modes_df = impute_modes(star.arrivals(), OCTOBER)
    assert modes_df.where("imm_model = predicted_mode").count() == 9000
    predictions_by_stay = (
        to_pandas(predict_stays(star.travellers(), OCTOBER))
        .groupby("stay_days")
        .predicted_days
    )
    assert predictions_by_stay.max()[0] < predictions_by_stay.min()[90]


def test_mode_imputation_halves_errors_of_always_air_baseline(spark, sample_root):
    predictions = to_pandas(travel_mode_imputation(spark, sample_root))
    labelled = predictions[predictions.imm_model.isin([1, 2, 3])]
    assert (labelled.predicted_mode != labelled.imm_model).sum() <= (
        labelled.imm_model != 1
    ).sum() / 2
    assert set(predictions.predicted_mode) == {1, 2, 3}


def test_segments_have_low_variance_and_group_identical_points(spark, sample_root):
    travellers = to_pandas(traveller_segments(spark, sample_root))
    features = pd.DataFrame(
        {"age": travellers.age, "stay": np.log1p(travellers.stay_days)}
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(travellers.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.27 * (features**2).to_numpy().sum()
    assert set(travellers.segment) == set(range(6))
    assert travellers.groupby(["age", "stay_days"]).segment.nunique().max() == 1


def test_distinct_points_get_own_segment_when_fewer_than_k(spark):
    arrivals = [
        make_arrival(1),
        make_arrival(2),
        make_arrival(3, biryear=1950),
        make_arrival(4, biryear=1800),
    ]
    segmented_df = segment_travellers(
        make_raw_star(spark, arrivals=arrivals).travellers()
    )
    segments = dict(collect_sorted_rows(segmented_df, "imm_main_cic_id", "segment"))
    assert segments.keys() == {1, 2, 3} and segments[1] == segments[2] != segments[3]


@pytest.mark.parametrize("tables", ["awkward_root", "empty_root"])
@pytest.mark.parametrize(
    ("model", "is_valid"),
    [
        (covid_news_classifier, "score BETWEEN 0 AND 1"),
        (
            outbreak_spread_prediction,
            "risk_rank > 0 AND predicted_cases BETWEEN 0 AND 1e9",
        ),
        (
            personal_article_ranking,
            "nvl2(news_cord_uid, place <= 3 AND score >= 0, place IS NULL)",
        ),
        (stay_length_model, "predicted_days BETWEEN 0 AND 365"),
        (travel_mode_imputation, "predicted_mode IN (1, 2, 3)"),
        (traveller_segments, "segment BETWEEN 0 AND 5"),
    ],
)
def test_model_output_is_valid_for_edge_case_and_empty_tables(
    spark, request, tables, model, is_valid
):
    with written_frames() as written_dfs:
        result_df = model(spark, request.getfixturevalue(tables))
    assert_plans_scale(result_df, *written_dfs)
    rows = result_df.selectExpr(is_valid, "*").collect()
    assert all(row[0] for row in rows)
    assert rows or tables == "empty_root"
