"""Tests for the notification fact and article labelling rules, using hand-written rows."""

from datetime import date

import pytest

from landfall.analytics.news import (
    covid_abstracts,
    newest_articles,
    news_training_labels,
)
from landfall.model.attributes import keyword_label, training_label
from landfall.model.notifications import NotificationRules, build_notification_fact
from tests.support.compare import collect_sorted_rows
from tests.support.records import (
    APRIL_1,
    make_arrival,
    make_article,
    city,
    make_raw_star,
    write_sources,
)


def test_city_filter_uses_inclusive_count_threshold_and_rounds_age_half_up(spark):
    cities = [city(age, median_age=age) for age in ("29.4", "29.5", "31.4", "31.5")]
    cities += [city(count, race_count=count) for count in ("29999", "30000")]
    fact_df = build_notification_fact(
        make_raw_star(spark, city_demographics=[*cities, city(state_code="ak")])
    )
    assert collect_sorted_rows(fact_df, "cidemo_city") == [
        ("29.5",),
        ("30000",),
        ("31.4",),
    ]


def test_fact_deduplicates_before_filtering_by_date(spark):
    arrivals = [
        make_arrival(1),
        make_arrival(1, arrdate=APRIL_1 - 1),
        make_arrival(2),
        make_arrival(2, i94mon=5),
    ]
    articles = [make_article(key) for key in ("a", "b", None)]
    articles += [make_article(key, publish_time="2015-01-01") for key in ("b", None)]
    fact_df = build_notification_fact(
        make_raw_star(spark, arrivals=arrivals, articles=articles)
    )
    assert collect_sorted_rows(fact_df, "imm_main_cic_id", "news_cord_uid") == [
        (2, "a")
    ]


def test_notification_rules_are_configurable(spark):
    star = make_raw_star(
        spark,
        arrivals=[make_arrival(1), make_arrival(2, i94mon=5, arrdate=APRIL_1 + 30)],
        articles=[
            make_article("april"),
            make_article("may", publish_time="2016-05-01"),
        ],
        city_demographics=[city(), city("Nome", median_age="50", race_count="9")],
    )
    may_1 = date(2016, 5, 1)
    rules = NotificationRules(
        may_1, may_1, 5, min_group_count=9, min_median_age=40, max_median_age=50
    )
    fact_df = build_notification_fact(star, rules)
    assert collect_sorted_rows(fact_df, "news_cord_uid", "cidemo_city") == [
        ("may", "Nome")
    ]
    with pytest.raises(ValueError):
        NotificationRules(first_day=may_1)


def test_city_keys_distinguish_null_positions_and_empty_strings(spark):
    cities = [
        city("x", state_name=None),
        city(None, state_name="x"),
        city("", state_name="x"),
    ]
    keys = collect_sorted_rows(
        make_raw_star(spark, city_demographics=cities).demographics(), "cidemo_id"
    )
    assert len(set(keys)) == 3


@pytest.mark.parametrize(
    ("title", "abstract", "established", "strict"),
    [
        ("post-covid", None, "Covid_News_Abstract_Null", "Covid_News_Abstract_Null"),
        ("post-covid", "", "Covid_News_Abstract_Null", "Covid_News_Abstract"),
        ("COVID-19", None, "Covid_News_Abstract_Null", "Other News"),
        (None, "text", "Covid_News_Abstract", "Other News"),
    ],
)
def test_training_and_keyword_labels(spark, title, abstract, established, strict):
    news_df = make_raw_star(
        spark, articles=[make_article(title=title, abstract=abstract)]
    ).news()
    assert news_df.select(training_label(), keyword_label()).first() == (
        established,
        strict,
    )


def test_labelled_articles_are_sorted_by_publish_time_descending(spark, awkward_root):
    publish_dates = [
        row.news_publish_time
        for row in news_training_labels(spark, awkward_root).collect()
    ]
    assert publish_dates == sorted(publish_dates, reverse=True)
    latest_rows = newest_articles(spark, awkward_root).collect()
    assert [row.news_publish_time for row in latest_rows] == publish_dates[:20]


def test_title_pattern_supports_regex(spark, tmp_path):
    root = write_sources(
        tmp_path, articles=[make_article("a"), make_article("b", title="SARS-CoV-2")]
    )
    assert collect_sorted_rows(
        covid_abstracts(spark, root, r"(?i)^sars\b"), "news_cord_uid"
    ) == [("b",)]
