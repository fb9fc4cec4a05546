"""Tests for per-traveller ranking of already published articles, trained on reading history."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql.functions import desc

from landfall.learning.article_ranking import (
    generate_candidates,
    personal_article_ranking,
)
from landfall.model.dimensions import build_news_dimension
from landfall.model.star import RawStar
from landfall.sources.deliveries import read_source
from tests.support.compare import collect_sorted_rows
from tests.support.records import (
    APRIL_1,
    make_arrival,
    make_article,
    city,
    opening,
    write_sources,
)


def get_ranked_ids(spark, folder, count=3, **tables):
    ranking = {}
    ranked_df = personal_article_ranking(spark, write_sources(folder, **tables), count)
    for row in ranked_df.orderBy("place").collect():
        ranking.setdefault(row.imm_main_cic_id, []).append(row.news_cord_uid)
    return ranking


def test_ranks_outbreak_and_same_state_articles_first(spark, tmp_path):
    articles = [
        *[make_article(f"filler{i}", title="Flu") for i in range(5)],
        make_article("local", title="Flu", abstract="word " * 20_000 + "in Lake Town."),
        make_article("near_miss", title="Lake Townsend"),
        make_article("outbreak"),
        make_article("stale", publish_time="2015-03-17"),
        make_article("tomorrow", publish_time="2016-04-02"),
    ]
    arrivals = [
        make_arrival(1, i94addr="AZ"),
        make_arrival(2),
        make_arrival(3, i94port="PHO", i94addr=None),
    ]
    arrivals += [
        make_arrival(4, arrdate=APRIL_1 - 1),
        make_arrival(5, arrdate=0),
        make_arrival(6, arrdate=None),
    ]
    cities = [city(), city("Lake Town", state_code="AZ")]
    tables = {"arrivals": arrivals, "articles": articles, "city_demographics": cities}
    assert get_ranked_ids(spark, tmp_path, **tables) == {
        1: ["outbreak", "local", "filler0"],
        2: ["outbreak", "filler0", "filler1"],
        3: ["outbreak", "local", "filler0"],
        4: ["stale"],
        5: [None],
    }


def test_retrains_ranking_when_reader_preferences_change(spark, tmp_path):
    arrivals, articles, open_events = [], [], []
    for traveller_id, offset, preferred_publisher in [(1, 0, "zine"), (2, 70, "post")]:
        day = datetime(2016, 4, 1) + timedelta(offset)
        reader_ids = range(100 * traveller_id, 100 * traveller_id + 20)
        arrivals += [
            make_arrival(cicid, arrdate=APRIL_1 + offset) for cicid in reader_ids
        ]
        arrivals += [make_arrival(traveller_id, arrdate=APRIL_1 + offset + 7)]
        for publisher in ("gazette", "post", "zine"):
            articles.append(
                make_article(
                    f"{publisher}{traveller_id}",
                    source_x=publisher,
                    publish_time=str(day),
                )
            )
        open_events += [
            opening(cicid, f"{preferred_publisher}{traveller_id}", received_at=day)
            for cicid in reader_ids
        ]
    tables = {"arrivals": arrivals, "articles": articles, "article_opens": open_events}
    ranking = get_ranked_ids(spark, tmp_path, count=1, **tables)
    assert [ranking[cicid] for cicid in (100, 1, 2)] == [
        ["gazette1"],
        ["zine1"],
        ["post2"],
    ]


def test_candidates_are_latest_articles_per_feature_group_and_date(spark):
    rng = random.Random(8)
    days = [date(2015, 12, 1) + timedelta(rng.randrange(60)) for _ in range(55)]
    articles = [(f"a{i}", day, "post", False, []) for i, day in enumerate(days[:30])]
    schema = "news_cord_uid string, news_publish_time date, publisher string, is_outbreak boolean"
    candidates_df = generate_candidates(
        spark.createDataFrame(articles, schema + ", states array<string>"),
        spark.createDataFrame(zip(set(days[30:])), "imm_arrival_date date"),
        count=2,
    )
    expected = [
        (day, uid)
        for day in set(days[30:])
        for _, uid in sorted((day - a[1], a[0]) for a in articles if a[1] <= day)[:2]
    ]
    assert collect_sorted_rows(
        candidates_df, "imm_arrival_date", "news_cord_uid"
    ) == sorted(expected)


def test_ranking_recall_exceeds_recency_baseline(spark, sample_root):
    ranked_df = personal_article_ranking(spark, sample_root)
    key_cols = ["imm_main_cic_id", "news_cord_uid"]
    date_col = "imm_arrival_date"
    arrival_dates = dict(
        RawStar.at(spark, sample_root)
        .arrivals(key_cols[0], date_col)
        .dropna()
        .collect()
    )
    assert ranked_df.select(key_cols[0]).distinct().count() == len(arrival_dates)

    feeds = [
        read_source(spark, sample_root, name) for name in ("articles", "local_articles")
    ]
    news = build_news_dimension(
        feeds[0].union(feeds[1]), [key_cols[1], "news_publish_time"]
    ).dropna()
    news = news.orderBy(desc("news_publish_time"), key_cols[1]).collect()
    latest_by_date = {
        day: [uid for uid, published_on in news if published_on <= day][:3]
        for day in set(arrival_dates.values())
    }
    baseline = {
        (cicid, uid)
        for cicid, day in arrival_dates.items()
        for uid in latest_by_date[day]
    }
    opened = set(
        collect_sorted_rows(
            read_source(spark, sample_root, "article_opens"), "cicid", "cord_uid"
        )
    )
    assert (
        len(opened & set(collect_sorted_rows(ranked_df, *key_cols)))
        > 3 * len(opened & baseline)
        > 0
    )
