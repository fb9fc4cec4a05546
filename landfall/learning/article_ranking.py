"""Personalized article ranking based on destination and the reading habits of similar travellers.

An article's score decays with its age, and is multiplied by the `ReadingHabits` lifts for its
publisher, for outbreak news, and for mentioning the traveller's state or one of its cities.

Travellers with the same arrival date, state, visa and age group form an audience and share a
ranking. Articles with the same publisher, topic and location differ only by age, so on any day only
the latest N in each group are candidates. These are carried forward, regardless of age, until newer
articles supersede them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    floor,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lead,
    lit,
    log,
    sequence,
    struct,
    when,
    zeroifnull,
)

from landfall.analytics.mentions import merge_news_feeds, find_state_mentions
from landfall.functions.dates import trunc_to_week
from landfall.functions.text import OUTBREAK_PATTERN_ANY_CASE, list_items
from landfall.learning.reading_habits import PRIORS, ReadingHabits
from landfall.model.attributes import is_outbreak_news, plausible_age
from landfall.model.star import Star, open_star
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID
from landfall.operators.dedupe import top_n_per_key
from landfall.operators.joins import (
    broadcast_join_daily,
    join_lookup,
    join_group_aggregates,
)
from landfall.operators.timelines import build_cumulative_timeline
from landfall.sources.deliveries import Deliveries
from landfall.storage.scratch import Scratch, materialize

_ARRIVAL_DATE_COL = "imm_arrival_date"
AUDIENCE_KEYS = [_ARRIVAL_DATE_COL, "state_code", "visa_category", "age_group"]
_AGE_GROUP_YEARS = 20
# The `reach` column holds a state code for local news, or this wildcard to match every audience.
_STATE_WILDCARD = "*"


def assign_traveller_audiences(star: Star) -> DataFrame:
    """Derive `AUDIENCE_KEYS` for each traveller with an arrival date.

    The state comes from the address if it is a listed state, falling back to the port's state.
    """
    labels = star.labels
    travellers = star.travellers(
        "imm_visa", "imm_port", _ARRIVAL_DATE_COL, "imm_address"
    ).filter(isnotnull(_ARRIVAL_DATE_COL))
    enriched = labels.with_visa_category(labels.with_port(travellers))
    address = when(isnotnull("address_state"), col("imm_address"))
    return labels.with_state_name(enriched, "imm_address", "address_state").select(
        ARRIVAL_ID,
        _ARRIVAL_DATE_COL,
        coalesce(address, "port_state_code", lit("unknown")).alias("state_code"),
        coalesce("visa_category", lit("unknown")).alias("visa_category"),
        coalesce(floor(plausible_age() / _AGE_GROUP_YEARS), lit(-1)).alias("age_group"),
    )


def build_article_features(news: DataFrame, star: Star) -> DataFrame:
    """Derive the first `publisher`, `is_outbreak` and mentioned `states` for each dated article."""
    news = news.filter(isnotnull("news_publish_time"))
    states = collect_set("state_code").alias("states")
    mentions = find_state_mentions(news, star).groupBy(ARTICLE_ID).agg(states)
    return news.join(mentions, ARTICLE_ID, "left").select(
        ARTICLE_ID,
        "news_publish_time",
        coalesce(get(list_items("news_source"), 0), lit("")).alias("publisher"),
        is_outbreak_news(OUTBREAK_PATTERN_ANY_CASE).alias("is_outbreak"),
        coalesce("states", array()).alias("states"),
    )


def generate_candidates(articles: DataFrame, days: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` articles per publisher, topic and reach as of each day.

    `days` must be distinct. An article is a candidate until `count` newer ones in its group are
    published. Days are indexed so this interval can be exploded into a short integer sequence,
    avoiding a range join.
    """
    group_keys = ["publisher", "is_outbreak", "reach"]
    publish_date = col("news_publish_time")
    with_reach = articles.withColumn(
        "reach", explode(array_append("states", _STATE_WILDCARD))
    )
    publish_window = Window.partitionBy(group_keys).orderBy(
        publish_date, desc(ARTICLE_ID)
    )
    intervals = top_n_per_key(
        with_reach.drop("states"),
        [*group_keys, "news_publish_time"],
        [ARTICLE_ID],
        count,
    )
    intervals = intervals.drop("place").withColumn(
        "ousted", lead(publish_date, count).over(publish_window)
    )
    day_index = build_cumulative_timeline(
        days.selectExpr(f"{_ARRIVAL_DATE_COL} AS day", "1 AS number"), {"number": F.sum}
    )
    intervals = day_index.as_of(
        intervals, date_sub(publish_date, 1), before=col("number")
    )
    intervals = day_index.as_of(intervals, date_sub("ousted", 1), last=col("number"))
    start_idx = zeroifnull("before") + 1
    end_idx = when(isnull("ousted"), days.count()).otherwise(zeroifnull("last"))
    candidates = intervals.filter(start_idx <= end_idx).withColumn(
        "number", explode(sequence(start_idx, end_idx))
    )
    indexed_days = day_index.as_of(days, col(_ARRIVAL_DATE_COL), number=col("number"))
    return broadcast_join_daily(candidates, indexed_days, "number").select(
        _ARRIVAL_DATE_COL, *group_keys, ARTICLE_ID, publish_date
    )


def select_top_articles(
    audiences: DataFrame, candidates: DataFrame, habits: ReadingHabits, count: int
) -> DataFrame:
    """Collect the top `count` candidates into a `picks` array for each audience that has any."""
    week = trunc_to_week(_ARRIVAL_DATE_COL).alias("week_start")
    reach = explode(array("state_code", lit(_STATE_WILDCARD))).alias("reach")
    segment_keys = [_ARRIVAL_DATE_COL, "reach", "visa_category"]
    audiences = audiences.select("*", reach, week)
    segments = audiences.select(*segment_keys, "week_start").distinct()
    segment_candidates = broadcast_join_daily(
        segments, habits.overall, "week_start", "left"
    ).join(candidates, segment_keys[:2])
    publisher_keys = ["week_start", "visa_category", "publisher"]
    log_score = (
        log("publisher_lift")
        + when(col("reach") == _STATE_WILDCARD, 0).otherwise(log("local_lift"))
        - datediff(_ARRIVAL_DATE_COL, "news_publish_time") / col("typical_age")
    )
    # Age group affects neither the base score nor the order within a topic, so it is applied later.
    base_scores = (
        join_lookup(segment_candidates, habits.publishers, publisher_keys, "left")
        .fillna(
            {name: prior for name, prior in PRIORS.items() if name != "outbreak_lift"}
        )
        .select(*segment_keys, "is_outbreak", ARTICLE_ID, log_score.alias("merit"))
    )
    rank_order = [desc("merit"), ARTICLE_ID]
    top_per_topic = top_n_per_key(
        base_scores, [*segment_keys, "is_outbreak"], rank_order, count
    )
    log_outbreak_lift = log(coalesce("outbreak_lift", lit(PRIORS["outbreak_lift"])))
    scored = (
        join_lookup(audiences, habits.topics, ["week_start", "age_group"], "left")
        .join(top_per_topic, segment_keys)
        .repartition(*AUDIENCE_KEYS)
        .groupBy(*AUDIENCE_KEYS, "travellers", ARTICLE_ID, "is_outbreak")
        .agg(
            F.max(
                col("merit") + col("is_outbreak").cast("int") * log_outbreak_lift
            ).alias("merit"),
            bool_or(col("reach") != _STATE_WILDCARD).alias("is_local"),
        )
    )
    recommendation = struct(
        "place", ARTICLE_ID, exp("merit").alias("score"), "is_outbreak", "is_local"
    )
    return (
        top_n_per_key(scored, AUDIENCE_KEYS, rank_order, count)
        .groupBy(*AUDIENCE_KEYS, "travellers")
        .agg(collect_list(recommendation).alias("picks"))
    )


def rank_articles(
    star: Star, news: DataFrame, opens: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top articles for each traveller with an arrival date.

    Each row has the rank (`place`), the score and the flags that explain it. Ties are broken by
    the lowest article id. A traveller who arrives before any article is published gets one row
    with null article columns.
    """
    with Scratch(news.sparkSession) as scratch:
        inputs = [assign_traveller_audiences(star), build_article_features(news, star)]
        travellers, articles = scratch.keep_all(inputs)
        audience_sizes = travellers.groupBy(AUDIENCE_KEYS).agg(
            F.count("*").alias("travellers")
        )
        audiences, days = scratch.keep_all(
            [audience_sizes, travellers.select(_ARRIVAL_DATE_COL).distinct()]
        )
        habits = ReadingHabits.learn(opens, travellers, articles, scratch)
        candidates = generate_candidates(articles, days, count)
        top_articles = scratch.keep(
            select_top_articles(audiences, candidates, habits, count)
        )
        ranked = join_group_aggregates(
            travellers, top_articles, AUDIENCE_KEYS, "left", size="travellers"
        )
        return materialize(
            ranked.select(
                ARRIVAL_ID, _ARRIVAL_DATE_COL, "state_code", inline_outer("picks")
            )
        )


def personal_article_ranking(
    spark: SparkSession, root: str, count: int = 3
) -> DataFrame:
    """Return each traveller's top articles among those published on or before their arrival."""
    star = open_star(spark, root)
    read_optional = Deliveries(spark, root).table_or_empty
    news = merge_news_feeds(star, read_optional("local_articles"))
    return rank_articles(star, news, read_optional("article_opens"), count)
