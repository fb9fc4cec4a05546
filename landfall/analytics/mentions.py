"""Tag articles with the states they mention, directly or by city, to route news by location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    rlike,
    sequence,
    substr,
    transform,
    trim,
    when,
)

from landfall.functions.text import extract_alphanumeric_tokens
from landfall.model.dimensions import cast_news
from landfall.model.star import RawStar, Star, open_star
from landfall.model.tables import ARTICLE_ID, STATES
from landfall.operators.dedupe import min_row_per_key
from landfall.operators.joins import join_lookup
from landfall.sources.deliveries import Deliveries
from landfall.storage.scratch import materialize

# A letter or digit. Including a literal above U+FFFF makes Java lookbehinds step by code point.
_WORD_CHAR_CLASS = r"[\p{L}\p{Nd}" + "\N{DESERET CAPITAL LETTER LONG I}]"
_STARTS = f"(?<!{_WORD_CHAR_CLASS})"
_ENDS = f"(?!{_WORD_CHAR_CLASS})"


def merge_news_feeds(star: Star, local_articles: DataFrame) -> DataFrame:
    """Union the main and local feeds, deduplicate by id and materialize the columns for tagging."""
    main_articles = (
        cast_news(star.source("articles")) if isinstance(star, RawStar) else star.news()
    )
    versions = main_articles.unionByName(cast_news(local_articles)).filter(
        isnotnull(ARTICLE_ID)
    )
    columns = [
        ARTICLE_ID,
        "news_source",
        "news_title",
        "news_abstract",
        "news_publish_time",
    ]
    return materialize(min_row_per_key(versions, [ARTICLE_ID], columns))


def build_place_patterns(star: Star) -> DataFrame:
    """Return the first `word`, regex `pattern` and `states` per name of a known state or its cities.

    The pattern matches on word boundaries and excludes occurrences inside a longer place name.
    """
    cities = star.demographics().select("cidemo_state_code", "cidemo_city")
    places = star.labels.table(STATES).union(cities).toDF("state_code", "name")
    place_names = materialize(
        star.labels.in_listed_state(places, "state_code")
        .groupBy(lower(trim("name")).alias("name"))
        .agg(collect_set("state_code").alias("states"))
        .filter(col("name") != "")
        .withColumn("word", _words(col("name"))[0])
    )
    name, longer_name = col("name"), col("longer")

    def build_exclusion_lookahead(position: Column) -> Column:
        prefix = _escape_regex(left(longer_name, position - 1))
        suffix = _escape_regex(substr(longer_name, position))
        exclusion = format_string(f"(?!(?<={_STARTS}%s)%s{_ENDS})", prefix, suffix)
        return when(substr(longer_name, position).startswith(name), exclusion)

    exclusions = transform(
        sequence(lit(1), length(longer_name)), build_exclusion_lookahead
    )
    exclusions_by_name = (
        place_names.select(name.alias("longer"), explode(_words(name)).alias("word"))
        .join(place_names, "word")
        .filter(longer_name.contains(name) & (longer_name != name))
        .groupBy(name)
        .agg(concat_ws("", flatten(collect_list(exclusions))).alias("exclusions"))
    )
    pattern = concat_ws("", lit(_STARTS), "exclusions", _escape_regex(name), lit(_ENDS))
    return place_names.join(exclusions_by_name, "name", "left").select(
        "word", pattern.alias("pattern"), "states"
    )


def find_state_mentions(news: DataFrame, star: Star) -> DataFrame:
    """Return one row per article and `state_code` mentioned in its title or abstract, ignoring case.

    Candidates are found by joining on each place name's first word. Only those are joined back
    to the article text and checked against the full pattern. `news` is read twice.
    """
    text_by_flag = {
        "in_title": lower("news_title"),
        "in_abstract": lower("news_abstract"),
    }
    word = explode_outer(_words(concat_ws(" ", *text_by_flag.values()))).alias("word")
    candidates = join_lookup(
        news.select(ARTICLE_ID, word), materialize(build_place_patterns(star)), ["word"]
    )
    match_flags = [
        bool_or(rlike(text, col("pattern")).eqNullSafe(True)).alias(flag_name)
        for flag_name, text in text_by_flag.items()
    ]
    return (
        news.join(candidates.hint("merge"), ARTICLE_ID)
        .withColumn("state_code", explode("states"))
        .groupBy(ARTICLE_ID, "state_code", "news_publish_time")
        .agg(*match_flags)
        .filter("in_title OR in_abstract")
    )


def article_state_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Report state mentions per article in the main and local feeds, with title/abstract flags."""
    star = open_star(spark, root)
    local_articles = Deliveries(spark, root).table_or_empty("local_articles")
    return find_state_mentions(merge_news_feeds(star, local_articles), star)


def _words(text: Column) -> Column:
    """Return the distinct tokens followed by "", the join key for names that have no tokens."""
    return array_append(array_distinct(extract_alphanumeric_tokens(text)), "")


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
