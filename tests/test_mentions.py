"""Tests for state mentions in articles, checked against a brute-force search."""

import random
import unicodedata

from landfall.analytics.mentions import article_state_mentions
from tests.support.compare import collect_sorted_rows
from tests.support.records import make_article, city, write_sources

CITIES = {
    "AK": ["Avel", " St. Olo ", "Olo-Olo", "(?)", "", None],
    "AL": ["Upper Avel", "Olo", "ÉVORA"],
    "AZ": ["Avel", "Avel Falls", "New Alaska"],
    "ak": ["Unlisted Olo"],
}


def find_mentioned_states(text):
    def is_word_char(char):
        return char.isalpha() or unicodedata.category(char) == "Nd"

    text = f" {text} ".lower()
    names = [
        (code, name) for code in ("AK", "AL", "AZ") for name in CITIES[code] if name
    ]
    matches = [
        (pos, pos + len(name), code)
        for code, name in [
            ("AK", "alaska"),
            *((c, n.strip().lower()) for c, n in names),
        ]
        for pos in range(1, len(text))
        if text.startswith(name, pos)
        and not any(map(is_word_char, text[pos - 1] + text[pos + len(name)]))
    ]
    return {
        code
        for start, end, code in matches
        if not any(
            a <= start and end <= b and b - a > end - start for a, b, _ in matches
        )
    }


def test_mentions_match_brute_force_search(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "Upper ",
        "AVEL",
        " Falls",
        "St. ",
        "Sto ",
        "Olo",
        "-",
        "New ",
        "Alaska",
        "évora",
    ]
    fragments += [
        "Unlisted ",
        "(?)",
        " ",
        " ",
        "\n",
        "_",
        "7",
        "²",
        "\N{GOTHIC LETTER AHSA}",
    ]
    texts = [
        ["".join(rng.choices(fragments, k=k)) for k in (3, 25)] for _ in range(600)
    ]
    texts += [[None, "Upper Avel Falls"], ["St. Olo-Olo", None], ["Upper", "Avel"]]
    rows = [
        make_article(f"a{index}", title=title, abstract=abstract, publish_time=None)
        for index, (title, abstract) in enumerate(texts)
    ]
    root = write_sources(
        tmp_path,
        articles=[*rows[:400], make_article(None, title="Olo")],
        local_articles=rows[300:],
        city_demographics=[
            city(n, state_code=code) for code in CITIES for n in CITIES[code] * 2
        ],
    )
    expected = [
        (
            f"a{index}",
            code,
            None,
            code in find_mentioned_states(title),
            code in find_mentioned_states(abstract),
        )
        for index, (title, abstract) in enumerate(texts)
        for code in find_mentioned_states(title) | find_mentioned_states(abstract)
    ]
    assert collect_sorted_rows(article_state_mentions(spark, root)) == sorted(expected)


def test_empty_feeds_produce_no_mentions(spark, empty_root):
    assert article_state_mentions(spark, empty_root).isEmpty()
