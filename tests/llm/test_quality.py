"""Test quality metrics against a Python reference, and host filtering on synthetic hosts."""

import random
from collections import Counter

import pytest

from landfall.llm.quality import drop_low_quality, fit_beta_prior, evaluate_documents
from landfall.operators import joins
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import plan_of, written_frames


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("aab  \n\t\r#<é😀", k=rng.randrange(200)))
        for _ in range(150)
    ]
    repeated_text = generate_random_text(1, 25)
    boundary_texts = [
        generate_random_text(2, 49),
        generate_random_text(2, 50),
        *(
            f"{repeated_text} {generate_random_text(3, n)} {repeated_text}"
            for n in (49, 50)
        ),
    ]
    rows = [
        *enumerate(
            ["a a a a", "a b c", "x\n \n \nx\nx\r", *random_texts, *boundary_texts]
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    with written_frames() as written_dfs:
        evaluated_df = evaluate_documents(
            with_conflicting_columns(documents(spark, rows))
        )
    actual = evaluated_df.collect()
    assert_same_rows(
        [row[:7] for row in actual], [reference_quality_metrics(*row) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert not any(
        name in plan_of(df)
        for df in [*written_dfs, evaluated_df]
        for name in ("Python", "Arrow")
    )


def test_reports_failed_rule_names_and_allows_repeated_footer(spark):
    texts_by_rule = {
        "": f"Home page\n{generate_random_text(1)}\nHome page",
        "short": generate_random_text(2, 10),
        "repetitive": generate_random_text(3, 30) + " " + generate_random_text(3, 30),
        "symbols": generate_random_text(4).replace(" ", " | "),
        "duplicate_lines": generate_random_text(5) + ("\n" + "z" * 100) * 5,
        "word_length": generate_random_text(6).replace("w", "w" * 20),
    }
    evaluated_df = evaluate_documents(
        documents(spark, list(enumerate(texts_by_rule.values())))
    )
    assert collect_sorted_rows(evaluated_df, "doc_id", "failed_rules", "kept") == [
        (doc_id, rule, not rule) for doc_id, rule in enumerate(texts_by_rule)
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_drops_low_quality_host_but_keeps_valid_pages_from_small_host(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    hosts = [(f"good{n}.example", 38, 2) for n in range(40)]
    hosts += [("https://WWW.spam.example:8080/a", 2, 30), ("spam.example", 1, 0)]
    hosts += [("small.example", 1, 2), (None, 1, 20)]
    pages = [
        (text, host)
        for host, num_valid, num_invalid in hosts
        for text in [generate_random_text(0)] * num_valid + [None] * num_invalid
    ]
    rows = [(doc_id // 3 or None, *page) for doc_id, page in enumerate(pages)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [row for row in rows if row[1] and "spam" not in str(row[2])]
    assert_same_rows(filtered_df.select("doc_id", "text", "source").collect(), expected)


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randrange(1, 200) for _ in range(3000)]
    hosts = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]
    hosts_df = spark.createDataFrame(hosts, "n_documents long, n_failed long")
    assert fit_beta_prior(hosts_df, 1, 1000) == pytest.approx((0.2, 20), rel=0.1)
    assert fit_beta_prior(hosts_df.limit(1), 1, 1000)[1] == 1000


def test_handles_empty_table(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
