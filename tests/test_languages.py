"""Tests for language detection on held-out documents and edge-case inputs."""

from landfall.learning.languages import abstract_languages
from tests.support.compare import collect_sorted_rows
from tests.support.records import make_article, write_sources


def test_detection_accuracy_on_held_out_documents(spark, sample_root):
    predictions_df = abstract_languages(spark, sample_root).dropna()
    assert (
        predictions_df.selectExpr("avg(int(known_lang = detected_lang))").first()[0]
        >= 0.97
    )


def test_training_and_detection_skip_texts_without_letters(spark, tmp_path):
    samples = {
        1: ("the cat", "en"),
        2: ("die Katze", "de"),
        3: ("12", "xx"),
        4: ("the", None),
    }
    samples |= {5: ("Katze", "en"), 10: (None, "de")}
    documents = [
        {"doc_id": doc_id, "text": text, "lang": lang}
        for doc_id, (text, lang) in samples.items()
    ]
    articles = [
        make_article("a", abstract="1 " * 50_000 + "THE CAT"),
        make_article("b", abstract="1 - 2"),
    ]
    articles.append(make_article(None))

    def detect_languages(dir_name, documents):
        root = write_sources(
            tmp_path / dir_name, documents=documents, articles=articles
        )
        return collect_sorted_rows(abstract_languages(spark, root))

    assert detect_languages("taught", documents) == [
        ("articles", "a", None, "en"),
        ("articles", "b", None, None),
        ("documents", "10", "de", None),
        ("documents", "5", "en", "de"),
    ]
    assert {row[3] for row in detect_languages("untaught", documents[2:])} == {None}
