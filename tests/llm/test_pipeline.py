"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import corpus_pipeline
from landfall.llm.queries import build_packing_manifest
from tests.llm.support import documents, generate_random_text, with_conflicting_columns
from tests.support.compare import collect_sorted_rows


def test_every_stage_takes_effect_and_clean_documents_pass_unchanged(spark, tmp_path):
    clean_rows = [
        (1, generate_random_text(1, 3000)),
        (2, generate_random_text(2), None),
        (3, generate_random_text(3, 30_000)),
    ]
    duplicate_rows = [
        clean_rows[0],
        (4, generate_random_text(1, 3000) + " and a footer"),
    ]
    invalid_rows = [
        (5, None),
        (6, ""),
        (7, "buy now " * 60),
        (None, generate_random_text(8)),
    ]
    # This password is fake test data.
    row_with_secret = (9, generate_random_text(9) + " password=s3cr3tvalue")
    docs_df = documents(
        spark, [*clean_rows, *duplicate_rows, *invalid_rows, row_with_secret]
    )
    with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")

    expected_df = documents(
        spark, [*clean_rows, (9, generate_random_text(9) + " password=[REDACTED]")]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(build_packing_manifest(expected_df))


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
