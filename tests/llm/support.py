"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "key",
        "node",
        "count",
        "copies",
        "bits",
        "rank",
        "place",
        "tie",
        "domain",
        "words",
    ),
    *(
        "findings",
        "values",
        "masked",
        "kept",
        "score",
        "fingerprint",
        "component_id",
        "offset",
    ),
    *("payload", "content", "seed", "_salt", "with.dot"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_random_text(seed: int, length: int = 80, vocab_size: int = 5000) -> str:
    """Generate `length` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (doc_id, text, "en", source[0] if source else "site", text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_COLUMNS).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


# Null, empty, blank, short, non-ASCII and very long texts; a duplicate row; duplicate and null IDs.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "One"),
    (905, "  one\tTWO "),
    (906, "ÉCOLE İstanbul\xa0straße 😀 ΣΑΣ é ́x \x1c\x00\x85  ▁ 漢字 <|endoftext|>"),
    (907, generate_random_text(907, 70_000)),
    (908, generate_random_text(908)),
    (908, generate_random_text(908)),
    (908, generate_random_text(909)),
    (None, generate_random_text(910)),
]
