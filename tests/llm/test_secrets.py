"""Test secret spans against Python regular expressions, and classification by owner count.

All credentials in this module are fake test data.
"""

import hashlib
import random
import re

from landfall.llm.queries import document_secrets
from landfall.llm.secrets import find_secrets, redact_secrets
from landfall.operators import joins
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import plan_of, written_frames

AWS_ACCESS_KEY_ID = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef01234567"
PRIVATE_KEY_HEADER = "-----BEGIN RSA PRIVATE KEY-----"
REFERENCE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def reference_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in spans)
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_spans_match_python_reference(spark, tmp_path):
    rng = random.Random(4)
    parts = [
        "Token",
        "API_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "é\n",
        "abc",
        AWS_ACCESS_KEY_ID,
        HEX,
    ]
    parts += [AWS_ACCESS_KEY_ID[:-1], HEX[1:], "passwd='12345", "passwd=123456"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(200)]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (950, f"{generate_random_text(1, 50_000)} {AWS_ACCESS_KEY_ID}"),
    ]
    rows += [
        (None, f"{HEX} {HEX}"),
        (951, f"x {HEX} {HEX}"),
        (951, f"x {HEX} {HEX}"),
        (951, HEX),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with written_frames() as written_dfs:
        secrets_df = document_secrets(spark, str(tmp_path))
    assert_same_rows(
        [row[:6] for row in secrets_df.collect()],
        [reference_secret_scan(*row) for row in rows],
    )
    assert not any(
        name in plan_of(df)
        for df in [*written_dfs, secrets_df]
        for name in ("Python", "Arrow")
    )


def test_classification_depends_on_distinct_owners_not_duplicates(spark):
    sources_by_verdict = {
        ("example", 3, 3): ["ann/a", "bob/b", "cy/c"],
        ("example", 2, 10): [f"owner{n % 2}/r{n}" for n in range(10)],
        ("live", 2, 2): ["ann/a", "bob/b"] * 20,
        ("live", 1, 30): [f"ann/r{n}" for n in range(30)],
        ("live", 0, 0): [None] * 5,
    }
    rows = [
        (doc_id, f"token=k3y{doc_id}value", source)
        for doc_id, sources in enumerate(sources_by_verdict.values())
        for source in sources
    ]
    secrets_df = find_secrets(
        documents(spark, [*rows, (5, "password: changeme", "ann/a")])
    )
    verdicts = {
        row.doc_id: (finding.verdict, finding.n_owners, finding.n_repositories)
        for row in secrets_df.collect()
        for finding in row.findings
    }
    assert verdicts == dict(enumerate([*sources_by_verdict, ("placeholder", 1, 1)]))


def test_redacts_only_live_secrets(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    redactions = {
        f'é😀 token = "{HEX}" then {AWS_ACCESS_KEY_ID}': 'é😀 token = "#" then #',
        f"{HEX} and secret=pre-{HEX}-{AWS_ACCESS_KEY_ID}-post!": "# and secret=#!",
        f"see ghp_{'Z9' * 18} or db://me:hunter22@host/x": "see # or db://me:#@host/x",
        f"{PRIVATE_KEY_HEADER}\n{'QUJD' * 20}\n-": f"{PRIVATE_KEY_HEADER}\n#\n-",
        f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 20} xoxb-{'1-' * 12}": "# #",
    }
    unchanged_texts = [
        None,
        "",
        generate_random_text(1),
        "password=changeme",
        *["api_key=from-the-manual"] * 3,
    ]
    rows = [
        (n or None, text, f"owner{n % 3}")
        for n, text in enumerate([*redactions, *unchanged_texts])
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, rows[1]]))
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (n, redactions.get(text, text), source) for n, text, source in [*rows, rows[1]]
    ]
    assert_same_rows(
        redacted_df.collect(),
        with_conflicting_columns(documents(spark, expected)).collect(),
    )


def test_handles_empty_table(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
