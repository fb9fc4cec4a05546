"""Test licence phrase matching against a naive search, and expressions with hand-written cases."""

import random
import re

import pytest

from landfall.llm.licence_expressions import (
    LicencePolicy,
    MalformedExpressionError,
    parse_expression,
)
from landfall.llm.licences import BASE_NOTICES, scan_licences
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import plan_of


def reference_licence_scan(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (pos, label)
        for phrase, label in BASE_NOTICES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(positions, default=None)
    last = max(positions, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_base_phrases_match_reference_scan(spark):
    rng = random.Random(6)
    parts = [
        "CC",
        "cc-",
        "by",
        "BY ",
        " ",
        "_",
        "é",
        "\xa0",
        "1",
        "All rights\n * reserved",
        ".",
    ]
    parts += [
        "General Public License",
        "lesser ",
        "SPDX-License-Identifier:",
        "(",
        " or ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (950, generate_random_text(1, 60_000) + " cc by cc by"),
    ]
    scanned = scan_licences(with_conflicting_columns(documents(spark, rows)))
    actual = scanned.collect()
    assert_same_rows(
        [row[:6] for row in actual], [reference_licence_scan(*row) for row in rows]
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert "Exchange" not in plan_of(scanned)


@pytest.mark.parametrize(
    ("expression", "restriction", "licences"),
    [
        ("mit */ and more", 0.2, {"mit"}),
        ("gpl-2.0+ or mit and agpl-3.0-only", 0.6, {"gpl-2.0+"}),
        ("(gpl-2.0+ or mit) and agpl-3.0-only", 0.7, {"mit", "agpl-3.0-only"}),
        ("isc or mit. other words", 0.2, {"isc"}),
        (
            "gpl-2.0 with gcc-exception-3.1 or sspl-1.0",
            0.4,
            {"gpl-2.0 with gcc-exception-3.1"},
        ),
        ("gpl-2.0 with my-own-->", 0.6, {"gpl-2.0 with my-own"}),
        ("licenseref-mine\nor mit", 0.8, {"licenseref-mine"}),
        pytest.param(
            "(" * 5000 + "cc-by-nc-sa" + ")" * 5001, 0.9, {"cc-by-nc-sa"}, id="deep"
        ),
    ],
)
def test_evaluates_licence_expressions(expression, restriction, licences):
    postfix, _ = parse_expression(expression)
    assert LicencePolicy().evaluate(postfix) == (restriction, licences)


@pytest.mark.parametrize(
    "text", ["", "or mit", "mit and", "(mit", "()", "(a or b) with c"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpressionError):
        LicencePolicy().evaluate(parse_expression(text)[0])


def test_combines_notices_into_effective_licences(spark):
    spdx_prefix = "é // SPDX-License-Identifier: "
    cases = {
        "Nothing to permit licenses here.": ("", 0.0, ""),
        "All rights reserved.": ("reserved", 1.0, "reserved"),
        "All rights reserved. MIT License.": ("mit,reserved", 0.2, "mit"),
        "Under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 0.9, "cc-by-nc"),
        "GNU Lesser General\n * Public License": ("gpl,lgpl", 0.4, "lgpl"),
        "the General Public License, version 2, or the MIT license": (
            "gpl,mit",
            0.2,
            "mit",
        ),
        spdx_prefix
        + "CC-BY-NC-4.0 OR MIT\nApache License": (
            "apache,cc-by,cc-by-nc,cc-by-nc-4.0,mit",
            0.2,
            "apache,mit",
        ),
        spdx_prefix + "(MIT": ("malformed-expression", 0.8, "malformed-expression"),
    }
    scanned = scan_licences(documents(spark, list(enumerate(cases))))
    actual = collect_sorted_rows(
        scanned, "doc_id", "labels", "score", "effective_licences"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_handles_empty_input(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
