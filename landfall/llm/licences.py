"""Detect licences in documents from notice phrases and SPDX identifier tags.

Text is normalized to lowercase words separated by single spaces, so notices match regardless of
punctuation, comment markers and line breaks. A single Aho-Corasick pass then finds all phrases
and tags. The expression following a tag is parsed from the original text. No shuffle is
required.
"""

import re
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from landfall.llm.licence_expressions import (
    LicencePolicy,
    MalformedExpressionError,
    LicenceTerms,
    combine_terms,
    extract_identifiers,
    parse_expression,
)
from landfall.llm.text_batches import map_texts

# Notice phrases mapped to labels. Counts and positions of base phrases are also reported separately.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = BASE_NOTICES | {
    "cc0": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "gnu gpl": "gpl",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "open database license": "odbl",
    "apache license": "apache",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
}
MALFORMED_LABEL = "malformed-expression"

_SPDX_TAG = "spdx license identifier"
_TAG_COLON_PATTERN = re.compile(r"[ \t]*:")
# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps all other bytes to spaces.
_WORD_TRANSLATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)
# Matches the text between two notices that marks them as alternatives.
_ALTERNATIVE_PATTERN = re.compile(
    rb"(version )?(v?\d+ ){0,2}(licen[sc]e )?or( at your option)?( under)?( the)?( gnu)?"
)
_MAX_ALTERNATIVE_WORDS = 12
_OUTPUT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, effective_licences string"
)


class _PhraseMatch(NamedTuple):
    start: int
    end: int
    phrase: str


def scan_licences(docs_df: DataFrame, policy: LicencePolicy | None = None) -> DataFrame:
    """Scan the full `text` of each row and return `doc_id` with the detected licence information.

    `n_words` counts words, defined as runs of ASCII letters, digits and non-ASCII characters.
    `n_base` counts base phrase matches, `first_word` and `last_word` are the zero-based word
    offsets where the first and last of them start, and `base_labels` lists their labels. `labels`
    covers all notices and tags. `effective_licences` lists the licences that apply after choosing
    the least restrictive alternatives, and `score` is their restriction score, from 0 to 1. Lists
    are sorted and comma-separated.

    Separate licence statements all apply, but any licence grant overrides "all rights reserved".
    Ties between alternatives resolve to the first. Malformed expressions are treated as unknown
    licences. Texts with no licence statement, including null and empty ones, get empty lists, null
    offsets and a score of 0. Duplicate rows and rows with a null ID are preserved. Other columns
    are ignored. Empty input returns no rows.
    """
    return map_texts(
        docs_df,
        "doc_id",
        "text",
        partial(_scan, policy or LicencePolicy()),
        _OUTPUT_SCHEMA,
    )


def _scan(policy: LicencePolicy, text: str) -> tuple:
    raw_bytes = text.encode()
    words = raw_bytes.translate(_WORD_TRANSLATION_TABLE).split()
    matches = sorted(_find(words), key=lambda m: (m.start, -m.end))
    base_matches = [m for m in matches if m.phrase in BASE_NOTICES]
    notices = [m for m in matches if m.phrase != _SPDX_TAG]
    labels = {NOTICES[m.phrase] for m in notices}
    statements, spdx_word_offsets = [], set()
    for identifiers, terms, word_range in _parse_spdx_tags(
        raw_bytes, [m for m in matches if m.phrase == _SPDX_TAG], policy
    ):
        labels |= identifiers
        statements.append(terms)
        spdx_word_offsets.update(word_range)
    prose_notices = [m for m in notices if m.start not in spdx_word_offsets]
    statements += map(policy.evaluate, _notices_to_postfix(prose_notices, words))
    grants = [terms for terms in statements if terms.licences != {"reserved"}]
    restriction, effective_licences = combine_terms(grants or statements)
    return (
        len(words),
        len(base_matches),
        base_matches[0].start if base_matches else None,
        base_matches[-1].start if base_matches else None,
        ",".join(sorted({BASE_NOTICES[m.phrase] for m in base_matches})),
        ",".join(sorted(labels)),
        restriction,
        ",".join(sorted(effective_licences)),
    )


def _find(words: list[bytes]) -> Iterator[_PhraseMatch]:
    normalized_text = b" ".join([b"", *words, b""]).decode("latin-1")
    prev_end_index = word_count = 0
    for end_index, phrase in _build_automaton().iter(normalized_text):
        word_count += normalized_text.count(" ", prev_end_index, end_index)
        prev_end_index = end_index
        yield _PhraseMatch(word_count - phrase.count(" ") - 1, word_count, phrase)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, _SPDX_TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _parse_spdx_tags(
    raw_bytes: bytes, tags: list[_PhraseMatch], policy: LicencePolicy
) -> Iterator[tuple[set[str], LicenceTerms, range]]:
    """Yield the expression's identifiers, terms and word range for each tag followed by a colon."""
    if not tags:
        return
    text = raw_bytes.lower().decode("latin-1")
    is_word_byte = np.frombuffer(
        raw_bytes.translate(_WORD_TRANSLATION_TABLE) + b" ", np.uint8
    ) != ord(" ")
    word_ends = np.flatnonzero(is_word_byte[:-1] & ~is_word_byte[1:]) + 1
    for tag in tags:
        if colon := _TAG_COLON_PATTERN.match(text, word_ends[tag.end - 1]):
            try:
                postfix, end = parse_expression(text, colon.end())
                terms = policy.evaluate(postfix)
            except MalformedExpressionError:
                postfix, end = [MALFORMED_LABEL], colon.end()
                terms = policy.evaluate(postfix)
            yield extract_identifiers(postfix), terms, range(
                tag.end, word_ends.searchsorted(end, "right")
            )


def _notices_to_postfix(
    notices: list[_PhraseMatch], words: list[bytes]
) -> list[list[str]]:
    """Convert notices to postfix expressions.

    Matches inside a longer match are skipped. Adjacent notices joined by "or" form one expression.
    """
    expressions, prev_end = [], 0
    for notice in notices:
        if notice.start < prev_end:
            continue
        is_near_previous = (
            expressions and notice.start - prev_end <= _MAX_ALTERNATIVE_WORDS
        )
        if is_near_previous and _ALTERNATIVE_PATTERN.fullmatch(
            b" ".join(words[prev_end : notice.start])
        ):
            expressions[-1] += [NOTICES[notice.phrase], "or"]
        else:
            expressions.append([NOTICES[notice.phrase]])
        prev_end = notice.end
    return expressions
