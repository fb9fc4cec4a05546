"""Parse SPDX licence expressions (shunting-yard algorithm) and evaluate them against a policy."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*+([()]|[a-z0-9]++(?:[.:-][a-z0-9]++)*+\+?)")

# Restriction score for each licence family, from 0 (unrestricted) to 1 (no reuse allowed).
RESTRICTION_SCORES = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd", "mit-0"], 0.0),
    **dict.fromkeys(["mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"], 0.2),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "eupl", "odbl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["agpl", "sspl"], 0.7),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "busl"], 0.9),
    "reserved": 1.0,
}
# Maximum restriction score for a copyleft licence combined with one of these exceptions.
LICENCE_EXCEPTIONS = dict.fromkeys(
    ["classpath-exception", "gcc-exception", "llvm-exception", "linux-syscall-note"],
    0.4,
)


class MalformedExpressionError(ValueError):
    """Raised when an operand or parenthesis is missing, or WITH has a compound operand."""


class LicenceTerms(NamedTuple):
    """The licences a user must comply with and their combined restriction score."""

    restriction: float
    licences: frozenset[str]


@dataclass(frozen=True)
class LicencePolicy:
    """Maps identifiers to restriction scores. Unlisted ones use their longest listed prefix."""

    restrictions: Mapping[str, float] = field(default_factory=RESTRICTION_SCORES.copy)
    exceptions: Mapping[str, float] = field(default_factory=LICENCE_EXCEPTIONS.copy)
    unknown: float = 0.8

    def evaluate(self, postfix: Sequence[str]) -> LicenceTerms:
        """Evaluate a postfix licence expression.

        AND applies both operands. OR selects the less restrictive one, or the first on a tie.
        """
        stack: list[str | LicenceTerms] = []
        for token in postfix:
            if token not in _PRECEDENCE:
                stack.append(token)
                continue
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(self._excepted(left, right))
            elif token == "or":
                stack.append(
                    min(map(self._terms, (left, right)), key=lambda terms: terms[0])
                )
            else:
                stack.append(combine_terms(map(self._terms, (left, right))))
        return self._terms(stack.pop())

    def _terms(self, operand: str | LicenceTerms) -> LicenceTerms:
        if isinstance(operand, LicenceTerms):
            return operand
        return LicenceTerms(
            _lookup_longest_prefix(self.restrictions, operand, self.unknown),
            frozenset([operand]),
        )

    def _excepted(
        self, licence: str | LicenceTerms, exception: str | LicenceTerms
    ) -> LicenceTerms:
        if isinstance(licence, LicenceTerms) or isinstance(exception, LicenceTerms):
            raise MalformedExpressionError("WITH joins one licence and one exception")
        restriction = self._terms(licence).restriction
        if restriction < self.unknown:
            restriction = min(
                restriction,
                _lookup_longest_prefix(self.exceptions, exception, restriction),
            )
        return LicenceTerms(restriction, frozenset([f"{licence} with {exception}"]))


def combine_terms(terms: Iterable[LicenceTerms]) -> LicenceTerms:
    """Return the highest restriction score and the union of all licences. Empty input scores 0."""
    restrictions, licences = zip(LicenceTerms(0.0, frozenset()), *terms)
    return LicenceTerms(max(restrictions), frozenset().union(*licences))


def extract_identifiers(postfix: Sequence[str]) -> set[str]:
    """Return the licence and exception identifiers in an expression."""
    return set(postfix) - _PRECEDENCE.keys()


def parse_expression(text: str, pos: int = 0) -> tuple[list[str], int]:
    """Parse the lowercase expression at `pos` and return its postfix tokens and end offset.

    Parsing stops at the end of the line or before anything that cannot continue the expression,
    such as a closing comment delimiter.
    """
    postfix = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token, end in _tokenize(text, pos):
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            postfix.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                postfix.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            postfix += iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
        pos = end
    if expects_operand or depth:
        raise MalformedExpressionError("an operand or a closing bracket is missing")
    return postfix + operator_stack[::-1], pos


def _tokenize(text: str, pos: int) -> Iterator[tuple[str, int]]:
    while match := _TOKEN_PATTERN.match(text, pos):
        pos = match.end()
        yield match[1], pos


def _lookup_longest_prefix(
    scores: Mapping[str, float], identifier: str, default: float
) -> float:
    normalized_id = identifier.rstrip("+") + "-"
    prefixes = [prefix for prefix in scores if normalized_id.startswith(prefix + "-")]
    return scores[max(prefixes, key=len)] if prefixes else default
