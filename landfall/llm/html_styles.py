"""Resolve the CSS cascade for the few properties that control text visibility and layout."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BEFORE_BRACE_PATTERN = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]++)"
    r"[^;!]*+(!\s*+important)?"
)
_COMBINATOR_PATTERN = re.compile(r"\s*+(>)\s*+|\s++")
_COMPOUND_SELECTOR_PATTERN = re.compile(
    r"(?=.)(?:\*|([\w-]++))?((?:[.#][\w-]++|\[[\w-]++\])*+)"
)
_QUALIFIER_PATTERN = re.compile(r"[.#\[][\w-]++")
_SCREEN_MEDIA_PATTERN = re.compile(
    r"(?:^|,)\s*+(?:only\s++)?(?:screen|all)\s*+(?:,|\Z)", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes, own style declarations, and child text and elements."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def marks(self) -> set[str]:
        """Return this element's selector tokens: `*`, `name`, `.class`, `#id` and `[attribute`."""
        classes = ("." + name for name in self.attributes.get("class", "").split())
        attributes = ("[" + name for name in self.attributes)
        return {
            "*",
            self.name,
            "#" + self.attributes.get("id", ""),
            *classes,
            *attributes,
        }


class _Rule(NamedTuple):
    """A parsed CSS rule.

    `steps` run from the element up through its ancestors. Each holds the required selector tokens
    and whether the next step must match the direct parent.
    """

    specificity: tuple[int, int, int]
    order: int
    steps: list[tuple[frozenset[str], bool]]
    declarations: list[tuple[str, str, str]]

    def matches(self, path: Sequence[set[str]]) -> bool:
        candidates = [len(path) - 1]
        for required, parent_is_next in self.steps:
            depths = [
                depth for depth in candidates if depth >= 0 and required <= path[depth]
            ]
            if not depths:
                return False
            candidates = (
                [depth - 1 for depth in depths]
                if parent_is_next
                else range(max(depths))
            )
        return True


class StyleSheet:
    """A page's CSS rules that apply to all screens.

    Supports tag, class, id and attribute-presence selectors, joined by descendant or child (`>`)
    combinators. Other selectors and conditional rules are ignored.
    """

    def __init__(self) -> None:
        self._rules: dict[str, list[_Rule]] = defaultdict(list)
        self._order = count()

    def read(self, css: str, media: str = "") -> None:
        """Parse and add a style element's rules if its `media` attribute covers all screens."""
        if media.strip() and not _SCREEN_MEDIA_PATTERN.search(media):
            return
        for selectors, block in _iter_unconditional_rules(css):
            if declarations := _DECLARATION_PATTERN.findall(block.lower()):
                for selector in selectors.split(","):
                    self._add(selector.strip(), declarations)

    def style(self, path: Sequence[set[str]], inline_style: str) -> dict[str, str]:
        """Resolve an element's style from the matching rules and its `style` attribute.

        `path` holds the selector tokens of each element from the root down to this one.
        Precedence is `!important`, then inline styles, then specificity, then source order.
        """
        rules = sorted(
            rule for token in path[-1] for rule in self._rules.get(token, ())
        )
        decls = [
            decl for rule in rules if rule.matches(path) for decl in rule.declarations
        ]
        decls += _DECLARATION_PATTERN.findall(inline_style.lower())
        return {
            name: value
            for name, value, _ in sorted(decls, key=lambda decl: bool(decl[2]))
        }

    def _add(self, selector: str, declarations: list[tuple[str, str, str]]) -> None:
        parts = [None, *_COMBINATOR_PATTERN.split(selector)]
        steps = []
        for combinator, text in zip(parts[::2], parts[1::2]):
            if not (compound := _COMPOUND_SELECTOR_PATTERN.fullmatch(text)):
                return
            required = [
                (compound[1] or "*").lower(),
                *_QUALIFIER_PATTERN.findall(compound[2]),
            ]
            steps.append((frozenset(required), combinator == ">"))
        prefixes = [token[0] for tokens, _ in steps for token in tokens - {"*"}]
        ids, classes = prefixes.count("#"), prefixes.count(".") + prefixes.count("[")
        rule = _Rule(
            (ids, classes, len(prefixes)), next(self._order), steps[::-1], declarations
        )
        self._rules[required[-1]].append(rule)


def _iter_unconditional_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, declarations) at the top level or directly in an all-screens `@media`."""
    preludes: list[str] = []
    for text, brace in _BEFORE_BRACE_PATTERN.findall(_COMMENT_PATTERN.sub("", css)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif preludes:
            selectors = preludes.pop()
            if (
                not preludes
                or len(preludes) == 1
                and _is_screen_media_query(preludes[0])
            ):
                # Commas inside parentheses, as in `:not(a, b, c)`, do not separate selectors.
                yield re.sub(r"\([^)]*+", "(", selectors), text


def _is_screen_media_query(prelude: str) -> bool:
    keyword, _, media = prelude.partition(" ")
    return keyword.lower() == "@media" and bool(_SCREEN_MEDIA_PATTERN.search(media))
