"""Resolve the CSS properties that control text visibility and layout, assuming initial page load on a desktop screen.

Supported selectors are tags, classes, ids, attributes, ``:root`` and ``:not`` of any one of these, with descendant or
child combinators. Selectors that use anything else, such as ``:hover`` or a sibling combinator, are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from tierwise.llm.html_tree import Element

VIEWPORT_WIDTH_PX = 1_280
PIXELS_PER_EM = 16

_DECLARATION_RE = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_STYLE_HINT_RE = re.compile("style|hidden", re.IGNORECASE)
_MEDIA_WIDTH_RE = re.compile(
    r"\(\s*(min|max)-width\s*:\s*(\d+(?:\.\d+)?)(px|r?em|)\s*\)"
)
_SELECTOR_PART_RE = re.compile(
    r"""(?P<combinator>\s*>\s*|\s+)|(?P<negated>:not\()?(?:(?P<sigil>[.#]?)(?P<word>[\w-]+|\*|:root)"""
    r"""|\[\s*(?P<name>[\w-]+)\s*(?:(?P<operator>[~^$*]?=)\s*["']?(?P<value>[^"'\]]*)["']?\s*)?\])(?(negated)\))"""
)
_ATTRIBUTE_OPERATORS = {
    None: lambda actual, expected: True,
    "=": str.__eq__,
    "~=": lambda actual, expected: expected in actual.split(),
    "^=": str.startswith,
    "$=": str.endswith,
    "*=": str.__contains__,
}

# Tags are matched as a pseudo-attribute with this name, which cannot collide with a real attribute.
_TAG_KEY = ""


class AncestorMatchState(NamedTuple):
    """Indices of compound selectors whose prefix matched any ancestor (``below``) or the parent (``directly_below``)."""

    below: frozenset[int] = frozenset()
    directly_below: frozenset[int] = frozenset()


class _AttributeCondition(NamedTuple):
    name: str
    operator: str | None
    value: str | None
    is_negated: bool

    def passes(self, attributes: Mapping[str, str]) -> bool:
        is_match = self.name in attributes and _ATTRIBUTE_OPERATORS[self.operator](
            attributes[self.name], self.value
        )
        return is_match != self.is_negated


class _CompoundSelector(NamedTuple):
    """The conditions that a selector places on a single element.

    ``combinator`` links it to the previous compound selector. Only the last one in a selector has ``declares`` set.
    """

    combinator: str
    tests: list[_AttributeCondition]
    declares: Sequence[tuple[tuple, str, str]] = ()


class StyleResolver:
    """Resolves element styles from a page's CSS rules. Selectors are matched top-down to avoid ancestor lookups."""

    def __init__(self, sheets: Sequence[tuple[str, str]]):
        self._steps: list[_CompoundSelector] = []
        self._by_key: dict[tuple[str, str] | None, list[int]] = defaultdict(list)
        rules = (
            rule
            for media, sheet in sheets
            if _matches_screen_media(media)
            for rule in _iter_screen_rules(sheet)
        )
        for order, (selectors, body) in enumerate(rules):
            if declarations := _DECLARATION_RE.findall(body.lower()):
                for compounds in filter(
                    None, map(_parse_selector, selectors.split(","))
                ):
                    self._add(compounds, order, declarations)

    def of(
        self, element: Element, ancestor_state: AncestorMatchState
    ) -> tuple[dict[str, str], AncestorMatchState]:
        """Return the element's own CSS properties and the match state to pass to its children."""
        if not self._steps and not _STYLE_HINT_RE.search(element.raw_attributes):
            return {}, ancestor_state
        attributes = element.attributes() | {_TAG_KEY: element.tag}
        class_keys = (("class", name) for name in attributes.get("class", "").split())
        lookup_keys = {
            None,
            (_TAG_KEY, element.tag),
            ("id", attributes.get("id")),
            *class_keys,
        }
        declarations, next_indices = [((), "display", "none")] * (
            "hidden" in attributes
        ), {" ": set(), ">": set()}
        for index in (
            index for key in lookup_keys for index in self._by_key.get(key, ())
        ):
            compound = self._steps[index]
            prefix_matches = (
                not compound.combinator
                or index in ancestor_state.below
                or index in ancestor_state.directly_below
            )
            if prefix_matches and all(
                condition.passes(attributes) for condition in compound.tests
            ):
                declarations += compound.declares
                if not compound.declares:
                    next_indices[self._steps[index + 1].combinator].add(index + 1)
        inline_declarations = _DECLARATION_RE.findall(
            attributes.get("style", "").lower()
        )
        declarations += [
            ((bool(important), float("inf")), name, value)
            for name, value, important in inline_declarations
        ]
        style = {
            name: value
            for _, name, value in sorted(declarations, key=lambda entry: entry[0])
        }
        return style, AncestorMatchState(
            ancestor_state.below | next_indices[" "], frozenset(next_indices[">"])
        )

    def _add(
        self,
        compounds: list[_CompoundSelector],
        order: int,
        declarations: Sequence[tuple[str, str, str]],
    ) -> None:
        names = [
            condition.name
            for compound in compounds
            for condition in compound.tests
            if condition.name != _TAG_KEY or condition.operator
        ]
        id_count = names.count("id")
        tag_count = names.count(_TAG_KEY)
        specificity = id_count, len(names) - id_count - tag_count, tag_count
        ranked_declarations = [
            ((bool(important), *specificity, order), name, value)
            for name, value, important in declarations
        ]
        for compound in (
            *compounds[:-1],
            compounds[-1]._replace(declares=ranked_declarations),
        ):
            indexable = (
                condition
                for condition in compound.tests
                if condition[:2] in (("id", "="), ("class", "~="), (_TAG_KEY, "="))
            )
            key = max(
                (
                    (condition.name, condition.value)
                    for condition in indexable
                    if not condition.is_negated
                ),
                default=None,
            )
            self._by_key[key].append(len(self._steps))
            self._steps.append(compound)


def _parse_selector(selector: str) -> list[_CompoundSelector] | None:
    compounds = [_CompoundSelector("", [])]
    position = 0
    selector = selector.strip()
    while token := _SELECTOR_PART_RE.match(selector, position):
        position, identifier = token.end(), token["word"]
        if token["combinator"]:
            compounds.append(_CompoundSelector(token["combinator"].strip() or " ", []))
            continue
        if token["name"]:
            condition = token["name"].lower(), token["operator"], token["value"]
        elif token["sigil"]:
            condition = (
                ("class", "~=", identifier)
                if token["sigil"] == "."
                else ("id", "=", identifier)
            )
        else:
            condition = (
                _TAG_KEY,
                None if identifier == "*" else "=",
                identifier.lower().replace(":root", "html"),
            )
        compounds[-1].tests.append(
            _AttributeCondition(*condition, bool(token["negated"]))
        )
    return (
        compounds
        if position == len(selector) and all(compound.tests for compound in compounds)
        else None
    )


def _iter_screen_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, declarations) for top-level rules and rules nested only in applicable at-rules."""
    tokens = re.split("([{}])", re.sub(r"(?s)/\*.*?(\*/|\Z)", "", sheet))
    block_stack = []
    for text, brace in zip(tokens[::2], tokens[1::2], strict=False):
        if brace == "{":
            is_active = not block_stack or (
                block_stack[-1][1] and _at_rule_applies(block_stack[-1][0].lower())
            )
            block_stack.append((text.rpartition(";")[2].strip(), is_active))
        elif block_stack:
            prelude, is_active = block_stack.pop()
            if is_active and not prelude.startswith("@"):
                yield prelude, text


def _at_rule_applies(prelude: str) -> bool:
    if prelude.startswith("@media"):
        return _matches_screen_media(prelude.removeprefix("@media"))
    return prelude.startswith(("@layer", "@supports")) and not prelude.startswith(
        "@supports not"
    )


def _matches_screen_media(media: str) -> bool:
    """Return whether any query in a media query list matches. Width is the only supported media feature."""

    def matches_condition(condition: str) -> bool:
        if not (width_match := _MEDIA_WIDTH_RE.fullmatch(condition)):
            return condition in ("", "all", "screen")
        pixels = float(width_match[2]) * (
            PIXELS_PER_EM if "em" in width_match[3] else 1
        )
        return (
            pixels <= VIEWPORT_WIDTH_PX
            if width_match[1] == "min"
            else pixels >= VIEWPORT_WIDTH_PX
        )

    queries = (
        " ".join(query.split()).removeprefix("only ")
        for query in media.lower().split(",")
    )
    return any(
        all(map(matches_condition, query.removeprefix("not ").split(" and ")))
        != query.startswith("not ")
        for query in queries
    )
