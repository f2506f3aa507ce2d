"""Evaluate the subset of CSS that controls text visibility and line breaks.

Supports tag, id, class and exact attribute selectors, with descendant and child combinators. A rule that depends on
anything else, such as the viewport width or an element's siblings, can show text but never hides it. Rules for print
media, generated content and user interaction states are ignored.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

# The properties used for layout, the values that hide text, and the values that show it without changing its position.
_PROPERTIES = ("display", "visibility", "white-space")
_HIDDEN_VALUES = ("none", "hidden", "collapse")
_VISIBLE_VALUES = {"display": "revert", "visibility": "visible"}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"""((?:[^{}"']++|"[^"\n]*+"?|'[^'\n]*+'?)*+)([{}]?)""")
_SELECTOR_PART = re.compile(
    r"""(?P<joint>\s*+[>+~,]\s*+|\s++)
    | (?P<name>[.\#]?(?:[\w-]|\\.)++|\*)
    | \[\s*+(?P<attribute>[\w-]++)\s*+(?:=\s*+["']?(?P<value>[^\]"']*+)["']?\s*+)?\]
    | (?P<inactive>:(?::[\w-]++|(?:active|after|before|first-letter|first-line|focus[\w-]*+|hover|target)\b))
    | :[\w-]++(?:\((?:[^()]++|\([^()]*+\))*+\))? | \[[^\]]*+\]? | .""",
    re.VERBOSE,
)


class _Applicability(IntEnum):
    NEVER = 0
    MAYBE = 1
    ALWAYS = 2


class _Declaration(NamedTuple):
    """A property value with its cascade priority. Field order makes tuple comparison follow the cascade."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    order: int
    value: str


@dataclass(eq=False, slots=True)
class _Node:
    """A node in the selector trie. Children are indexed by combinator and one of their required simple selectors."""

    declared: dict[str, _Declaration] = field(default_factory=dict)
    steps: dict[tuple[str, str], dict[frozenset[str], "_Node"]] = field(
        default_factory=dict
    )


class Match(NamedTuple):
    """Selector matching state: trie nodes matched by an element (``here``), and by it or its ancestors (``so_far``)."""

    here: frozenset[_Node] = frozenset()
    so_far: frozenset[_Node] = frozenset()

    def child(self, tag: str, attributes: dict[str, str]) -> "Match":
        selectors = {"*", tag, f"#{attributes.get('id', '')}"}
        selectors.update(f".{name}" for name in attributes.get("class", "").split())
        selectors.update(
            sel
            for name, value in attributes.items()
            for sel in (f"[{name}]", f"[{name}={value}]")
        )
        matched_nodes = frozenset(
            node
            for combinator, parents in ((">", self.here), ("", self.so_far))
            for parent in parents
            for selector in selectors
            for required, node in parent.steps.get((combinator, selector), {}).items()
            if required <= selectors
        )
        return Match(
            matched_nodes,
            self.so_far.union(node for node in matched_nodes if node.steps),
        )

    def style(self, inline_style: str) -> dict[str, str]:
        """Return the cascaded value of each property from the matched rules and the element's ``inline_style``."""
        cascaded = {}
        for order, (name, value, important) in enumerate(
            _parse_declarations(inline_style)
        ):
            _apply_cascade(
                cascaded, name, _Declaration(important, True, (), order, value)
            )
        for node in self.here:
            for name, declaration in node.declared.items():
                _apply_cascade(cascaded, name, declaration)
        return {
            name: declaration.value
            for name, declaration in cascaded.items()
            if declaration.value != "revert"
        }


class StyleSheet:
    """The rules from a page's ``style`` elements. Falsy if none of them affects the text."""

    def __init__(self):
        self._root, self._count = _Node(), 0

    def __bool__(self) -> bool:
        return self._count > 0

    def start(self) -> Match:
        """Return the initial matching state, before the page's root element is visited."""
        return Match(so_far=frozenset([self._root]))

    def add(self, css: str, media: str = "") -> None:
        for selectors, body, rule_applies in _rules(css, _evaluate_media_query(media)):
            if declarations := list(_parse_declarations(body)):
                for steps, specificity, selector_applies in _parse_selectors(selectors):
                    self._add_rule(
                        steps,
                        specificity,
                        min(rule_applies, selector_applies),
                        declarations,
                    )

    def _add_rule(
        self,
        steps: list[tuple],
        specificity: tuple,
        applies: _Applicability,
        declarations: list[tuple],
    ) -> None:
        if applies is _Applicability.NEVER:
            return
        node = self._root
        for combinator, selectors in steps:
            # Ids and classes sort before tags and make more selective index keys.
            bucket = node.steps.setdefault(
                (combinator, min(selectors - {"*"}, default="*")), {}
            )
            node = bucket.setdefault(frozenset(selectors), _Node())
        for name, value, important in declarations:
            if applies is _Applicability.MAYBE:
                value = None if value in _HIDDEN_VALUES else _VISIBLE_VALUES.get(name)
            if value:
                self._count += 1
                _apply_cascade(
                    node.declared,
                    name,
                    _Declaration(important, False, specificity, self._count, value),
                )


def _apply_cascade(
    cascaded: dict[str, _Declaration], name: str, declaration: _Declaration
) -> None:
    cascaded[name] = max(declaration, cascaded.get(name, declaration))


def _parse_declarations(body: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(name, value, important)`` for each declaration of a property used for layout."""
    for declaration in body.lower().split(";"):
        name, _, rest = declaration.partition(":")
        value, important_marker, _ = rest.partition("!")
        if name.strip() in _PROPERTIES and value.strip():
            yield name.strip(), value.strip(), bool(important_marker)


def _rules(
    css: str, applies: _Applicability
) -> Iterator[tuple[str, str, _Applicability]]:
    """Yield each rule's selectors, its body and the applicability inherited from its enclosing blocks."""
    stack = [("", [], applies)]
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
        if brace == "{":
            declarations, _, prelude = text.rpartition(";")
            _, body, parent_applies = stack[-1]
            body.append(declarations)
            stack.append(
                (
                    prelude.strip(),
                    [],
                    min(parent_applies, _within(prelude.strip().lower())),
                )
            )
        elif len(stack) > 1:
            prelude, body, _ = stack.pop()
            if not prelude.startswith("@"):
                yield prelude, ";".join([*body, text]), stack[-1][2]


def _within(prelude: str) -> _Applicability:
    if prelude.startswith("@media"):
        return _evaluate_media_query(prelude.removeprefix("@media"))
    return (
        _Applicability.NEVER
        if prelude.startswith("@") and "keyframes" in prelude
        else _Applicability.MAYBE
    )


def _evaluate_media_query(media: str) -> _Applicability:
    def evaluate_query(query: str) -> _Applicability:
        if query in ("", "all", "screen"):
            return _Applicability.ALWAYS
        return (
            _Applicability.NEVER
            if query.startswith(("print", "speech"))
            else _Applicability.MAYBE
        )

    return max(
        evaluate_query(query.strip().removeprefix("only "))
        for query in media.lower().split(",")
    )


def _parse_selectors(
    text: str,
) -> Iterator[tuple[list[tuple[str, set[str]]], tuple[int, ...], _Applicability]]:
    """Yield the steps, specificity and applicability of each selector in a selector list.

    Each step is a combinator and the set of simple selectors that an element must match.
    """
    steps, prefixes, applies = [("", set())], [], _Applicability.ALWAYS
    for token in _SELECTOR_PART.finditer(f"{text},"):
        if token["joint"] is None:
            prefixes.append(token[0][0])
            if selector := _get_required_name(token):
                steps[-1][1].add(selector)
            else:
                applies = min(
                    applies,
                    _Applicability.NEVER if token["inactive"] else _Applicability.MAYBE,
                )
        elif (combinator := token["joint"].strip()) in ("+", "~"):
            # Siblings are not tracked, so keep only the constraints on the shared ancestors.
            steps[-1][1].clear()
            applies = min(applies, _Applicability.MAYBE)
        elif combinator != ",":
            steps.append((combinator, set()))
        else:
            if prefixes:
                tag_count = sum(prefix not in "#.[:*" for prefix in prefixes)
                yield steps, (
                    prefixes.count("#"),
                    sum(prefix in ".[:" for prefix in prefixes),
                    tag_count,
                ), applies
            steps, prefixes, applies = [("", set())], [], _Applicability.ALWAYS


def _get_required_name(token: re.Match) -> str | None:
    if attribute := token["attribute"]:
        return (
            f"[{attribute.lower()}]"
            if token["value"] is None
            else f"[{attribute.lower()}={token['value']}]"
        )
    if name := token["name"]:
        return name.replace("\\", "") if name[0] in ".#" else name.lower()
    return None
