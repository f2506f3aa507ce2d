"""Parse possibly malformed HTML into a tree, inferring omitted tags and determining which elements are rendered."""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from scanmill.llm.html_style import Match, StyleSheet

# Elements nested beyond this depth become siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 128

# Element categories from the HTML standard's parsing and rendering rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
        "hgroup hr legend li listing main nav p plaintext pre search section summary table xmp".split()
    )
)
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
_UNRENDERED = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_TABLE_PARENTS = {"tr": ROW_GROUPS | {"table"}} | dict.fromkeys(
    CELLS, ROW_GROUPS | {"table", "tr"}
)
_SCOPE = CELLS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
}

# Matches a tag, comment or declaration. An unclosed one consumes the rest of the page, so no input is rescanned.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LAYOUT_ATTRIBUTE = re.compile(
    "hidden|style|open|span|start|value|media", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#0*+(?:(\d{1,7})(?!\d)|\d++|(?<=0))")


@dataclass(slots=True)
class Element:
    """An HTML element.

    ``markup`` is the start tag's raw attribute text. It is parsed into ``attributes`` only if layout may need them.
    """

    tag: str
    markup: str = ""
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def is_rendered(self) -> bool:
        """Return whether the element is included in the layout, based on its tag, attributes and style."""
        if self.tag in _UNRENDERED:
            return False
        if "display" in self.style:
            return self.style["display"] != "none"
        return "hidden" not in self.attributes and (
            self.tag != "dialog" or "open" in self.attributes
        )


def parse(html: str) -> Element:
    """Parse a page and return its body element, tolerating any malformed markup.

    The ``html`` and ``head`` tags are implied, and elements that belong in the head are not rendered.
    """
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.add_text(_decode_entities(html[position : match.start()]))
        closing_slash, tag, attributes = match.groups()
        position = match.end()
        if not tag:
            continue
        if closing_slash:
            builder.end(tag.lower())
            continue
        builder.start(tag := tag.lower(), attributes)
        if tag in _RAW_TEXT and builder.current.tag == tag:
            raw_text = html[
                position : _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            builder.add_text(
                _decode_entities(raw_text) if tag in ("textarea", "title") else raw_text
            )
            if tag == "style":
                builder.add_rules(raw_text)
            position += len(raw_text)
    builder.add_text(_decode_entities(html[position:]))
    if builder.sheet:
        _apply_style_rules(builder.root, builder.sheet.start())
    return builder.body


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits, so replace overlong character references with 0.
    # Both 0 and references outside the Unicode range decode to U+FFFD.
    return unescape(_OVERLONG_REFERENCE.sub(lambda match: f"&#{match[1] or 0}", text))


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(markup))
    }


def _build_element(tag: str, markup: str) -> Element:
    if not _LAYOUT_ATTRIBUTE.search(markup):
        return Element(tag, markup)
    attributes = _parse_attributes(markup)
    return Element(tag, markup, attributes, Match().style(attributes.get("style", "")))


def _apply_style_rules(element: Element, parent_match: Match) -> None:
    attributes = element.attributes or _parse_attributes(element.markup)
    match = parent_match.child(element.tag, attributes)
    element.style = match.style(attributes.get("style", ""))
    for child in element.children:
        if isinstance(child, Element):
            _apply_style_rules(child, match)


class _TreeBuilder:
    def __init__(self):
        self.body = Element("body")
        self.root = Element("html", children=[self.body])
        self.sheet = StyleSheet()
        self._open = [self.body]

    @property
    def current(self) -> Element:
        return self._open[-1]

    def add_text(self, text: str) -> None:
        if text:
            self.current.children.append(text)

    def add_rules(self, css: str) -> None:
        if not self._find(("template",), ()):
            self.sheet.add(css, self.current.attributes.get("media", ""))

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in ("html", "body"):
            implied_element = self.root if tag == "html" else self.body
            implied_element.markup = implied_element.markup or attributes
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PARTS
            and not self._enter_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(("p",), _SCOPE)
        if (
            len(self._open) > MAX_DEPTH
            or tag in HEADINGS
            and self.current.tag in HEADINGS
        ):
            self._open.pop()
        element = _build_element(tag, attributes)
        self.current.children.append(element)
        self._open.append(element)
        if (
            tag in _VOID
            or attributes.endswith("/")
            and self._find(("svg", "math"), BLOCKS)
        ):
            self._open.pop()

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), ("table", "template"))
        elif tag in BLOCKS or tag in _SCOPE or tag in _UNRENDERED:
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPE)
                and tag == "p"
            ):
                self.current.children.append(Element("p"))
        elif depth := self._find((tag,), _SCOPE):
            # A misnested inline end tag does not close the block elements opened inside that element.
            self._open[depth:] = [
                element for element in self._open[depth + 1 :] if element.tag in BLOCKS
            ]

    def _enter_table(self, tag: str) -> bool:
        """Pop to a valid parent for this table tag, adding an implied row for a cell. Return False outside a table."""
        if not (
            depth := self._find(_TABLE_PARENTS.get(tag, ("table",)), ("template",))
        ):
            return False
        del self._open[depth + 1 :]
        if tag in CELLS and self.current.tag != "tr":
            self.start("tr")
        return True

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is within the nearest boundary."""
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self._open[depth].tag) in tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self._open[depth:]
        return depth > 0
