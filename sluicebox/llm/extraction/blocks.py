"""Parse HTML into leaf blocks: spans of text delimited by block-level tags and line breaks.

Malformed markup is handled much as in a browser. Parsing is non-recursive and takes linear time.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Matches, in order: elements whose content is not page text, tags, then comments and declarations.
MARKUP = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and no code point needs more than eight.
LONG_NUMERIC_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})(?<=[0-9]{8})[0-9]*")

# HTML element categories.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}


@dataclass(eq=False)
class Element:
    """A block-level element spanning the block indices ``[first, last)``."""

    tag: str
    attributes: str
    parent: "Element | None"
    is_hidden: bool
    first: int
    last: int = 0


@dataclass
class Block:
    """A text block with its link density, enclosing element and leading inline tag's attributes."""

    text: str
    link_share: float
    element: Element
    lead_attributes: str


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }


class Page:
    """A parsed HTML page with ``blocks`` in document order and ``elements`` in preorder."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("document", "", None, False, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._lead = ""
        tokens = MARKUP.split(html)
        self._add_text(tokens[0])
        for slash, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(2, 6))
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._finish_block()
        while self._current:
            self._close()

    def _start(self, tag: str, attributes: str) -> None:
        is_hidden = tag in NON_TEXT_TAGS or bool(attributes) and _is_hidden(attributes)
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if attributes and not self._parts:
                self._lead = attributes
            if not is_hidden and not self._current.is_hidden:
                return
        elif tag not in NON_TEXT_TAGS and not (
            self._current.is_hidden and tag in VOID_TAGS
        ):
            while tag not in VOID_TAGS and self._is_ended_by(tag):
                self._end(self._current.tag)
            if not self._current.is_hidden:
                self._finish_block()
        if (
            tag not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            is_hidden |= self._current.is_hidden
            self._current = Element(
                tag, attributes, self._current, is_hidden, len(self.blocks)
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _is_ended_by(self, tag: str) -> bool:
        if self._current.tag == "p":
            return tag not in ("button", "label")
        return self._current.tag in IMPLIED_END_TAGS.get(tag, ())

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            element = self._current
            while element.tag != tag:
                element = element.parent
            if not element.is_hidden:
                self._finish_block()
                self._in_link = False
            while self._current is not element.parent:
                self._close()
        elif tag in ("p", "br"):
            self._finish_block()

    def _close(self) -> None:
        self._current.last = len(self.blocks)
        self._open[self._current.tag] -= 1
        self._current = self._current.parent

    def _add_text(self, text: str) -> None:
        if self._current.is_hidden or not self._parts and (not text or text.isspace()):
            return
        if "&" in text:
            text = unescape(LONG_NUMERIC_REFERENCE.sub(r"&#0\1", text))
        self._parts.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def _finish_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_density = min(self._link_chars / len(text), 1.0)
                self.blocks.append(Block(text, link_density, self._current, self._lead))
            self._parts, self._link_chars = [], 0
        self._lead = ""


def _is_hidden(attributes: str) -> bool:
    lowered = attributes.lower()
    if "hidden" not in lowered and "none" not in lowered:
        return False
    values = parse_attributes(attributes)
    return "hidden" in values or bool(INVISIBLE_STYLE.search(values.get("style", "")))
