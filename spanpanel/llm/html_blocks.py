"""Parse an HTML page into text blocks, each linked to its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how the parser handles them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_PAGE_TAGS = ("html", "head", "body")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds its space-separated class, id and role values."""

    tag: str
    names: str
    parent: Element | None
    depth: int


@dataclass
class Block:
    """The text between two block-level tags, with the number of characters inside links."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse possibly malformed HTML into elements (parents first) and visible blocks in order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", "", None, 0)]
        self.blocks: list[Block] = []
        # One entry per open tag: (tag, nearest block element, in_link, is_skipped).
        self._stack = [("body", self.elements[0], False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        in_skipped_tag = self._stack[-1][3] and any(
            self._open[outer] for outer in SKIPPED_TAGS
        )
        is_block = tag in BLOCK_TAGS and not in_skipped_tag
        if is_block:
            self._end_block()
            while (innermost := self._stack[-1][1].tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(innermost)
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS or tag in _PAGE_TAGS:
            return
        values = {name: value or "" for name, value in attrs}
        _, element, in_link, is_skipped = self._stack[-1]
        if is_block:
            names = " ".join(
                values[name] for name in ("class", "id", "role") if name in values
            )
            self.elements.append(
                element := Element(tag, names, element, element.depth + 1)
            )
        is_hidden = "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
        in_link = in_link or (tag == "a" and "href" in values)
        self._stack.append(
            (tag, element, in_link, is_skipped or is_hidden or tag in SKIPPED_TAGS)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any open descendants. Unmatched end tags are ignored."""
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            closed_tag, _, _, is_skipped = self._stack[-1]
            if closed_tag in BLOCK_TAGS and not is_skipped:
                self._end_block()
            self._open[self._stack.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        _, _, in_link, is_skipped = self._stack[-1]
        if not is_skipped:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._link_chars, self._stack[-1][1]))
        self._pieces, self._link_chars = [], 0
