"""Extract markup cues and layout features for the text blocks of an HTML page."""

from __future__ import annotations

import math
import re
from collections import Counter
from enum import IntEnum
from itertools import pairwise, takewhile

import numpy as np

from spanpanel.llm.html_blocks import Block, Element, parse_blocks

# Tags and keywords (in class, id and role attributes) that identify the sections of a page.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo recommended related replies reply search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_TAGS = frozenset("article main".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())

FEATURE_NAMES = (
    "bias",
    "log_words",
    "link_share",
    "ends_sentence",
    "prose_tag",
    "in_main_text",
)

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_FLAGS = re.compile(r"(?<![a-zA-Z])(?:has|no|with|without)[-_A-Z]\S*")
# Class names that a CMS adds for an article's categories, tags and settings.
_ARTICLE_FLAGS = re.compile(
    r"(?<!\S)(?:(?:category|tag)-\S*|\S*-(?:open|closed|enabled|disabled))"
)
_SENTENCE_ENDS = tuple(".!?…。！？:\"”'’»)")


class Cue(IntEnum):
    """The role implied by an element's markup or inherited from its ancestors."""

    BOILERPLATE = -1
    NONE = 0
    CONTENT = 1


class Layout:
    """A page's parsed ``blocks``, with per-block ``cues`` and ``features``."""

    def __init__(self, html: str) -> None:
        self._elements, self.blocks = parse_blocks(html)
        cues = self._element_cues()
        main_text = self._main_text(cues)
        self.cues = np.array([cues[block.element] for block in self.blocks])
        rows = [
            _block_features(block, block.element in main_text) for block in self.blocks
        ]
        self.features = np.array(rows, dtype=float).reshape(-1, len(FEATURE_NAMES))

    def closeness(self) -> dict[tuple[int, int], float]:
        """Return affinity weights from 0 to 1, keyed by pairs of block indices.

        The weight of consecutive blocks decays with their DOM tree distance. Each block is also
        paired with the previous one that has the same parent, tag and names, even if not adjacent.
        """
        weights, last_index_by_key = {}, {}
        for i, (previous, block) in enumerate(pairwise(self.blocks)):
            weights[i, i + 1] = 2.0 ** min(
                0, 2 - _tree_distance(previous.element, block.element)
            )
        for i, block in enumerate(self.blocks):
            sibling_key = block.element.parent, block.element.tag, block.element.names
            if sibling_key in last_index_by_key:
                weights.setdefault((last_index_by_key[sibling_key], i), 0.5)
            last_index_by_key[sibling_key] = i
        return weights

    def _element_cues(self) -> dict[Element, Cue]:
        """Map elements to cues. Articles nested in a sidebar or comment inherit ``BOILERPLATE``."""
        wrappers = self._wrappers()
        cues = {None: Cue.NONE}
        for element in self._elements:
            cue = cues[element.parent]
            if element not in wrappers and _has_boilerplate_markup(element):
                cue = Cue.BOILERPLATE
            if cue == Cue.NONE and _has_content_markup(element):
                cue = Cue.CONTENT
            if element.tag == "h1" and cues[element.parent.parent] == Cue.CONTENT:
                cue = Cue.CONTENT
            cues[element] = cue
        return cues

    def _wrappers(self) -> set[Element]:
        """Find article wrappers, whose names (e.g. "sidebar-wrap") may falsely suggest boilerplate.

        A wrapper contains either the ``main`` element or most of the page's text. In the latter
        case it must also contain an ``h1`` plus an article or multiple paragraphs, or be a form
        that encloses content markup.
        """
        char_counts = Counter()
        paragraph_counts = Counter()
        for block in self.blocks:
            char_counts[block.element] += len(block.text)
            paragraph_counts[block.element] += block.element.tag == "p"
        for element in reversed(self._elements):
            char_counts[element.parent] += char_counts[element]
            paragraph_counts[element.parent] += paragraph_counts[element]
        large = {el for el in self._elements if 2 * char_counts[el] > char_counts[None]}
        article_bodies = self._holders("article") | {
            el for el in large if paragraph_counts[el] > 1
        }
        # Elements that hold most of the text are nested, so depth determines containment.
        content_depth = max(
            (el.depth for el in large if _has_content_markup(el)), default=0
        )
        forms = {el for el in large if el.tag == "form" and el.depth < content_depth}
        return (
            self._holders("main")
            | (large & article_bodies & self._holders("h1"))
            | forms
        )

    def _holders(self, tag: str) -> set[Element]:
        """Return all elements with the given tag, along with their ancestors."""
        matches = set()
        for element in reversed(self._elements):
            if element.tag == tag or element in matches:
                matches.update((element, element.parent or element))
        return matches

    def _main_text(self, cues: dict[Element, Cue]) -> set[Element]:
        """Return the most likely article subtree, plus the preceding ``h1`` if it has none.

        Containers are scored by the length of non-link text in their own paragraphs, with text one
        level deeper down-weighted. A content cue or an ``h1`` multiplies the score.
        """
        text_scores = Counter()
        h1_containers = self._holders("h1")
        for block in self.blocks:
            element = block.element
            if cues[element] != Cue.BOILERPLATE:
                owner = element.parent if element.tag in PROSE_TAGS else element
                text_scores[owner] += len(block.text) - block.link_chars
                text_scores[owner.parent or owner] += 0.6 * (
                    len(block.text) - block.link_chars
                )
        if not text_scores:
            return set()

        def score_container(element: Element) -> float:
            has_title = element in h1_containers and element.parent is not None
            return (
                text_scores[element]
                * 8 ** cues[element].value
                * (3 if has_title else 1)
            )

        container = ancestor = max(text_scores, key=score_container)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        subtree = {ancestor or container}
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        preceding = takewhile(lambda element: element not in subtree, self._elements)
        titles = [element for element in preceding if element.tag == "h1"]
        return subtree if subtree & h1_containers else subtree.union(titles[-1:])


def _has_content_markup(element: Element) -> bool:
    return element.tag in CONTENT_TAGS or _contains_keyword(
        element.names, CONTENT_NAMES
    )


def _has_boilerplate_markup(element: Element) -> bool:
    names = (
        _ARTICLE_FLAGS.sub("", element.names)
        if _has_content_markup(element)
        else element.names
    )
    return element.tag in BOILERPLATE_TAGS or _contains_keyword(
        names, BOILERPLATE_NAMES
    )


def _contains_keyword(names: str, keywords: frozenset[str]) -> bool:
    tokens = _NAME_PARTS.findall(_LAYOUT_FLAGS.sub("", names)) if names else ()
    return not keywords.isdisjoint(map(str.lower, tokens))


def _block_features(block: Block, in_main_text: bool) -> tuple[float, ...]:
    # Assume one word per ten characters for languages written without spaces.
    word_count = max(block.text.count(" ") + 1, len(block.text) / 10)
    return (
        1.0,
        min(math.log(word_count), 4.0),
        min(block.link_chars / len(block.text), 1.0),
        block.text.endswith(_SENTENCE_ENDS),
        block.element.tag in PROSE_TAGS,
        in_main_text,
    )


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
