"""Parse HTML into leaf blocks (the text runs between block-level tags) and compute their features."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header main nav section td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_ANCESTOR_TAGS = (
    "article main nav header footer aside form dialog menu button label address section ul ol dl table figure "
    "blockquote pre p h1 h2 h3 h4 h5 h6"
).split()

# Keywords in an element's class, id or role that hint at its purpose.
_HINTS = {
    "content": "article body content entry main post prose story text",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promoted sponsor sponsored",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies disclaimer gdpr modal notice overlay paywall popup",
    "header": "hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "social": "follow share sharing social tags",
    "form": "form login newsletter search signup subscribe",
}
_HINT_BY_WORD = {word: hint for hint, words in _HINTS.items() for word in words.split()}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{99,};?")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")

_WORD_COUNT_THRESHOLDS = (2, 5, 12, 30)
_LINK_DENSITY_THRESHOLDS = (0.0, 0.4, 0.8)

FEATURES = (
    "bias",
    *(f"under:{tag}" for tag in _ANCESTOR_TAGS),
    *(f"hint:{hint}" for hint in _HINTS),
    *(f"words:{bucket}" for bucket in range(len(_WORD_COUNT_THRESHOLDS) + 1)),
    *(f"links:{bucket}" for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
    "article_header",
    "outside_marked_article",
    "ends_sentence",
    "copyright_sign",
    "repeats_title",
    "in_fullest_container",
    "in_only_container",
    "with_headline",
    "apart_from_headline",
    "before_headline",
)
_BIT_BY_FEATURE = {name: 1 << index for index, name in enumerate(FEATURES)}


def feature_mask(names: Iterable[str]) -> int:
    """Encode feature names as a bitmask, with bits in :data:`FEATURES` order."""
    return sum(_BIT_BY_FEATURE[name] for name in set(names))


_HEADING_MASK = feature_mask(["under:h1", "under:h2", "under:h3"])
_HEADER_MASK = feature_mask(["under:header", "hint:header"])

# These features often come from wrappers around the entire layout, e.g. class="with-sidebar".
_WRAPPER_PRONE_MASK = feature_mask(
    ["under:form", "hint:form", "hint:sidebar", "hint:menu", "hint:comments"]
)


@dataclass(frozen=True)
class Block:
    """A block's ``text``, its ``features`` bitmask, and whether it shares a container with the previous block."""

    text: str
    features: int
    follows_sibling: bool


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(_preprocess_html(html))
    parser.finish()
    runs = parser.runs
    title = " ".join("".join(parser.title).split())
    if not runs:
        return []

    _propagate_features(parser.elements)
    headline_index = _find_headline(runs, title)
    article = (
        None if headline_index is None else _find_article_element(runs, headline_index)
    )
    if article:
        for wrapper in article.lineage():
            wrapper.own &= ~_WRAPPER_PRONE_MASK
        _propagate_features(parser.elements)
    containers = [run.element.container for run in runs]
    plain_char_counts = Counter()
    for run in runs:
        plain_char_counts[run.element.container] += run.plain_chars
    largest_container = max(plain_char_counts, key=plain_char_counts.get)
    content_bits = (_BIT_BY_FEATURE[name] for name in ("under:article", "under:main"))
    article_bit = next(
        (bit for bit in content_bits if any(run.element.marks & bit for run in runs)), 0
    )

    def build_block(index: int, run: _TextRun) -> Block:
        flags = {
            "bias": True,
            f"words:{bisect_left(_WORD_COUNT_THRESHOLDS, run.text.count(' ') + 1)}": True,
            f"links:{bisect_left(_LINK_DENSITY_THRESHOLDS, 1 - run.plain_chars / len(run.text))}": True,
            "outside_marked_article": article_bit & ~run.element.marks,
            "ends_sentence": run.text[-1] in '.!?…。"”',
            "copyright_sign": "©" in run.text,
            "repeats_title": _matches_title(run.text, title),
            "in_fullest_container": containers[index] is largest_container,
            "in_only_container": len(plain_char_counts) == 1,
            "with_headline": article and article.first <= index < article.end,
            "apart_from_headline": article and not article.first <= index < article.end,
            "before_headline": article and index < headline_index,
        }
        features = run.element.marks | feature_mask(
            name for name, is_set in flags.items() if is_set
        )
        return Block(
            run.text, features, index > 0 and containers[index - 1] is containers[index]
        )

    return [build_block(index, run) for index, run in enumerate(runs)]


@dataclass(slots=True, eq=False)
class _Element:
    """An element spanning text runs ``[first, end)``. ``marks`` combines its ``own`` and inherited feature masks.

    ``container`` is the nearest element that groups blocks, and ``block`` is the depth of the nearest
    block-level element.
    """

    tag: str
    parent: _Element | None = None
    container: _Element | None = None
    own: int = 0
    marks: int = 0
    first: int = 0
    end: int = 0
    block: int = 0
    unseen: bool = False
    linked: bool = False

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class _TextRun:
    """A run of text, its count of non-link characters, and its innermost enclosing element."""

    text: str
    plain_chars: int
    element: _Element


def _preprocess_html(html: str) -> str:
    """Rewrite markup that makes the standard parser raise or stall, matching browser behavior.

    Marked sections become comments, overlong numeric character references become U+FFFD, and a trailing empty
    comment terminates any unclosed tag or comment.
    """
    return _OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<!-[")) + "<!---->"


def _propagate_features(elements: list[_Element]) -> None:
    """Propagate feature masks from parents to children and assign each element's container.

    A header inside an article counts as an article header. A featureless wrapper around one block is not a container.
    """
    for element in elements[1:]:
        own, inherited = element.own, element.parent.marks
        if own & _HEADER_MASK and (
            inherited & _BIT_BY_FEATURE["under:article"]
            or own & _BIT_BY_FEATURE["hint:content"]
        ):
            own = own & ~_HEADER_MASK | _BIT_BY_FEATURE["article_header"]
        is_container = element.tag in _CONTAINER_TAGS and (
            own or element.end - element.first > 1
        )
        element.marks, element.container = inherited | own, (
            element if is_container else element.parent.container
        )


def _matches_title(text: str, title: str) -> bool:
    return 3 * len(text) >= len(title) and text in title


def _find_headline(runs: list[_TextRun], title: str) -> int | None:
    """Return the index of the first heading matching the title, or else the first ``h1`` outside the page header."""
    headings = [
        (index, run)
        for index, run in enumerate(runs)
        if run.element.marks & _HEADING_MASK
    ]
    title_indices = [
        index for index, run in headings if _matches_title(run.text, title)
    ]
    h1_indices = [
        index
        for index, run in headings
        if run.element.marks & (_BIT_BY_FEATURE["under:h1"] | _HEADER_MASK)
        == _BIT_BY_FEATURE["under:h1"]
    ]
    return next(iter(title_indices + h1_indices), None)


def _find_article_element(runs: list[_TextRun], headline_index: int) -> _Element | None:
    """Return the innermost element containing the headline followed by at least as much non-link text."""
    prefix_sums = [0, *accumulate(run.plain_chars for run in runs)]
    ancestors = runs[headline_index].element.lineage()
    return next(
        (
            element
            for element in ancestors
            if prefix_sums[element.end] - prefix_sums[headline_index + 1]
            >= len(runs[headline_index].text)
        ),
        None,
    )


class _BlockParser(HTMLParser):
    """Collects elements and visible text runs without recursion, so any nesting depth is supported."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.runs: list[_TextRun] = []
        self.title: list[str] = []
        self.elements = [_Element("")]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        # The innermost element enclosing the current run, and the innermost one that has stayed open since it began.
        self._around: _Element | None = None
        self._still_open: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            while (
                block_tag := self._open[self._open[-1].block].tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        if tag == "br":
            self._parts.append(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        hidden = (
            "hidden" in attributes
            or _DISPLAY_NONE.search(attributes.get("style") or "") is not None
        )
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                parent,
                own=_element_feature_mask(tag, attributes),
                first=len(self.runs),
                block=(
                    len(self._open)
                    if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
                    else parent.block
                ),
                unseen=parent.unseen or hidden or tag in _NON_TEXT_TAGS,
                linked=parent.linked or (tag == "a" and "href" in attributes),
            )
        )
        self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title.append(data)
        elif not element.unseen:
            self._parts.append(data)
            if not data.isspace():
                self._around = self._still_open = self._still_open or element
                self._linked_chars += (
                    len(" ".join(data.split())) if element.linked else 0
                )

    def finish(self) -> None:
        """Flush buffered input and close all open elements."""
        self.close()
        self._end_run()
        self._close("")

    def _end_run(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.runs.append(
                _TextRun(text, len(text) - self._linked_chars, self._around)
            )
        self._parts, self._linked_chars, self._still_open = [], 0, None

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            element.end = len(self.runs)
            self._open_tags[element.tag] -= 1
            if element is self._still_open:
                self._still_open = element.parent
            if element.tag == tag:
                return


def _element_feature_mask(tag: str, attributes: dict[str, str | None]) -> int:
    mask = _BIT_BY_FEATURE.get(f"under:{tag}", 0)
    # Attributes on these tags describe the page layout rather than the element itself.
    if attributes and tag not in ("html", "body", "main"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        hints = (
            _HINT_BY_WORD.get(word.lower())
            for word in _NAME_WORDS.findall(attribute_text)
        )
        mask |= feature_mask(f"hint:{hint}" for hint in hints if hint)
    return mask
