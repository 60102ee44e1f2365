"""Parse HTML, including malformed markup, into text blocks linked to their position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by parsing behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object rp select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption legend li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header hgroup hr html main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Element categories, inferred from the tag, the ARIA role or label, or the words in the class or id.
CONTENT = "content"
BOILERPLATE = "boilerplate"
HIDDEN = "hidden"
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter "
    "notice overlay pager pagination popup promo recommended related replies reply respond search share sharing side "
    "sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes starting with these words describe the surrounding layout or a post's topic, not the element itself.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Every alternative matches up to its terminator or the end of the input, so no part of the page is scanned twice.
_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_LONG_CHAR_REF_RE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its category (`mark`) and the index range [`first`, `stop`) of the blocks it contains."""

    tag: str
    classes: str
    mark: str | None
    parent: Element | None
    depth: int
    first: int
    stop: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its innermost block element and its link character count."""

    text: str
    element: Element
    link_chars: int


class Page(NamedTuple):
    """A parsed page: its elements (parents before children) and visible blocks in document order, plus its title."""

    elements: list[Element]
    blocks: list[Block]
    title: str


def _decode_entities(raw_text: str) -> str:
    return (
        unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> str | None:
    name_parts = (
        [part.lower() for part in _NAME_PART_RE.findall(name)] for name in names.split()
    )
    words = {
        word
        for parts in name_parts
        if parts and parts[0] not in MODIFIER_WORDS
        for word in parts
    }
    return (
        BOILERPLATE
        if words & BOILERPLATE_WORDS
        else CONTENT if words & CONTENT_WORDS else None
    )


def _classify_element(tag: str, attribute_text: str) -> tuple[str, str | None]:
    """Return an element's class attribute and its category."""
    attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_RE.findall(attribute_text)
    }
    classes = attrs.get("class", "")
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    ):
        return classes, HIDDEN
    if tag in BOILERPLATE_TAGS or attrs.get("aria-hidden") == "true":
        return classes, BOILERPLATE
    # Ignore heading ids: they are generated from the heading text and do not indicate a role.
    names = [
        classes,
        attrs.get("role", ""),
        attrs.get("itemprop", ""),
        "" if tag in HEADING_TAGS else attrs.get("id", ""),
    ]
    # Labels longer than two words are titles rather than role names.
    if len(label_words := attrs.get("aria-label", "").split()) <= 2:
        names += label_words
    return classes, _classify_names(" ".join(names)) or (
        CONTENT if tag in CONTENT_TAGS else None
    )


class _PageBuilder:
    """Builds text blocks from start and end tag events. Only hidden and block-like elements are added to the tree."""

    def __init__(self) -> None:
        self.top = Element("html", "", None, None, 0, 0)
        self.elements, self.blocks = [self.top], []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._hidden = 0
        self._in_link = False
        self._has_text = False

    def text(self, raw_text: str) -> None:
        if self._hidden:
            return
        decoded = _decode_entities(raw_text)
        self._parts.append(decoded)
        self._has_text |= not decoded.isspace()
        if self._in_link:
            self._link_chars += len(decoded.strip())

    def end_block(self) -> None:
        if self._parts and not self._hidden:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self.top, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars, self._has_text = [], 0, False

    def _acts_as_block(self, tag: str, category: str | None) -> bool:
        """Return True for content or boilerplate custom elements, and for inline boilerplate outside running text."""
        if "-" in tag:
            return category in (CONTENT, BOILERPLATE)
        return category == BOILERPLATE and not (
            self._has_text or self.top.tag in PARAGRAPH_TAGS or self._open["pre"]
        )

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            tags_to_close = IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                self.top.tag == "p"
                or self.top.tag in tags_to_close
                or (self.top.tag in HEADING_TAGS and tag in PARAGRAPH_TAGS)
            ):
                self._pop()
        if tag in BLOCK_TAGS or tag == "br":
            self.end_block()
        elif tag == "a":
            self._in_link = "href" in attribute_text.lower()
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and attribute_text.endswith("/")):
            return
        classes, category = _classify_element(tag, attribute_text)
        if is_block := tag in BLOCK_TAGS or self._acts_as_block(tag, category):
            self.end_block()
        if is_block or category == HIDDEN or self._open[tag]:
            self.top = Element(
                tag, classes, category, self.top, self.top.depth + 1, len(self.blocks)
            )
            self.elements.append(self.top)
            self._open[tag] += 1
            self._hidden += category == HIDDEN

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_block()

    def _pop(self) -> str:
        element = self.top
        self.end_block()
        # An unclosed link ends with its enclosing list item, paragraph, table cell or nav element.
        self._in_link &= element.tag not in ("li", "p", "td", "nav")
        self._open[element.tag] -= 1
        self._hidden -= element.mark == HIDDEN
        element.stop, self.top = len(self.blocks), element.parent
        return element.tag

    def finish(self) -> None:
        while self.top:
            self._pop()


def parse_page(html: str) -> Page:
    """Parse an arbitrary string as HTML.

    Character references are decoded and whitespace is collapsed. A `<br>` ends a block. Text in scripts, styles,
    comments, form controls and hidden elements is dropped. Missing and unmatched end tags are tolerated.
    """
    builder = _PageBuilder()
    title = ""
    position = int(html.startswith("\ufeff"))
    while markup_match := _MARKUP_RE.search(html, position):
        if markup_match.start() > position:
            builder.text(html[position : markup_match.start()])
        position = markup_match.end()
        closing_slash, tag_name, attribute_text = markup_match.groups()
        if not tag_name:
            continue
        tag = tag_name.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            builder.start(tag, attribute_text)
        elif not attribute_text.endswith("/"):
            end_tag_match = _END_TAG_PATTERNS[tag].search(html, position)
            if tag == "title" and not title:
                title = " ".join(
                    _decode_entities(html[position : end_tag_match.start()]).split()
                )
            position = end_tag_match.end()
    builder.text(html[position:])
    builder.finish()
    return Page(builder.elements, builder.blocks, title)
