"""Tokenize an HTML page into layout tags and text blocks.

A token is a hash that includes its *role*, the path of its ancestor elements, so the same word produces
different tokens in a menu and in an article. Text tokens are odd numbers and tag tokens are even.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, takewhile

import xxhash

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea|iframe|noscript)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags, grouped by their effect on text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote p pre".split())
_FLOW_TAGS = _PROSE_TAGS | frozenset(
    "address br caption dd dl dt figcaption figure hr li ol summary table th tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div footer form h1 header main menu nav section td".split()
)
_BLOCK_TAGS = _FLOW_TAGS | _LAYOUT_TAGS
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in class, id and role attributes that indicate boilerplate around an article.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Words that follow these in a name, as in "has-sidebar" or "tag-social", do not describe the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's tokens from ``start`` (inclusive) to ``stop`` (exclusive)."""

    role: int
    parent: Element | None
    start: int
    named: bool = False
    article: Element | None = None
    only_headings: bool = False
    stop: int = 0


@dataclass(slots=True)
class PageToken:
    """A token and the element that is open after it.

    Text blocks also carry their ``text`` and ``plain``, the number of characters outside links.
    ``furniture`` flags the token as boilerplate.
    """

    token: int
    inside: Element
    tag: str = ""
    text: str = ""
    plain: int = 0
    furniture: bool = False

    @property
    def is_prose(self) -> bool:
        """Whether the token is a paragraph, a heading, a quotation or preformatted text."""
        return self.tag in _PROSE_TAGS

    @property
    def is_link_list(self) -> bool:
        """Whether the token is a non-prose block consisting mostly of link text."""
        return not self.is_prose and 3 * self.plain < len(self.text)


def parse_page(html: str | None) -> list[PageToken]:
    """Parse a page into tokens in document order. Tolerates unclosed and unmatched tags and runs in linear time."""
    parser = _PageParser()
    parts = _MARKUP.split(html or "")
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    return parser.finish()


def _hash_token(text: str, path_hash: int) -> int:
    """Return a non-negative hash with the two low bits reserved as flags: bit 0 for text, bit 1 for end tags."""
    return xxhash.xxh3_64_intdigest(text.encode(), path_hash) >> 3 << 2


class _PageParser:
    def __init__(self) -> None:
        self.pieces: list[PageToken] = []
        self.element = Element(0, None, 0)
        self.stack: list[tuple[str, Element | None, str]] = []
        self.open_tags: Counter[str] = Counter()
        self.block_tag, self.run, self.linked = "", [], 0
        self.suspects: list[Element] = []

    def add_text(self, text: str) -> None:
        self.run.append(
            text := unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        )
        if self.open_tags["a"]:
            self.linked += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self.block_tag == "p" and tag != "br":
                self.close("p")
            while self.block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self.block_tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head")
            or (tag not in _BLOCK_TAGS and attributes.endswith(('"/', " /")))
        ):
            return
        name, is_boilerplate, is_header = _classify_element(tag, attributes)
        element = (
            self._begin(tag, name, is_boilerplate, is_header)
            if tag in _LAYOUT_TAGS or is_boilerplate
            else None
        )
        self.stack.append((tag, element, self.block_tag))
        self.open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.block_tag = tag

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self.open_tags[tag] and tag != "body":
            while self._pop() != tag:
                pass

    def finish(self) -> list[PageToken]:
        self._end_block()
        while self.stack:
            self._pop()
        self.element.stop = len(self.pieces)
        _mark_boilerplate(self.pieces, self.suspects)
        return self.pieces

    def _begin(
        self, tag: str, name: str, is_boilerplate: bool, is_header: bool
    ) -> Element:
        self._end_block()
        parent = self.element
        element = Element(
            _hash_token(f"{tag} {name}", parent.role),
            parent,
            len(self.pieces),
            bool(name),
            parent.article,
        )
        element.only_headings = parent.only_headings or (
            is_header and parent.article is not None
        )
        if tag == "article" and not parent.article:
            element.article = element
        if is_boilerplate and not (is_header and parent.article):
            self.suspects.append(element)
        self.element = element
        self.pieces.append(PageToken(element.role, element, tag))
        return element

    def _pop(self) -> str:
        if self.stack[-1][1] or self.stack[-1][0] in _BLOCK_TAGS:
            self._end_block()
        tag, element, self.block_tag = self.stack.pop()
        self.open_tags[tag] -= 1
        if element:
            self.element = element.parent
            self.pieces.append(PageToken(element.role | 2, self.element))
            element.stop = len(self.pieces)
        return tag

    def _end_block(self) -> None:
        if not self.run:
            return
        text = " ".join("".join(self.run).split())
        element = self.element
        tag = self.block_tag
        if text:
            non_link_chars = max(len(text) - self.linked, 0)
            is_boilerplate = element.only_headings and tag not in _HEADING_TAGS
            self.pieces.append(
                PageToken(
                    _hash_token(text, element.role) | 1,
                    element,
                    tag,
                    text,
                    non_link_chars,
                    is_boilerplate,
                )
            )
        self.run, self.linked = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return ``(name, is_boilerplate, is_header)`` for an element.

    ``name`` is the letters of its first class, id or role. ``is_header`` means "header" is its only boilerplate hint.
    """
    if not attributes or tag == "body":
        return "", tag in _BOILERPLATE_TAGS, tag == "header"
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    hints = _BOILERPLATE_NAMES.intersection(
        word for name in names for word in _words_before_qualifier(name)
    ) | _BOILERPLATE_TAGS & {tag}
    hidden = "hidden" in values or _INVISIBLE_STYLE.search(values.get("style", ""))
    return (
        "".join(_NAME_PARTS.findall(names[0])) if names else "",
        bool(hints or hidden),
        hints == {"header"},
    )


def _words_before_qualifier(name: str) -> Iterator[str]:
    return takewhile(
        lambda word: word not in _QUALIFIERS, map(str.lower, _NAME_PARTS.findall(name))
    )


def _mark_boilerplate(tokens: list[PageToken], candidates: list[Element]) -> None:
    """Flag each candidate as boilerplate, unless it wraps a headline and most of the text, as a page-wide form does.

    Text in candidates without a headline is not counted, so long comments cannot outweigh a short article.
    """
    cum_headlines = list(
        accumulate((token.tag in ("h1", "main") for token in tokens), initial=0)
    )
    _mark_elements(
        tokens,
        (
            element
            for element in candidates
            if cum_headlines[element.stop] == cum_headlines[element.start]
        ),
    )
    if wrappers := [
        element
        for element in candidates
        if cum_headlines[element.stop] > cum_headlines[element.start]
    ]:
        char_counts = (
            0 if token.tag == "h1" or token.furniture else token.plain
            for token in tokens
        )
        cum_chars = list(accumulate(char_counts, initial=0))
        _mark_elements(
            tokens,
            (
                element
                for element in wrappers
                if 2 * (cum_chars[element.stop] - cum_chars[element.start])
                <= cum_chars[-1]
            ),
        )


def _mark_elements(tokens: list[PageToken], elements: Iterable[Element]) -> None:
    """Flag the elements' tokens as boilerplate. Elements must be in document order; nested ones are not revisited."""
    marked_until = 0
    for element in elements:
        if element.start >= marked_until:
            marked_until = element.stop
            for token in tokens[element.start : element.stop]:
                token.furniture = True
