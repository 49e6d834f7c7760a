"""Parse an HTML page into visible text blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Semantic content markers, inherited by an element's descendants.
UNMARKED, MAIN, ARTICLE = range(3)
# How strongly an element's tag, classes, id or role indicate boilerplate.
PLAIN, AMBIGUOUS, FURNITURE = range(3)

# HTML tags grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in classes, ids and ARIA roles, that usually indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    _COMMENT_WORDS,
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter pager pagination "
    "popup share sharing sidebar signup subscribe toolbar topbar widget".split(),
)
# Keywords that indicate boilerplate outside an article but may label content inside one.
_AMBIGUOUS_WORDS = frozenset(
    "alert dialog discussion foot header notice recommended related side social".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-cookies do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S*")
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Maximum length of text within a block that is treated as an inline advert.
_INLINE_ADVERT_CHARS = 300


class Element:
    """A DOM node. ``box`` is the nearest enclosing block-level element, which may be itself."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.parent = parent or self
        self.depth = parent.depth + 1 if parent else 0
        self.box = parent.box if parent and tag not in _BLOCK_TAGS else self
        self.linked = (
            tag == "a" and "href" in attributes or bool(parent and parent.linked)
        )
        self.unseen = _is_hidden(tag, attributes) or bool(parent and parent.unseen)
        self.in_code = tag in ("pre", "code") or bool(parent and parent.in_code)
        self.mark = max(
            _classify_element(tag, attributes), parent.mark if parent else UNMARKED
        )

        use_keywords = (
            attributes
            and not self.in_code
            and tag not in ("html", "body", *HEADING_TAGS)
        )
        self.class_words = (
            _words(attributes, "class", "role") if use_keywords else frozenset()
        )
        self.id_words = _words(attributes, "id") if use_keywords else frozenset()
        is_advert = not _ADVERT_WORDS.isdisjoint(self.class_words | self.id_words)
        self.inline_advert = self.box is not self and (
            is_advert or parent.inline_advert
        )

        # These three attributes are aggregated over the element's subtree.
        self.chars = 0
        self.heading: str | None = None
        self.holds_article = tag in ("h1", "main", "article")

    def furniture(self, in_main_text: bool = False) -> int:
        """Return the boilerplate level implied by the element's own tag and keywords.

        Some signals are treated as ambiguous inside the main text.
        """
        words = self.class_words | self.id_words
        if in_main_text and self._id_is_anchor():
            words = self.class_words
        is_header = self.tag == "header" or "header" in words
        if self.tag in _BOILERPLATE_TAGS - {"header"} or not words.isdisjoint(
            _BOILERPLATE_WORDS
        ):
            return FURNITURE
        if not is_header and words.isdisjoint(_AMBIGUOUS_WORDS):
            return PLAIN
        return (
            AMBIGUOUS
            if in_main_text and (self.mark == ARTICLE or not is_header)
            else FURNITURE
        )

    def may_wrap_the_page(self, min_chars: int) -> bool:
        """Return whether the element could contain the main text despite its boilerplate markup."""
        if self.holds_article or (self.tag in _BOILERPLATE_TAGS and self.tag != "form"):
            return self.holds_article and self.tag != "header"
        return self.chars >= min_chars or self.heading is not None

    def _id_is_anchor(self) -> bool:
        """Return whether the id looks derived from the heading, so its keywords can be ignored."""
        if self.heading is None or not self.id_words.isdisjoint(_COMMENT_WORDS):
            return False
        return all(
            word in self.heading.lower() for word in self.id_words & _BOILERPLATE_WORDS
        )


class Block(NamedTuple):
    """A text block with its link density and enclosing element."""

    text: str
    link_share: float
    element: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks in document order and the elements with parents before children."""
    parser = _BlockParser()
    parser.feed(
        _LONG_CHARREF_PATTERN.sub(
            _truncate_charref, html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    # Discard an unterminated tag or comment at the end of the page, as browsers do.
    if not _INCOMPLETE_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.chars += element.chars
        element.parent.heading = element.heading or element.parent.heading
        element.parent.holds_article |= element.holds_article
    return parser.blocks, parser.elements


def _truncate_charref(reference: re.Match) -> str:
    """Truncate a numeric character reference to stay within Python's integer parsing limit.

    Eight significant digits are enough for an invalid code point to remain out of range.
    """
    return "&#0" + reference[1].lstrip("0")[:8]


def _words(attributes: dict[str, str | None], *names: str) -> frozenset[str]:
    text = " ".join(attributes.get(name) or "" for name in names)
    return frozenset(
        map(
            str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", text))
        )
    )


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )


def _classify_element(tag: str, attributes: dict[str, str | None]) -> int:
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return MAIN if tag == "main" or attributes.get("role") == "main" else UNMARKED


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("html", {}, None)
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self.current.box.tag, ()):
            self.handle_endtag(self.current.box.tag)
        if tag in _BLOCK_TAGS and not self.current.unseen:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self.current = Element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            closed, self.current = self.current, self.current.parent
            self._open_tags[closed.tag] -= 1
            if closed.box is closed and not closed.unseen:
                self.end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self._pieces.append((data, self.current))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do, instead of raising an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a new block."""
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        advert_chars = sum(
            len(data) for data, element in fragments if element.inline_advert
        )
        if 0 < advert_chars <= _INLINE_ADVERT_CHARS:
            content = [
                (data, element)
                for data, element in fragments
                if not element.inline_advert
            ]
            fragments = (
                content if any(data.strip() for data, _ in content) else fragments
            )
        if text := " ".join("".join(data for data, _ in fragments).split()):
            nonblank = [
                (size, element)
                for data, element in fragments
                if (size := len(data.strip()))
            ]
            link_chars = sum(size for size, element in nonblank if element.linked)
            container = nonblank[0][1] if len(nonblank) == 1 else nonblank[0][1].box
            container.chars += len(text)
            if container.box.tag in HEADING_TAGS:
                container.box.heading = text
            self.blocks.append(
                Block(text, link_chars / sum(size for size, _ in nonblank), container)
            )
