"""Parse HTML into lines of text with tag counts, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article main section div td body html form center".split())

_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | _BOILERPLATE_TAGS
    | frozenset(
        "p br hr pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th header hgroup figure "
        "figcaption address details summary fieldset legend".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object select textarea button".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles and class/id keywords that identify boilerplate around the main content.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer sidebar aside "
    "widget related recommended trending share sharing social ad ads advert adverts advertisement advertising sponsor "
    "sponsored promo banner notice cookie cookies consent gdpr popup modal newsletter subscribe signup login "
    "comment comments reply replies".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
# Python raises an error when parsing integers with several thousand digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")


@dataclass(slots=True)
class Element:
    """An HTML element, indexed in document order. A parent's index is always lower than its children's."""

    tag: str
    parent: int
    css_class: str = ""
    is_furniture: bool = False
    is_header: bool = False
    is_unseen: bool = False
    in_link: bool = False


@dataclass(slots=True)
class Line:
    """A block of text with its enclosing element's index, link density and tag count since the previous line."""

    text: str
    element: int
    link_share: float
    tags: int


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and all of its elements. Element 0 is the document root."""
    parser = _LineParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html).removeprefix(
            "\N{BOM}"
        )
    )
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", 0)]
        self._open = [0]
        self._open_blocks = [0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._current.is_unseen:
            self._end_line()
            if tag != "br":
                self._close("p")
        while self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(self._current.tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self.elements.append(
                self._describe(tag, {name: value or "" for name, value in attrs})
            )
            self._open.append(len(self.elements) - 1)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in _BLOCK_TAGS and not self._current.is_unseen:
            self._end_line()
        self._close(tag)

    def handle_data(self, data):
        if not self._current.is_unseen:
            self._pieces.append(data)
            if self._current.in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Drop unterminated markup, as browsers do. HTMLParser would retry from every "<", which takes quadratic time.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_line()

    @property
    def _current(self) -> Element:
        return self.elements[self._open[-1]]

    def _describe(self, tag: str, attrs: dict[str, str]) -> Element:
        role = attrs.get("role", "").lower()
        css_class = attrs.get("class", "")
        # Ignore heading ids: they are usually generated from the heading text and don't indicate its role.
        identifiers = (
            css_class if tag in HEADINGS else f"{css_class} {attrs.get('id', '')}"
        )
        identifiers = (
            _MODIFIER_CLASS_PATTERN.sub("", identifiers) if css_class else identifiers
        )
        words = (
            {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)}
            if attrs and not self._open_tags["pre"]
            else set()
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or tag == "form" or role in _BOILERPLATE_ROLES
        )
        is_boilerplate |= tag not in ("html", "body", "main") and not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        return Element(
            tag,
            self._open[-1],
            css_class,
            is_boilerplate,
            is_header=tag == "header"
            or ("header" in words and tag in ("div", "section")),
            is_unseen=self._current.is_unseen
            or is_hidden
            or (is_boilerplate and tag not in _BLOCK_TAGS),
            in_link=self._current.in_link or (tag == "a" and "href" in attrs),
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open_blocks[-1] == self._open[-1]:
                if not self._current.is_unseen:
                    self._end_line()
                self._open_blocks.pop()
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    self._open_blocks[-1],
                    min(self._link_chars / len(text), 1),
                    self._tags,
                )
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0
