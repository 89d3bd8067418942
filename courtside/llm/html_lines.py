"""Parse HTML into lines of text, each annotated with its structural position in the page."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh32_intdigest

# Tags grouped by their role in text extraction. All others, such as ``b`` and ``span``, are treated as inline.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_CONTAINER_TAGS = _TABLE_TAGS | frozenset(
    "address article body center details div fieldset main section".split()
)
_LINE_BREAK_TAGS = frozenset("br hr".split())
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS

# Maps a start tag to the open elements it implicitly closes, since HTML makes their end tags optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]{2,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Zone(IntEnum):
    """The page region a line belongs to according to the markup. ``FURNITURE`` means boilerplate."""

    UNMARKED = 0
    ARTICLE = 1
    FURNITURE = 2


class Line(NamedTuple):
    """The text of one block element, or a segment of it between line breaks."""

    text: str
    zone: Zone
    # Hash of the DOM path (tags and classes), which identifies the line's position in the site template.
    slot: int
    # Whether the line is all or mostly link text.
    is_link: bool
    # Whether the line is a heading, or a paragraph, list item, cell or similar element with no class.
    is_prose: bool
    is_headline: bool
    # The nearest enclosing container as (slot, start line, stop line).
    box: tuple[int, int, int]


@dataclass
class _Element:
    tag: str
    slot: int
    start: int
    stop: int = 0
    is_prose: bool = False
    is_furniture: bool = False
    # 2 for an article, 1 for the page's main content area.
    content_rank: int = 0
    box: "_Element | None" = field(default=None, repr=False)


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(token.lower() for token in _NAME_TOKEN_PATTERN.findall(names))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _LineParser(HTMLParser):
    """HTML parser that tracks open block elements and tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.lines: list[tuple[str, bool, _Element]] = []
        self.elements = [_Element("", 0, 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._unseen: list[str] = []
        self._parts: list[str] = []
        self._in_link, self._link_length = False, 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self._unseen:
            if tag == self._unseen[0] or tag in _BLOCK_TAGS:
                self._unseen.append(tag)
        elif tag in _IGNORED_TAGS or tag == "span" and _is_hidden(dict(attributes)):
            self._unseen.append(tag)
        elif tag == "a":
            self._in_link = "href" in dict(attributes)
        elif tag in _LINE_BREAK_TAGS:
            self._end_line()
        elif tag in _BLOCK_TAGS:
            self._end_line()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end_element()
            self._start_element(tag, {name: value or "" for name, value in attributes})

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_line()
            self._in_link, self._unseen = False, []
            while self._open_tags[tag] and self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._link_length += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, position: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(position, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing tag or comment as browsers do."""
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        self._end_line()
        while self._open:
            self._end_element()

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        classes = attributes.get("class", "")
        role = attributes.get("role", "")
        tokens = _tokenize_names(f"{classes} {attributes.get('id', '')} {role}")
        slot = xxh32_intdigest(
            f"{tag} {_SERIAL_NUMBER_PATTERN.sub('', classes)}".encode(), parent.slot
        )
        element = _Element(
            tag, parent.slot if tag == "body" else slot, start=len(self.lines)
        )
        # Outside an article, a table may be used for page layout.
        if (
            tag in _PROSE_TAGS
            or tag in _TABLE_TAGS
            and (self._open_tags["article"] or self._open_tags["main"])
        ):
            element.box = parent.box or parent
        element.is_prose = (
            tag in _HEADING_TAGS or tag in _PROSE_TAGS | {"td", "th"} and not classes
        )
        if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
            element.content_rank = 2
        elif "main" in (tag, role):
            element.content_rank = 1

        # A header inside an article contains the headline, so it is not a page header.
        is_page_header = (
            tag == "header" or "header" in tokens
        ) and not self._open_tags["article"]
        has_boilerplate_hint = tag in _BOILERPLATE_TAGS - {
            "header"
        } or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        element.is_furniture = tag not in ("body", "main") and (
            is_page_header or has_boilerplate_hint or _is_hidden(attributes)
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        element = self._open.pop()
        element.stop = len(self.lines)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                (text, self._link_length > 0.6 * len(text), self._open[-1])
            )
        self._parts, self._link_length = [], 0


def _classify_zones(parser: _LineParser) -> list[Zone]:
    """Assign a zone to each line. If the markup declares articles, everything outside the largest is boilerplate."""
    cumulative_length = [0, *accumulate(len(text) for text, _, _ in parser.lines)]
    cumulative_headlines = [
        0,
        *accumulate(element.tag == "h1" for _, _, element in parser.lines),
    ]

    def is_page_wrapper(element: _Element) -> bool:
        """Detect a wrapper, such as a page-wide form or ``has-sidebar`` div: it has a headline and most of the text."""
        has_headline = (
            cumulative_headlines[element.stop] > cumulative_headlines[element.start]
        )
        return (
            has_headline
            and 2 * (cumulative_length[element.stop] - cumulative_length[element.start])
            > cumulative_length[-1]
        )

    depth_deltas = [0] * len(cumulative_length)
    for element in parser.elements:
        if element.is_furniture and not is_page_wrapper(element):
            depth_deltas[element.start] += 1
            depth_deltas[element.stop] -= 1
    content_mask = [depth == 0 for depth in accumulate(depth_deltas[:-1])]

    content_offsets = [
        0,
        *accumulate(
            len(line[0]) * is_content
            for line, is_content in zip(parser.lines, content_mask)
        ),
    ]
    candidates = [
        (
            element.content_rank,
            content_offsets[element.stop] - content_offsets[element.start],
            -element.start,
            element.stop,
        )
        for element in parser.elements
        if element.content_rank
        and content_offsets[element.stop] > content_offsets[element.start]
    ]
    if not candidates:
        return [
            Zone.UNMARKED if is_content else Zone.FURNITURE
            for is_content in content_mask
        ]
    *_, neg_start, stop = max(candidates)
    return [
        Zone.ARTICLE if is_content and -neg_start <= i < stop else Zone.FURNITURE
        for i, is_content in enumerate(content_mask)
    ]


def page_lines(html: str) -> list[Line]:
    """Return the visible lines in page order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    lines = []
    for (text, is_link, element), zone in zip(parser.lines, _classify_zones(parser)):
        container = element.box or element
        flags = is_link, element.is_prose, element.tag == "h1"
        lines.append(
            Line(
                text,
                zone,
                element.slot,
                *flags,
                (container.slot, container.start, container.stop),
            )
        )
    return lines
