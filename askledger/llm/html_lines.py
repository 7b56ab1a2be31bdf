"""Streaming HTML parser that extracts one line per text block without building a DOM tree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements grouped by their role in a page, as defined by the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg "
    "template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
# Class and id tokens that commonly mark main content, ads and other boilerplate.
CONTENT_NAMES = frozenset("article entry post story".split())
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAME = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Line:
    """A line of text from a block element whose tag name is `block`.

    `tags` counts the start tags since the previous line, and `linked` counts the characters
    inside links.
    """

    text: str
    block: str
    tags: int
    linked: int

    @property
    def is_link(self) -> bool:
        return 2 * self.linked > len(self.text)


@dataclass
class Element:
    """An HTML element spanning lines `first` (inclusive) to `end` (exclusive).

    `is_unread` marks elements whose text is skipped, and `is_furniture` marks boilerplate.
    """

    tag: str
    first: int
    end: int = 0
    is_unread: bool = False
    is_furniture: bool = False
    is_article: bool = False
    is_content: bool = False
    classes: str = ""

    @property
    def size(self) -> int:
        return self.end - self.first

    @property
    def lines(self) -> slice:
        return slice(self.first, self.end)


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its non-empty block elements, children before parents."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._block_depths: list[int] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._tags = self._linked = self._unread = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_line()
            while self._block_depths:
                innermost_tag = self._open[self._block_depths[-1]].tag
                if innermost_tag != "p" and innermost_tag not in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    break
                self._close_from(self._block_depths[-1])
        elif tag == "br" and not self._unread:
            # A single <br> is treated as whitespace; two in a row end the line.
            if self._after_break:
                self._end_line()
            self._pieces.append(" ")
            self._after_break = True
        self._tags += 1
        # An anchor without an href is not a link, and is often left unclosed.
        if tag in VOID_TAGS or (
            tag == "a" and all(name != "href" for name, _ in attrs)
        ):
            return
        element = _build_element(tag, attrs, len(self.lines))
        if is_block:
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self._unread += element.is_unread

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths[tag]:
            # An inline end tag does not close the block elements opened inside it.
            has_open_blocks = self._block_depths and self._block_depths[-1] > depths[-1]
            if (
                not has_open_blocks
                or tag in BLOCK_TAGS
                or tag == "a"
                or self._open[depths[-1]].is_unread
            ):
                self._close_from(depths[-1])
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._depths["a"]:
                self._linked += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._close_from(0)
        self._end_line()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            self._unread -= element.is_unread
            if element.tag in BLOCK_TAGS:
                self._block_depths.pop()
                self._end_line(element.tag)
                element.end = len(self.lines)
                if element.end > element.first:
                    self.elements.append(element)

    def _end_line(self, block_tag: str = "") -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                if not block_tag and self._block_depths:
                    block_tag = self._open[self._block_depths[-1]].tag
                self.lines.append(
                    Line(text, block_tag, self._tags, min(self._linked, len(text)))
                )
                self._tags = 0
            self._pieces, self._linked = [], 0


def _build_element(
    tag: str, attrs: list[tuple[str, str | None]], first_line: int
) -> Element:
    element = Element(
        tag,
        first_line,
        0,
        tag in IGNORED_TAGS,
        tag in BOILERPLATE_TAGS,
        tag == "article",
    )
    element.is_content = tag == "main"
    if not attrs or tag in ("html", "body"):
        return element
    attributes = dict(attrs)
    role = attributes.get("role")
    style = attributes.get("style")
    if "hidden" in attributes or (style and _INVISIBLE_STYLE.search(style)):
        element.is_unread = True
    element.classes = attributes.get("class") or ""
    if tag in BLOCK_TAGS:
        # Ignore a heading's id: it repeats the heading text rather than describing its role.
        tokens = _tokenize_names(
            element.classes if tag in HEADING_TAGS else _get_class_and_id(attributes)
        )
        element.is_furniture |= role in BOILERPLATE_ROLES or not tokens.isdisjoint(
            BOILERPLATE_NAMES
        )
        element.is_article |= (
            role == "article" or attributes.get("itemprop") == "articleBody"
        )
        element.is_content |= role == "main" or not tokens.isdisjoint(CONTENT_NAMES)
    elif element.classes:
        element.is_unread |= not _tokenize_names(element.classes).isdisjoint(
            ADVERT_NAMES
        )
    return element


def _get_class_and_id(attributes: dict[str, str | None]) -> str:
    return f"{attributes.get('class') or ''} {attributes.get('id') or ''}"


def _tokenize_names(names: str) -> set[str]:
    return {token.lower() for token in _NAME_PARTS.findall(_STATE_NAME.sub("", names))}
