"""Strip the markup from a web page, producing one line per text block."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags, grouped by their effect on the surrounding text.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT_BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre "
    "section summary table tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = set(
    "article aside body center dialog div fieldset footer form header main menu nav td".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
# Opening one of these tags implicitly closes the current element if it has the same name.
IMPLIED_END_TAGS = set("a dd dt li option p td th tr".split())

# Keywords in a class, id or role that identify boilerplate or article content.
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Names such as `has-sidebar` or `tag-cookies` are ignored because they do not describe the element itself.
QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

# Region priority: how strongly the markup identifies an element as the article, from weakest to strongest.
UNMARKED, MAIN_AREA, NAMED_ARTICLE, ARTICLE = range(4)

# Each alternative consumes the rest of the page if unclosed, so no input is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Region(NamedTuple):
    """A candidate article element, with its priority (`claim`) and identifying page offset (`place`)."""

    claim: int = UNMARKED
    place: int = 0


@dataclass(frozen=True)
class Line:
    """A text block. `unlinked` counts its non-link characters, or is zero if they are only separators between `links`.

    `is_set_apart` is true if a container boundary separates it from the previous line.
    """

    text: str
    links: int
    unlinked: int
    is_set_apart: bool
    region: Region
    is_title: bool


class Element(NamedTuple):
    """An open element, including the state inherited from its ancestors.

    `depth` is its container nesting depth, and `block_depth` is the number of containers enclosing its block.
    """

    name: str = ""
    depth: int = 0
    block_depth: int = 0
    region: Region = Region()
    in_furniture: bool = False
    named_as_furniture: bool = False
    in_form: bool = False
    in_link: bool = False
    in_title: bool = False

    @property
    def is_shown(self) -> bool:
        return not (self.in_furniture or self.named_as_furniture or self.in_form)


def extract_page_lines(page: str) -> list[Line]:
    """Return the visible text blocks in page order, excluding those the markup identifies as boilerplate."""
    parser, offset = _PageParser(), 0
    for match in MARKUP_PATTERN.finditer(page):
        parser.read_text(page[offset : match.start()])
        offset = match.end()
        if match["name"]:
            parser.read_tag(
                match["name"].lower(),
                match["attributes"],
                bool(match["closing"]),
                offset,
            )
    parser.read_text(page[offset:])
    parser.end_line()
    return parser.lines


class _PageParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [Element()]
        self._open_names = Counter()
        self._pieces: list[str] = []
        self._home = self._earlier_home = Element()
        self._plain_pieces: list[str] = []
        self._links = 0
        self._shared_depth = 0
        self._has_title = False

    def read_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and element.is_shown:
            self._pieces.append(text := _unescape_html(raw_text))
            self._plain_pieces.append("" if element.in_link else text)
            self._home = element

    def read_tag(self, tag: str, raw_attrs: str, is_closing: bool, offset: int) -> None:
        if tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS:
            self.end_line()
        if is_closing or (tag in IMPLIED_END_TAGS and self._open[-1].name == tag):
            self._close(tag)
        if (
            not is_closing
            and tag not in VOID_TAGS
            and not SELF_CLOSING_PATTERN.search(raw_attrs)
        ):
            self._open.append(_create_element(tag, raw_attrs, self._open[-1], offset))
            self._open_names[tag] += 1
            self._links += (
                tag == "a" and self._open[-1].in_link and self._open[-1].is_shown
            )
            if tag == "h1" and not self._has_title:
                self._meet_title()

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._home
            has_boundary = (
                max(element.block_depth, self._earlier_home.block_depth)
                > self._shared_depth
            )
            non_link_text = " ".join("".join(self._plain_pieces).split())
            non_link_length = (
                len(non_link_text)
                if not self._links or any(map(str.isalnum, non_link_text))
                else 0
            )
            self.lines.append(
                Line(
                    text,
                    self._links,
                    non_link_length,
                    has_boundary,
                    element.region,
                    element.in_title,
                )
            )
            self._earlier_home, self._shared_depth = element, element.depth
        self._pieces, self._plain_pieces, self._links = [], [], 0

    def _close(self, tag: str) -> None:
        remaining = self._open_names[tag] - 1
        while self._open_names[tag] > remaining >= 0:
            self._open_names[self._open.pop().name] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def _meet_title(self) -> None:
        """Treat the article title's ancestors as content, even if they are forms or have boilerplate names."""
        title = self._open[-1]
        if not title.in_furniture and (
            title.region.claim or not title.named_as_furniture
        ):
            self._open = [
                element._replace(named_as_furniture=False, in_form=False)
                for element in self._open
            ]
            self._has_title = True


def _create_element(tag: str, raw_attrs: str, parent: Element, offset: int) -> Element:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    words = (
        _extract_name_words(attrs) if attrs and tag not in ("html", "body") else set()
    )
    priority = _classify_region(tag, attrs, words)
    is_page_header = (tag == "header" or "header" in words) and not (
        priority or parent.region.claim
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return Element(
        name=tag,
        depth=parent.depth + (tag in CONTAINER_TAGS),
        block_depth=(
            parent.depth
            if tag in CONTAINER_TAGS or tag in TEXT_BLOCK_TAGS
            else parent.block_depth
        ),
        region=(
            Region(priority, offset)
            if priority > parent.region.claim
            else parent.region
        ),
        in_furniture=parent.in_furniture
        or tag in BOILERPLATE_TAGS
        or is_page_header
        or bool(is_hidden),
        named_as_furniture=parent.named_as_furniture
        or not words.isdisjoint(BOILERPLATE_WORDS),
        in_form=parent.in_form or tag == "form",
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        in_title=parent.in_title or tag == "h1",
    )


def _extract_name_words(attrs: dict[str, str]) -> set[str]:
    labels = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    word_sets = [
        {word.lower() for word in NAME_WORD_PATTERN.findall(label)} for label in labels
    ]
    return set().union(*(words for words in word_sets if words.isdisjoint(QUALIFIERS)))


def _classify_region(tag: str, attrs: dict[str, str], words: set[str]) -> int:
    if tag == "article":
        return ARTICLE
    if tag in ("div", "section", "td") and not words.isdisjoint(ARTICLE_WORDS):
        return NAMED_ARTICLE
    return MAIN_AREA if "main" in (tag, attrs.get("role")) else UNMARKED


def _unescape_html(text: str) -> str:
    # Truncate numeric entities: Python rejects integers with thousands of digits, and code points have at most seven.
    return (
        html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
