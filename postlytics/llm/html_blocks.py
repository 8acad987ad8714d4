"""Split an HTML page into text blocks and annotate each with features from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADINGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADINGS | _parse_name_set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """)
CONTAINER_TAGS = _parse_name_set("article center div form main section td")
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INVISIBLE_TAGS = _parse_name_set("""
    audio button canvas datalist iframe label noscript object option script select style svg
    template textarea title video
    """)
BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
# Words in a class or id attribute that indicate boilerplate.
BOILERPLATE_WORDS = _parse_name_set("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment
    comments consent cookie cookies copyright disclaimer foot footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar widget
    """)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "option": {"option"},
    "a": {"a"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PREFIX = re.compile(r"(?:has|no|with|without|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks in the range ``[first_block, end_block)``."""

    tag: str
    classes: str | None
    role: str | None
    depth: int
    container: "Element | None"
    first_block: int
    end_block: int = 0

    def is_like(self, other: "Element | None") -> bool:
        """Return whether ``other`` has the same tag, classes and depth.

        An element without classes matches only itself, unless it is a ``section``.
        """
        if other is None or not (self.classes or self.tag == "section"):
            return other is self
        return (other.tag, other.classes, other.depth) == (
            self.tag,
            self.classes,
            self.depth,
        )


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with entities decoded and whitespace collapsed.

    ``container`` is the nearest ancestor whose tag is in ``CONTAINER_TAGS``.
    """

    text: str
    link_chars: int
    heading: str | None
    container: Element | None
    in_article: bool = False
    is_furniture: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, tolerating unclosed, stray and truncated tags."""
    parser = _BlockParser()
    # HTMLParser would fail on an unknown marked section or a 5,000-digit character reference.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    _mark_regions(parser.blocks, parser.regions)
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[Element] = []
        self._stack: list[Element] = []
        self._open: Counter[str] = Counter()
        self._hidden_depth = 0
        self._heading: str | None = None
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and self._open["p"] and not self._hidden_depth:
            self.handle_endtag("p")
        if self._stack and tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].tag, ()):
            self._close_innermost()
        if not self._hidden_depth:
            if tag in BLOCK_TAGS or tag == "br" and self._after_break:
                self._end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        if tag not in VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag):
        if self._open[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p" and not self._hidden_depth:
            self._end_block()

    def handle_data(self, data):
        if not self._hidden_depth:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def close(self):
        if re.match(r"<[A-Za-z/!?]|<\Z", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._stack:
            self._close_innermost()
        self._end_block()

    def _container(self) -> Element | None:
        if not self._stack:
            return None
        innermost = self._stack[-1]
        return innermost if innermost.tag in CONTAINER_TAGS else innermost.container

    def _open_element(self, tag: str, attrs: dict[str, str | None]) -> None:
        role = _classify_element(tag, attrs)
        position = (len(self._stack), self._container(), len(self.blocks))
        self._stack.append(Element(tag, attrs.get("class"), role, *position))
        self._open[tag] += 1
        self._hidden_depth += role == "hidden"
        if tag in HEADINGS:
            self._heading = tag

    def _close_innermost(self) -> str:
        element = self._stack.pop()
        if element.tag in BLOCK_TAGS and not self._hidden_depth:
            self._end_block()
        element.end_block = len(self.blocks)
        self._open[element.tag] -= 1
        if element.tag in HEADINGS:
            self._heading = None
        if element.role == "hidden":
            self._hidden_depth -= 1
        elif element.role:
            self.regions.append(element)
        return element.tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, self._link_chars, self._heading, self._container())
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _classify_element(tag: str, attrs: dict[str, str | None]) -> str | None:
    """Return ``hidden``, ``furniture`` (boilerplate), ``article``, ``main``, or None if neutral."""
    if tag in INVISIBLE_TAGS:
        return "hidden"
    is_boilerplate = tag in BOILERPLATE_TAGS
    if attrs and tag not in ("html", "body", "main"):
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style") or ""):
            return "hidden"
        if attrs.get("itemprop") == "articleBody":
            return "article"
        if attrs.get("role") in ("article", "main"):
            return attrs["role"]
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
        words = _NAME_WORDS.findall(
            " ".join(n for n in names if not _STATE_CLASS_PREFIX.match(n))
        )
        is_boilerplate |= attrs.get("role") in BOILERPLATE_ROLES
        is_boilerplate |= not BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
    if is_boilerplate:
        return "furniture" if tag in BLOCK_TAGS else "hidden"
    return tag if tag in ("article", "main") else None


def _mark_regions(blocks: list[Block], regions: list[Element]) -> None:
    char_sums = [0, *accumulate(len(block.text) - block.link_chars for block in blocks)]
    h1_sums = [0, *accumulate(block.heading == "h1" for block in blocks)]

    def sum_region(prefix_sums: list[int], region: Element) -> int:
        return prefix_sums[region.end_block] - prefix_sums[region.first_block]

    def compute_coverage(selected_regions: list[Element]) -> list[int]:
        deltas = [0] * (len(blocks) + 1)
        for region in selected_regions:
            deltas[region.first_block] += 1
            deltas[region.end_block] -= 1
        return list(accumulate(deltas[:-1]))

    def is_page_wrapper(region: Element) -> bool:
        return (
            sum_region(h1_sums, region) > 0
            and 2 * sum_region(char_sums, region) > char_sums[-1]
        )

    boilerplate_coverage = compute_coverage(
        [r for r in regions if r.role == "furniture" and not is_page_wrapper(r)]
    )
    content_chars = (
        0 if covered else len(b.text) - b.link_chars
        for b, covered in zip(blocks, boilerplate_coverage)
    )
    content_sums = [0, *accumulate(content_chars)]
    articles = [
        r for r in regions if r.role == "article" and sum_region(content_sums, r)
    ]
    # Articles without an h1 that appear alongside the main article are teasers or replies.
    max_chars = max((sum_region(content_sums, r) for r in articles), default=0)
    titled_articles = [r for r in articles if sum_region(h1_sums, r)]
    long_articles = [
        r
        for r in articles
        if 2 * sum_region(content_sums, r) >= max(max_chars, content_sums[-1] / 2)
    ]
    article_coverage = compute_coverage(
        titled_articles or long_articles or [r for r in regions if r.role == "main"]
    )
    for block, is_boilerplate, in_article in zip(
        blocks, boilerplate_coverage, article_coverage, strict=True
    ):
        block.in_article = bool(in_article)
        block.is_furniture = bool(is_boilerplate) and not (
            in_article and block.heading == "h1"
        )
