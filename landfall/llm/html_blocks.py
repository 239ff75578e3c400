"""Parse an HTML page into text blocks with features for boilerplate detection."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not readable page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tag names and class, id or role tokens that identify the sections of a page.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer discussion footer form "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply respond share sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
MAIN_NAMES = frozenset("content main".split())

# Content levels: how strongly an element's markup indicates main content, from boilerplate up.
_FURNITURE, _UNNAMED, _MAIN, _ARTICLE_CLASS, _ARTICLE_TAG = range(-1, 4)
# A level must cover this fraction of the non-boilerplate words to count, which rules out teasers.
_MIN_SHARE = 0.1

_NAME_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none")


class Block(NamedTuple):
    """A text block. `markup` is 1 inside the marked main content, -1 outside, and 0 if unknown."""

    text: str
    words: int
    link_density: float
    heading: int
    markup: int


class _Element(NamedTuple):
    tag: str
    level: int
    unread: bool


def text_blocks(html: str | None) -> list[Block]:
    """Extract a page's text blocks in order, with entities decoded and whitespace collapsed."""
    blocks = _BlockParser().blocks_of(html or "")
    if all(block.markup == _FURNITURE for block in blocks):
        # A form, or a wrapper that is named after its sidebar, may enclose the whole page.
        blocks = _BlockParser(free_first_article=True).blocks_of(html or "")

    word_counts = Counter()
    for block in blocks:
        if block.markup != _FURNITURE:
            word_counts[block.markup] += block.words
    min_words = _MIN_SHARE * word_counts.total()
    content_level = max(
        (level for level in word_counts if word_counts[level] >= min_words),
        default=_UNNAMED,
    )
    content_markup = int(content_level != _UNNAMED)
    return [
        b._replace(markup=content_markup if b.markup >= content_level else -1)
        for b in blocks
    ]


class _BlockParser(HTMLParser):
    """Collects text blocks, storing their element's raw content level in `markup`."""

    def __init__(self, free_first_article: bool = False) -> None:
        super().__init__()
        self._free_next_article = free_first_article
        self._blocks: list[Block] = []
        self._open = [_Element("", _UNNAMED, False)]
        self._open_tags: Counter[str] = Counter()
        self._link_depth = 0
        self._text: list[str] = []
        self._linked: list[str] = []

    def blocks_of(self, html: str) -> list[Block]:
        # Browsers treat marked sections as comments, but HTMLParser raises an error on some.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._link_depth = len(self._open) if "href" in dict(attrs) else 0
        elif tag == "br":
            self.handle_data(" ")
        elif tag in IGNORED_TAGS:
            self._push(_Element(tag, self._open[-1].level, True))
        elif tag in BLOCK_TAGS and not self._open[-1].unread:
            self._end_block()
            current_tag = self._open[-1].tag
            if current_tag == "p" or (
                current_tag == tag and tag in IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(current_tag)
            if tag != "hr":
                self._push(_Element(tag, self._level_of(tag, dict(attrs)), False))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            if tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1
            if self._link_depth > len(self._open):
                self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._text.append(data)
            self._linked.append(data if self._link_depth else " ")

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            link_density = min(len("".join(self._linked).split()) / len(words), 1.0)
            tag, level, _ = self._open[-1]
            is_heading = int(tag in HEADING_TAGS)
            self._blocks.append(
                Block(" ".join(words), len(words), link_density, is_heading, level)
            )
        self._text, self._linked = [], []

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _level_of(self, tag: str, attrs: dict[str, str | None]) -> int:
        parent = self._open[-1]
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
            return _FURNITURE
        if tag == "body":
            return parent.level
        if tag == "main" or attrs.get("role") == "main":
            return max(parent.level, _MAIN)
        # A heading in an article's own header is its headline, not boilerplate.
        if (
            tag in HEADING_TAGS
            and parent.tag == "header"
            and self._open[-2].level > _MAIN
        ):
            return self._open[-2].level

        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        names = {
            tag,
            *map(
                str.lower,
                _NAME_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", attr_text)),
            ),
        }
        if names & BOILERPLATE_NAMES:
            return _FURNITURE
        if self._free_next_article and names & ARTICLE_NAMES:
            self._free_next_article = False
        elif parent.level == _FURNITURE:
            return _FURNITURE
        if tag == "article":
            return _ARTICLE_TAG
        if names & ARTICLE_NAMES:
            return max(parent.level, _ARTICLE_CLASS)
        return max(parent.level, _MAIN if names & MAIN_NAMES else _UNNAMED)
