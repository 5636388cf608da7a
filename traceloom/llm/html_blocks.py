"""Parse HTML into a flat list of text blocks in one pass, tolerating unclosed and unmatched tags."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Containers that start a family (a group of sibling blocks). Lists, quotes and paragraphs do not.
_FAMILY_TAGS = frozenset("article aside body div footer form header main nav".split())
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements whose content is not visible page text. Raw text content is not parsed as markup either.
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noembed|noframes"
_HIDDEN_TAGS = frozenset(
    "noscript template svg select datalist object canvas audio video".split()
)
# Tag names and class, id or role keywords that indicate article content or boilerplate.
_ARTICLE_LEVELS = {
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond search share side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Modifier classes such as `has-sidebar` or `tag-social` do not identify an element's role.
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
           |({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block and its enclosing `tag`. Blocks with the same `family` share a container.

    `article_level` is 2 inside an element marked as an article, 1 inside one marked as main
    content, and 0 otherwise. `in_furniture` is true inside boilerplate such as menus and ads.
    """

    text: str
    n_words: int
    link_density: float
    tag: str
    family: int
    article_level: int
    in_furniture: bool


class _Element(NamedTuple):
    """An open element. `furniture` is the innermost enclosing tag classified as boilerplate."""

    name: str
    block_depth: int = 0
    family: int = 0
    article_level: int = 0
    furniture: str = ""
    in_link: bool = False
    is_unseen: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, name, attributes = match.groups()
        if is_end_tag:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes, position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._n_linked_words = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unseen:
            text = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._open[-1].in_link:
                self._n_linked_words += len(text.split())

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            parent = self._holder()
            link_density = min(self._n_linked_words / len(words), 1.0)
            context = (
                parent.name,
                parent.family,
                parent.article_level,
                bool(parent.furniture),
            )
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, *context)
            )
        self._pieces, self._n_linked_words = [], 0

    def open(self, name: str, attribute_text: str, element_id: int) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            while name != "br" and self._holder().name in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(name, ()),
            ):
                self.close(self._holder().name)
        if name in _VOID_TAGS or (
            attribute_text.endswith("/") and name in _HIDDEN_TAGS
        ):
            return
        attributes = {
            key.lower(): value
            for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        _, block_depth, family, level, boilerplate_tag, in_link, is_hidden = self._open[
            -1
        ]
        if name in _BLOCK_TAGS:
            # Treat tables inside main content as data tables and all others as layout tables.
            starts_family = name in _FAMILY_TAGS or (name == "td" and level == 0)
            block_depth = len(self._open)
            family = element_id if starts_family else family
            level, boilerplate_tag = _classify_region(
                name, attributes, level, boilerplate_tag
            )
        in_link |= name == "a" and "href" in attributes
        is_hidden |= name in _HIDDEN_TAGS or "hidden" in attributes
        is_hidden |= "style" in attributes and bool(
            _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        self._open.append(
            _Element(
                name, block_depth, family, level, boilerplate_tag, in_link, is_hidden
            )
        )
        self._n_open[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        n_outer = self._n_open[name] - 1
        while self._n_open[name] > n_outer >= 0:
            if self._open[-1].name in _BLOCK_TAGS:
                self.end_block()
            self._n_open[self._open.pop().name] -= 1

    def _holder(self) -> _Element:
        return self._open[self._open[-1].block_depth]


def _classify_region(
    name: str, attributes: dict[str, str], level: int, boilerplate_tag: str
) -> tuple[int, str]:
    """Return a block element's article level and boilerplate tag, given those of its parent."""
    if name in ("html", "body"):
        return 0, ""
    if name == "main" or "main" in attributes.get("role", ""):
        return max(level, 1), ""
    words = set()
    for token in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        token_words = {word.lower() for word in _NAME_WORD_PATTERN.findall(token)}
        words |= set() if token_words & _MODIFIER_WORDS else token_words
    # Unlike the page header, an article header contains the title and is not boilerplate.
    is_header = name == "header" or "header" in words
    if (
        level == 0 if is_header else name in _BOILERPLATE_TAGS
    ) or words & _BOILERPLATE_WORDS:
        return level, name
    own_level = max(_ARTICLE_LEVELS.get(word, 0) for word in (name, *words))
    # Some sites wrap the whole page in a form.
    return max(level, own_level), (
        "" if own_level and boilerplate_tag == "form" else boilerplate_tag
    )
