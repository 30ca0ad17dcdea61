"""Parse a possibly malformed HTML page into visible text blocks, each annotated with markup metadata."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Block labels derived from markup: unlabelled, article content, or boilerplate (menus, ads, forms, comments, etc.).
UNMARKED, ARTICLE, FURNITURE = range(3)

# Block-level elements, void elements (no end tag), and elements whose content is never readable text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that commonly identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-ads" describe a property of an element rather than its role.
_MODIFIERS = frozenset("category has is no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A numeric character reference far outside the Unicode range, too long for ``html.unescape`` to convert.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or list item."""

    text: str
    path: int  # hash of the DOM path (tags and classes) from the root to the block
    parent: int  # page-local index of the block element's parent
    joint: int  # number of ancestors shared with the previous block
    mark: int
    is_headline: bool
    is_link: bool


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    path: int = 0
    is_furniture: bool = False
    is_silent: bool = False
    is_link: bool = False
    is_main: bool = False
    in_article: bool = False
    # Aggregated over the element's subtree.
    chars: int = 0
    has_headline: bool = False
    has_main: bool = False


def parse_blocks(page: str) -> list[Block]:
    """Return text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        if match["tag"] and match["end"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"])
    parser.text(page[position:])
    parser.end_block()
    labels = _classify_elements(parser.elements)
    indices = {element: i for i, element in enumerate([None, *parser.elements])}
    return [
        Block(
            text,
            element.path,
            indices[element.parent],
            shared_depth,
            labels[element],
            element.tag == "h1",
            is_link,
        )
        for text, element, shared_depth, is_link in parser.blocks
    ]


class _BlockParser:
    """Tracks the stack of open elements. Like a browser, it ignores unmatched end tags and infers missing ones."""

    def __init__(self):
        root = _Element("")
        self.elements = [root]
        self.open = [root]
        self.open_blocks = [root]
        self.open_tags = Counter()
        self.blocks = []
        self.pieces = []
        self.joint = 0
        self.only_links = True
        self.after_break = False

    def text(self, raw: str) -> None:
        if not self.open[-1].is_silent:
            self.pieces.append(
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", raw))
                if "&" in raw
                else raw
            )
            if raw.strip():
                self.after_break = False
                self.only_links &= self.open[-1].is_link or not any(
                    map(str.isalnum, self.pieces[-1])
                )

    def start(self, tag: str, attribute_text: str) -> None:
        if tag == "hr" or tag == "br" and self.after_break:
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self.open_blocks[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.end(self.open_blocks[-1].tag)
            self.open_blocks.append(self._open(tag, attribute_text))
            self.elements.append(self.open[-1])
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not attribute_text.endswith(" /")
        ):
            self._open(tag, attribute_text)

    def end(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        while (
            tag in _BLOCK_TAGS
            or self.open[-1].is_silent
            or self.open[-1] is not self.open_blocks[-1]
        ):
            if self.open[-1] is self.open_blocks[-1]:
                self.end_block()
                self.open_blocks.pop()
                self.joint = min(self.joint, len(self.open_blocks))
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            element = self.open_blocks[-1]
            self.blocks.append((text, element, self.joint, self.only_links))
            self.joint = len(self.open_blocks)
            element.chars += len(text)
            element.has_headline |= element.tag == "h1"
        self.pieces, self.only_links, self.after_break = [], True, False

    def _open(self, tag: str, attribute_text: str) -> _Element:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        parent = self.open[-1]
        element = _Element(tag, self.open_blocks[-1])
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        element.is_silent = (
            parent.is_silent
            or is_hidden
            or tag in _NON_TEXT_TAGS
            and not attribute_text.endswith("/")
        )
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            ).split()
            element.path = zlib.crc32(
                f"/{tag}.{attributes.get('class', '')}".encode(), element.parent.path
            )
            element.is_furniture = tag in _BOILERPLATE_TAGS or any(
                map(_is_boilerplate_name, names)
            )
            element.is_main = element.has_main = "main" in (tag, attributes.get("role"))
        self.open.append(element)
        self.open_tags[tag] += 1
        return element


def _is_boilerplate_name(name: str) -> bool:
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    return not _BOILERPLATE_WORDS.isdisjoint(parts) and _MODIFIERS.isdisjoint(parts)


def _classify_elements(elements: list[_Element]) -> dict[_Element, int]:
    """Label each block element of a page. Parents must precede their children in ``elements``."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main
    for element in descendants:
        # Some sites wrap the whole page in a form or "sidebar-layout". Nested articles with no headline are comments.
        wraps_page = (
            element.has_main or element.has_headline and 2 * element.chars > root.chars
        )
        is_comment = (
            element.tag == "article"
            and element.parent.in_article
            and not element.has_headline
        )
        element.is_furniture = (
            element.parent.is_furniture
            or (element.is_furniture or is_comment)
            and not wraps_page
        )
        element.in_article = element.tag == "article" or element.parent.in_article

    candidates = [
        node
        for node in descendants
        if (node.tag == "article" or node.is_main) and not node.is_furniture
    ]
    article = max(
        candidates,
        key=lambda node: (node.has_headline, node.tag == "article", node.chars),
        default=None,
    )
    article_subtree = {article}
    labels = {root: FURNITURE if article else UNMARKED}
    for element in descendants:
        if element.parent in article_subtree:
            article_subtree.add(element)
        if element in article_subtree:
            # A page's main element may contain more than just the article.
            content_label = ARTICLE if article.tag == "article" else UNMARKED
            labels[element] = (
                FURNITURE
                if element.is_furniture and element.tag != "h1"
                else content_label
            )
        else:
            may_be_content = (
                article is None or element.tag == "h1" and not article.has_headline
            )
            labels[element] = (
                UNMARKED if may_be_content and not element.is_furniture else FURNITURE
            )
    return labels
