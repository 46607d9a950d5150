"""Parse an HTML page into a sequence of leaf text blocks, each with its path of ancestor tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML elements grouped by their role in the text flow.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = "script style title textarea noscript template iframe svg select object video audio canvas".split()
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr", "td", "th"}, "body": {"head"}}

# Keywords commonly used in class, id and role attributes to identify page sections.
SECTION_KEYWORDS = {
    "content": "article blog body content entry main post prose story text",
    "header": "banner brand header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip tabs toolbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses",
    "links": "more popular recommended related share sharing social tags teaser trending",
}
TAGS = (
    "address article aside blockquote body button caption dd dialog div dl dt figcaption figure "
    "footer form h1 h2 h3 header label li main nav ol p pre section table td th ul"
).split()
# Bit flags for the traits of a path: tags, sections identified by attributes, and hidden state.
TRAIT_FLAGS = {
    trait: 1 << bit
    for bit, trait in enumerate(
        [*TAGS, *(f".{section}" for section in SECTION_KEYWORDS), "hidden"]
    )
}

_KEYWORD_FLAGS = {
    name: TRAIT_FLAGS[f".{section}"]
    for section, names in SECTION_KEYWORDS.items()
    for name in names.split()
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({'|'.join(NON_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Skip names like "has-sidebar", which describe an element's contents rather than its role.
_NAME_TOKEN_RE = re.compile(
    r"\b(?:has|with|no|tag|category)[-_][\w-]+|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_RE = re.compile(
    r"""[\s"']hidden(?![\w-])|display:\s*none|visibility:\s*hidden""", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An open or closed block element. ``n_chars`` counts the non-link text characters in its subtree."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    traits: int = 0
    path_traits: int = 0
    n_chars: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block tags. ``closed`` and ``opened`` count nesting levels since the previous block."""

    text: str
    element: Element
    link_share: float
    closed: int
    opened: int


def build_trait_mask(*names: str) -> int:
    return sum(TRAIT_FLAGS[name] for name in names)


# Masks for boilerplate around an article, and for traits that promote an inline element to its own block.
BOILERPLATE_MASK = build_trait_mask(
    *"aside button dialog footer form nav hidden .advert .comments .footer .form .links .menu .notice .sidebar".split()
)
_HIDDEN_OR_ADVERT_MASK = build_trait_mask("hidden", ".advert")


def _parse_attribute_traits(attributes: str) -> int:
    traits = TRAIT_FLAGS["hidden"] if _HIDDEN_RE.search(attributes) else 0
    for name in _NAME_TOKEN_RE.findall(
        " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
    ):
        traits |= _KEYWORD_FLAGS.get(name.lower(), 0)
    return traits


class _PageParser:
    """HTML parser that tracks open elements, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._element = Element("")
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._last_depth = self._lowest_depth = 0

    def text(self, raw: str) -> None:
        self._pieces.append(unescape(raw))
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            text = b" ".join("".join(self._pieces).encode().split()).decode()
            if text and not text.isspace():
                depth = self._element.depth
                link_chars = min(self._link_chars, len(text))
                depth_changes = (
                    self._last_depth - self._lowest_depth,
                    depth - self._lowest_depth,
                )
                self.blocks.append(
                    Block(text, self._element, link_chars / len(text), *depth_changes)
                )
                self._element.n_chars += len(text) - link_chars
                self._last_depth = self._lowest_depth = depth
            self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        closed, self._element = self._element, self._element.parent
        self._element.n_chars += closed.n_chars
        self._open_tags[closed.tag] -= 1
        self._lowest_depth, self._in_link = (
            min(self._lowest_depth, self._element.depth),
            False,
        )
        return closed.tag

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag in INLINE_TAGS and (
            tag in VOID_TAGS
            or not attributes
            or not _parse_attribute_traits(attributes) & _HIDDEN_OR_ADVERT_MASK
        ):
            self._in_link |= tag == "a"
        else:
            self._end_block()
            if tag not in VOID_TAGS:
                self._open(
                    tag,
                    (
                        _parse_attribute_traits(attributes)
                        if attributes and tag not in ("html", "body")
                        else 0
                    ),
                )

    def _open(self, tag: str, traits: int) -> None:
        while tag not in INLINE_TAGS and (
            self._element.tag == "p"
            or self._element.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close()
        parent = self._element
        traits |= TRAIT_FLAGS.get(min(tag, "h3") if tag in HEADING_TAGS else tag, 0)
        # Ancestors of <main> are wrappers regardless of their names, so their boilerplate traits are not inherited.
        inherited_traits = (
            parent.path_traits & ~BOILERPLATE_MASK
            if tag == "main"
            else parent.path_traits
        )
        self._element = Element(
            tag, parent, parent.depth + 1, traits, inherited_traits | traits
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in INLINE_TAGS or self._open_tags[tag]:
            self._end_block()
            while self._open_tags[tag] and self._close() != tag:
                pass

    def finish(self) -> list[Block]:
        self._end_block()
        while self._element.parent:
            self._close()
        return self.blocks


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and ASCII whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()
