"""Parse possibly malformed HTML into leaf text blocks and their ancestor tag paths."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from html import unescape
from operator import and_

# Elements that start a new text block. Only those in `TAGS` get their own bit in tag paths.
TAGS = (
    "article aside blockquote dd dialog div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header li main menu nav ol p pre section table td th ul"
).split()
_BLOCK_TAGS = {
    *TAGS,
    *"address br caption center details fieldset hgroup hr legend summary".split(),
    *"tbody tfoot thead tr".split(),
}
# Void elements, and document-level elements that carry no information about individual blocks.
_UNTRACKED_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split(),
    *"body head html".split(),
}
# Elements with no prose content: controls, graphics, and raw text that is not parsed as markup.
_NON_TEXT_TAGS = {"button", "canvas", "datalist", "object", "select", "svg", "template"}
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words commonly used in class, id and role attributes to identify page sections.
_HINT_WORDS_BY_CATEGORY = {
    "content": "article blog body content entry main post primary prose story text",
    "frame": "block box col column container inner item layout list page row site wrap wrapper",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination",
    "header": "hdr header logo masthead toolbar topbar topnav",
    "footer": "bottom colophon contentinfo copyright disclaimer foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "sharing": "follow share sharing social tags",
    "notice": "alert announcement consent cookie cookies dialog gdpr modal notice overlay paywall "
    "popup",
    "advert": "ad ads adv advert adverts advertisement advertising banner promo sponsor sponsored",
    "form": "cta form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
}
HINTS = {category: words.split() for category, words in _HINT_WORDS_BY_CATEGORY.items()}
_CATEGORY_BY_WORD = {
    word: f"[{category}]" for category, words in HINTS.items() for word in words
}
_TERMS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"[{category}]" for category in HINTS),
    *_CATEGORY_BY_WORD,
]
_BIT_BY_TERM = {term: 1 << index for index, term in enumerate(_TERMS)}
PATH_BITS = len(_TERMS)
# Words often concatenated with hint words, as in "rightsidebar" or "cookiebar".
_QUALIFIERS = "area bar global left panel right section slot sub top user".split()
_COMPOUND_HINT = re.compile(f"({'|'.join([*_CATEGORY_BY_WORD, *_QUALIFIERS])})" * 2)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar", "text-sm" or "comments-open" do not indicate a role.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|no|with|without|tag|text|category)[-_]\S*"
    r"|\b[a-z]++[-_](?:open|closed|enabled|disabled)\b"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate decimal character references, since `unescape` raises on thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def path_of(*terms: str) -> int:
    """Return the tag path bitmask for the given `<tags>`, hint words and their categories."""
    return sum(
        {
            _BIT_BY_TERM.get(term, 0)
            for term in (*terms, *map(_CATEGORY_BY_WORD.get, terms))
        }
    )


LANDMARKS = path_of("<article>", "<main>")


@dataclass
class Element:
    """An HTML element. `path` covers all ancestors; `inner` starts at the nearest landmark."""

    tag: str = ""
    depth: int = 0
    own: int = 0
    path: int = 0
    inner: int = 0
    block_depth: int = 0
    linked: bool = False
    silent: bool = False


@dataclass
class Block:
    """The text between two block boundaries, with the deepest `element` containing all of it.

    `climb` is the number of the previous block's ancestors that closed before this block. `rise`
    is the same count for the most recent `<h1>`, or -1 before the first one. `page_path` is the
    intersection of the paths of all blocks on the page.
    """

    text: str
    element: Element
    link_share: float
    climb: int
    rise: int
    page_path: int = 0


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.finish_block()
    page_path = reduce(and_, (block.element.path for block in parser.blocks), -1)
    for block in parser.blocks:
        block.page_path = page_path
    return parser.blocks


def _word_hint_mask(word: str) -> int:
    compound_match = None if word in _BIT_BY_TERM else _COMPOUND_HINT.fullmatch(word)
    return path_of(*compound_match.groups()) if compound_match else path_of(word)


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the hint bitmask for an element's attributes and whether they mark it as hidden."""
    hint_mask, is_hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", value)):
                hint_mask |= _word_hint_mask(word.lower())
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            is_hidden = True
    return hint_mask, is_hidden


class _BlockParser:
    """Tracks the stack of open elements and accumulates text into blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._holder = self._stack[0]
        self._linked = self._climb = self._shallowest = self._rise = 0
        self._headline_depth = -1
        self._shallowest_since_headline = 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.finish_block()
            if tag != "br" and self._depths["p"]:
                self._close(self._depths["p"][-1])
            while self._stack[self._stack[-1].block_depth].tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._stack[-1].block_depth)
        if (
            tag in _UNTRACKED_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        parent, depth = self._stack[-1], len(self._stack)
        hint_mask, is_hidden = (
            _parse_attributes(attributes) if attributes else (0, False)
        )
        element_mask = hint_mask | _BIT_BY_TERM.get(f"<{tag}>", 0)
        element = Element(
            tag,
            depth,
            own=element_mask if is_block else element_mask | parent.own,
            path=element_mask | parent.path,
            inner=(
                element_mask
                if element_mask & LANDMARKS
                else element_mask | parent.inner
            ),
            block_depth=depth if is_block else parent.block_depth,
            linked=parent.linked or tag == "a" and "href" in attributes.lower(),
            silent=parent.silent or is_hidden or tag in _NON_TEXT_TAGS,
        )
        self._stack.append(element)
        self._depths[tag].append(depth)
        if tag == "h1":
            self._headline_depth = self._shallowest_since_headline = depth

    def end(self, tag: str) -> None:
        """Close the matching open element, if any. Inline end tags never close a block."""
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self.finish_block()
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or depths[-1] > self._stack[-1].block_depth
        ):
            self._close(depths[-1])

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
        self._shallowest = min(self._shallowest, depth - 1)
        self._shallowest_since_headline = min(
            self._shallowest_since_headline, depth - 1
        )

    def text(self, text: str) -> None:
        element = self._stack[-1]
        if element.silent:
            return
        if "&" in text:
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if not text or text.isspace():
            if self._pieces:
                self._pieces.append(text)
            return
        if self._pieces:
            self._holder = self._stack[min(self._shallowest, self._holder.depth)]
        else:
            self._climb = max(0, self._holder.block_depth - self._shallowest)
            self._rise = self._headline_depth - self._shallowest_since_headline
            self._holder = element
        self._shallowest = element.depth
        self._linked += element.linked * len(text)
        self._pieces.append(text)

    def finish_block(self) -> None:
        if self._pieces:
            text = "".join(self._pieces)
            normalized = " ".join(text.split())
            link_share = self._linked / len(text)
            self.blocks.append(
                Block(normalized, self._holder, link_share, self._climb, self._rise)
            )
            self._pieces, self._linked = [], 0
