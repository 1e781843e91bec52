"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache

import numpy as np


class NodeKind(IntEnum):
    TEXT = 0
    PARAGRAPH = 1
    TITLE = 2
    HEADING = 3
    CONTAINER = 4


class SemanticHint(IntEnum):
    """An element's role, inferred from its tag or, less reliably, its class, id or caption."""

    NONE = 0
    ARTICLE = 1
    MAIN = 2
    NAMED_CONTENT = 3
    HEADER = 4
    CLUTTER = 5
    NAMED_CLUTTER = 6


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags grouped by their semantics in the HTML standard.
_WIDGET_TAGS = _word_set("audio button canvas object select svg video")
_BOILERPLATE_TAGS = _WIDGET_TAGS | _word_set("aside dialog footer menu nav")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = (_BOILERPLATE_TAGS | _HEADING_TAGS) | _word_set(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
    "form header hgroup legend li main ol p pre section summary table tbody td tfoot th thead tr ul"
)
_SENTENCE_BREAK_TAGS = _BLOCK_TAGS - _WIDGET_TAGS
_IGNORED_START_TAGS = _word_set(
    "area base body col embed head html img input link meta source track wbr"
)
_UNRENDERED_TAGS_PATTERN = (
    "iframe|noembed|noframes|noscript|script|style|template|textarea|title"
)
_IMPLICITLY_CLOSED_BY = {
    "li": _word_set("li"),
    "dd": _word_set("dd dt"),
    "dt": _word_set("dd dt"),
    "td": _word_set("td th tr"),
    "th": _word_set("td th tr"),
    "tr": _word_set("tr"),
    "p": _SENTENCE_BREAK_TAGS,
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS | {"p"}),
}
_KIND_BY_TAG = {
    **dict.fromkeys(_HEADING_TAGS, NodeKind.HEADING),
    "h1": NodeKind.TITLE,
    "p": NodeKind.PARAGRAPH,
}

# ARIA roles and class/id keywords commonly used to label page sections.
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog navigation search"
)
_BOILERPLATE_NAMES = _word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disclaimer discussion foot footer gdpr "
    "login menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply respond share sharing side sidebar signup skip social sponsor "
    "sponsored subscribe widget"
)
_HEADER_NAMES = _word_set("head header masthead topbar")
_CONTENT_NAMES = _word_set("article content entry main post story")

# Captions that introduce comments, adverts and teasers in English, German, French and Spanish.
_BOILERPLATE_CAPTION = re.compile(
    r"""(\d+\ )? (
        ((reader|user)\ )?comments | replies | responses | leave\ a\ (comment|reply)
        | advertisement | sponsored | related(\ (articles|posts|stories))? | share\ this
        | kommentare | anzeige | werbung | commentaires | publicité | comentarios | publicidad
    ) (\ \(\d+\))? :?""",
    re.VERBOSE | re.IGNORECASE,
)

# A short site copyright notice, and the tags in which such a line is quoted or authored content.
_COPYRIGHT_LINE = re.compile(
    r"(©|copyright ?(©|\(c\)|\d{4})|\(c\) \d{4}).{0,120}", re.IGNORECASE
)
_AUTHORED_CONTENT_TAGS = _word_set("article blockquote figure pre")

_TOKEN = re.compile(
    rf"""
    <!--.*?(?:-->|\Z)
    | <({_UNRENDERED_TAGS_PATTERN})(?=[\s/>])[^>]*+(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?
    | ([^<]++|<)
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HIDDEN_KEYWORD = re.compile("hidden|none", re.IGNORECASE)
_FRAGMENT_HREF = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)
_OVERLONG_CHARREF = re.compile("&#[0-9]{100,};?")


@dataclass(frozen=True)
class PageTrees:
    """The nodes of a batch of pages in document order. Each page starts with a parentless root.

    ``blocks`` holds the text of the ``TEXT`` nodes. Character counts are zero for all other nodes.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    cue: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    blocks: list[str]

    @property
    def page(self) -> np.ndarray:
        return np.cumsum(self.parent < 0) - 1


def parse_pages(pages: Iterable[str]) -> PageTrees:
    """Parse pages in linear time, discarding comments, scripts, styles and similar elements."""
    nodes, blocks = [], []
    for page in pages:
        _PageParser(nodes, blocks).parse(page)
    return PageTrees(*np.array(nodes, np.int64).reshape(-1, 6).T.copy(), blocks)


class _PageParser:
    """Parser for a single page.

    ``muted`` tracks the open tags of a mid-sentence widget or hidden element whose text is skipped.
    """

    def __init__(self, nodes: list[tuple[int, ...]], blocks: list[str]) -> None:
        self.nodes, self.blocks = nodes, blocks
        self.stack = [("", len(nodes))]
        self.open_tags = Counter()
        self.pending = []
        self.link_chars = 0
        self.in_link = False
        self.muted, self.last_block = [], -1
        nodes.append((-1, 0, NodeKind.CONTAINER, SemanticHint.NONE, 0, 0))

    def parse(self, page: str) -> None:
        for _, closing_slash, tag, attributes, text in _TOKEN.findall(page):
            if text:
                self._text(text)
            elif closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._end_block()

    def _text(self, text: str) -> None:
        if self.muted:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF.sub("\ufffd", text))
        if self.pending or not text.isspace():
            self.pending.append(text)
            self.link_chars += self.in_link * len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            is_permalink = self.stack[-1][0] in _HEADING_TAGS and _FRAGMENT_HREF.search(
                attributes
            )
            self.in_link = "href" in attributes.lower() and not is_permalink
        if tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_block()
        elif self.pending and tag not in _SENTENCE_BREAK_TAGS:
            if self._mutes(tag, attributes):
                self.muted.append(tag)
        elif tag in _BLOCK_TAGS or self._is_cued_block(tag, attributes):
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1][0], ()):
                self._close()
            if tag != "svg" or not attributes.endswith("/"):
                self._open(tag, attributes)

    def _mutes(self, tag: str, attributes: str) -> bool:
        if tag in _IGNORED_START_TAGS or attributes.endswith("/"):
            return False
        if self.muted:
            return tag == self.muted[0]
        may_be_clutter = tag in _WIDGET_TAGS or bool(_HIDDEN_KEYWORD.search(attributes))
        return (
            may_be_clutter
            and _infer_semantic_hint(tag, attributes) == SemanticHint.CLUTTER
        )

    def _is_cued_block(self, tag: str, attributes: str) -> bool:
        """Return whether a non-block element outside a sentence is clutter and so forms a block."""
        if not attributes or tag in _IGNORED_START_TAGS or self.open_tags["pre"]:
            return False
        return _infer_semantic_hint(tag, attributes) >= SemanticHint.CLUTTER

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in _HEADING_TAGS and self.stack[-1][0] in _HEADING_TAGS:
            tag = self.stack[-1][0]
        if self.muted and tag == self.muted[0]:
            self.muted.pop()
        elif self.open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _open(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag, NodeKind.CONTAINER)
        self.nodes.append(
            (
                self.stack[-1][1],
                len(self.stack),
                kind,
                _infer_semantic_hint(tag, attributes),
                0,
                0,
            )
        )
        self.stack.append((tag, len(self.nodes) - 1))
        self.open_tags[tag] += 1

    def _close(self) -> str:
        tag, _ = self.stack.pop()
        self.open_tags[tag] -= 1
        self.in_link = False
        return tag

    def _end_block(self) -> None:
        if not self.pending:
            return
        if text := " ".join("".join(self.pending).split()):
            char_counts = len(text), min(self.link_chars, len(text))
            hint = (
                SemanticHint.CLUTTER
                if self._is_site_notice(text)
                else SemanticHint.NONE
            )
            self.nodes.append(
                (self.stack[-1][1], len(self.stack), NodeKind.TEXT, hint, *char_counts)
            )
            self.blocks.append(text)
            if _BOILERPLATE_CAPTION.fullmatch(text) and not self.link_chars:
                self._name_by_caption()
            self.last_block = len(self.nodes) - 1
        self.pending, self.link_chars, self.muted = [], 0, []

    def _is_site_notice(self, text: str) -> bool:
        return bool(_COPYRIGHT_LINE.fullmatch(text)) and not any(
            map(self.open_tags.get, _AUTHORED_CONTENT_TAGS)
        )

    def _name_by_caption(self) -> None:
        """Mark the enclosing section as clutter if it has no hint and starts with this block."""
        tag, section_index = self.stack[-2 if self.stack[-1][0] in _KIND_BY_TAG else -1]
        parent, depth, kind, hint, *char_counts = self.nodes[section_index]
        if (
            tag in ("div", "section")
            and hint == SemanticHint.NONE
            and section_index > self.last_block
        ):
            self.nodes[section_index] = (
                parent,
                depth,
                kind,
                SemanticHint.NAMED_CLUTTER,
                *char_counts,
            )


@lru_cache(maxsize=1024)
def _infer_semantic_hint(tag: str, attributes: str) -> SemanticHint:
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attr_values.get("role", "").lower()
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE.search(
        attr_values.get("style", "")
    )
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        return SemanticHint.CLUTTER
    if "main" in (tag, role):
        return SemanticHint.MAIN
    class_and_id = _MODIFIER_CLASS.sub(
        "", f"{attr_values.get('class', '')} {attr_values.get('id', '')}"
    )
    # A heading's id is usually a slug of its text, so it does not indicate the heading's role.
    names = (
        set()
        if tag in _HEADING_TAGS
        else {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    )
    if (
        tag == "form"
        or names & _BOILERPLATE_NAMES
        or attr_values.get("aria-hidden") == "true"
    ):
        return SemanticHint.NAMED_CLUTTER
    if "article" in (tag, role):
        return SemanticHint.ARTICLE
    if tag == "header" or names & _HEADER_NAMES:
        return SemanticHint.HEADER
    return SemanticHint.NAMED_CONTENT if names & _CONTENT_NAMES else SemanticHint.NONE
