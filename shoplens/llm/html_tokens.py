"""Fault-tolerant HTML tokenizer that emits tags and text runs, each with a kind and a zone.

The kind is the token's type, and the zone is the page region declared by the enclosing markup.
Both are only features; their weights are learned separately.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from shoplens.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Zones. FURNITURE is boilerplate around the content; INSET is boilerplate nested inside it.
ARTICLE = "article"
MAIN = "main"
PLAIN = "plain"
FURNITURE = "furniture"
INSET = "inset"

# Token kinds for text and for tags.
PROSE = "prose"
LONG_RUN = "long run"
SHORT_RUN = "short run"
LINK_TEXT = "link text"
INLINE_TAG = "<inline>"
PROSE_TAG = "<prose>"
ITEM_TAG = "<item>"
LIST_TAG = "<list>"
LINK_TAG = "<link>"
BOX_TAG = "<box>"


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements, grouped by how they affect text extraction.
_SKIPPED_ELEMENTS = _word_set(
    "script style title textarea noscript template svg iframe select object canvas"
)
_VOID_ELEMENTS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_ELEMENTS = _word_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr"
)
_HEADING_ELEMENTS = _word_set("h1 h2 h3 h4 h5 h6")
_PROSE_ELEMENTS = _HEADING_ELEMENTS | _word_set(
    "p blockquote pre br hr figure figcaption"
)
_LIST_ELEMENTS = _word_set("ul ol dl table caption thead tbody tfoot")
_ITEM_ELEMENTS = _word_set("li dt dd tr td th")
_BOILERPLATE_ELEMENTS = _word_set("nav header footer aside form menu dialog button")

# Keywords in id, class and role attributes that identify page regions.
_BOILERPLATE_NAMES = _word_set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_NAMES = _word_set("article entry post story")
_MAIN_NAMES = _word_set("content main")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?""",
    re.S,
)
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.I) for name in _SKIPPED_ELEMENTS
}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
# Modifier classes such as "has-sidebar" describe other parts of the page, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?![^\s=/])|aria-hidden=["']?true|display:\s*none""", re.I
)
# Python's int() rejects thousands of digits, and such numbers are not valid code points anyway.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_LONG_RUN_WORDS = 20


class Container(NamedTuple):
    """A container element. ``style`` hashes its tag, attributes and ancestor containers."""

    style: int = 0
    position: int = 0


class Token(NamedTuple):
    position: int
    zone: str
    kind: str
    n_words: int
    text: str
    box: Container


class _Element(NamedTuple):
    name: str = ""
    zone: str = PLAIN
    block: str = ""
    in_link: bool = False
    furniture: str = ""
    box: Container = Container()


def tokens(page: str, trust_names: bool = True) -> Iterator[Token]:
    """Yield the page's tokens in document order. Block-level tags have a space as their text.

    If ``trust_names`` is false, attributes such as id and class are ignored and zones are inferred
    from tag names alone.
    """
    stack, open_counts = [_Element()], Counter()

    def close_element(name: str) -> _Element:
        while True:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    position = 0
    while position < len(page):
        tag = _MARKUP_PATTERN.search(page, position)
        if text := page[position : tag.start() if tag else None]:
            yield _make_text_token(position, text, stack[-1])
        if not tag:
            return
        position, name = tag.end(), (tag[2] or "").lower()
        if name in _SKIPPED_ELEMENTS and not tag[1] and not tag[3].endswith("/"):
            position = _CLOSING_TAG_PATTERNS[name].search(page, position).end()
        if not name or name in _SKIPPED_ELEMENTS:
            continue
        if tag[1]:
            element = close_element(name) if open_counts[name] else stack[-1]
        else:
            if stack[-1].block == "p" and name not in _INLINE_ELEMENTS and name != "br":
                close_element("p")
            if stack[-1].block == name and name in _ITEM_ELEMENTS:
                close_element(name)
            element = _open_element(
                name, tag[3] if trust_names else "", tag.start(), stack[-1]
            )
        zone = element.zone if element.furniture else stack[-1].zone
        separator = "" if name in _INLINE_ELEMENTS else " "
        yield Token(
            tag.start(),
            zone,
            _classify_tag(name, stack[-1]),
            0,
            separator,
            stack[-1].box,
        )
        if not tag[1] and name not in _VOID_ELEMENTS:
            stack.append(element)
            open_counts[name] += 1


def _make_text_token(position: int, text: str, parent: _Element) -> Token:
    if "&" in text:
        text = html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
    n_words = len(text.split())
    if parent.block in _PROSE_ELEMENTS:
        kind = PROSE
    elif parent.in_link:
        kind = LINK_TEXT
    else:
        kind = LONG_RUN if n_words >= _LONG_RUN_WORDS else SHORT_RUN
    return Token(position, parent.zone, kind, n_words, text, parent.box)


def _classify_tag(name: str, parent: _Element) -> str:
    if name in _INLINE_ELEMENTS:
        return (
            LINK_TAG
            if name == "a" and parent.block not in _PROSE_ELEMENTS
            else INLINE_TAG
        )
    if name in _PROSE_ELEMENTS:
        return PROSE_TAG
    if name in _ITEM_ELEMENTS:
        return ITEM_TAG
    return LIST_TAG if name in _LIST_ELEMENTS else BOX_TAG


def _open_element(
    name: str, attributes: str, position: int, parent: _Element
) -> _Element:
    """Create an element with the zone it declares or inherits from its parent."""
    keywords = set()
    if attributes and name not in ("html", "body"):
        attr_values = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        keywords = {word.lower() for word in _NAME_WORD_PATTERN.findall(attr_values)}
    own_markers = (_BOILERPLATE_ELEMENTS & {name}) | (_BOILERPLATE_NAMES & keywords)
    if attributes and _HIDDEN_PATTERN.search(attributes):
        own_markers |= {"hidden"}

    zone = parent.zone
    boilerplate_markers = parent.furniture
    if name == "main" and "hidden" not in own_markers:
        zone = ARTICLE if zone == ARTICLE else MAIN
        boilerplate_markers = ""
    elif own_markers:
        zone = FURNITURE if zone in (PLAIN, FURNITURE) else INSET
        boilerplate_markers = " ".join(
            sorted({*own_markers, *boilerplate_markers.split()})
        )
    elif name == "article" and boilerplate_markers in ("", "form"):
        # Some sites wrap their whole page in a form.
        zone, boilerplate_markers = ARTICLE, ""
    elif name in _HEADING_ELEMENTS and (zone, boilerplate_markers) == (INSET, "header"):
        zone, boilerplate_markers = ARTICLE, ""
    elif zone in (PLAIN, MAIN) and keywords & _ARTICLE_NAMES:
        zone = ARTICLE
    elif zone == PLAIN and keywords & _MAIN_NAMES:
        zone = MAIN
    block = parent.block if name in _INLINE_ELEMENTS else name
    is_container = name == "td" or _classify_tag(name, parent) == BOX_TAG
    container = (
        Container(hash((parent.box.style, name, attributes)), position)
        if is_container
        else parent.box
    )
    return _Element(
        name, zone, block, parent.in_link or name == "a", boilerplate_markers, container
    )
