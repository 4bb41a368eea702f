"""Tokenize an HTML page into tags and text runs, each with the features used to score it.

A token's *kind* is its type, and its *zone* is its location: inside or outside the article landmark or, if the page
has none, the element with the most prose. Boilerplate (menus, ads, forms, comments and so on) is collapsed to its
opening and closing tags, since its text is not a candidate for extraction.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?"
    r"|(<?[^<]*)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# Tag names grouped by their role in HTML.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "blockquote br caption dd dl dt figcaption li ol p pre ul".split()
)
BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_TAGS = BOILERPLATE_BLOCK_TAGS | set(
    "audio button canvas label object select svg video".split()
)
CONTAINER_TAGS = set(
    "address article body center details div fieldset figure hr html main section summary".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | BOILERPLATE_BLOCK_TAGS
    | CONTAINER_TAGS
    | set("table tbody td tfoot th thead tr".split())
)
SECTIONING_TAGS = frozenset("article nav".split())
CODE_TAGS = frozenset("code pre".split())
TABLE_HEADER_TAGS = frozenset("th thead".split())
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Keywords in a class, id or role that indicate boilerplate, and prefixes of classes that only describe the page.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    classes: str = ""
    is_furniture: bool = False
    is_header: bool = False
    is_main: bool = False
    block: _Element | None = None
    article: _Element | None = None
    in_link: bool = False
    in_code: bool = False
    hidden_by: _Element | None = None
    plain_words: int = 0
    link_words: int = 0


class Token(NamedTuple):
    """A tag or text run. `text` has its character references decoded, and `words` is its word count."""

    kind: str
    text: str
    words: int
    ends_block: bool
    in_landmark: bool
    in_core: bool


def _extract_boilerplate_hints(attrs: dict[str, str]) -> set[str]:
    hints = set()
    for identifier in " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(identifier)]
        if words and words[0] not in MODIFIER_KEYWORDS:
            hints.update(BOILERPLATE_KEYWORDS.intersection(words))
    return hints


def _create_element(name: str, raw_attrs: str, parent: _Element) -> _Element:
    """Create an element. A `comment` in highlighted code and the `header` of an article's table are not boilerplate."""
    attrs = {
        key.lower(): "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    hints = (
        _extract_boilerplate_hints(attrs)
        if attrs and name not in HEADING_TAGS and not parent.in_code
        else set()
    )
    if name in TABLE_HEADER_TAGS or name == "tr" and parent.article:
        hints.discard("header")
    is_hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    element = _Element(name, parent, attrs.get("class", ""))
    element.in_link = parent.in_link or name == "a" and "href" in attrs
    element.in_code = parent.in_code or name in CODE_TAGS
    element.is_furniture = name not in ("html", "body") and (
        name in BOILERPLATE_TAGS or is_hidden or bool(hints)
    )
    element.is_header = name == "header" or hints == {"header"}
    element.is_main = name == "main" or attrs.get("role") == "main"
    element.block = element if name in BLOCK_TAGS else parent.block
    element.article = (
        element if name == "article" or element.is_main else parent.article
    )
    return element


def _parse_html(html: str) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Parse HTML into elements (parents first) and (element, text) events in document order.

    Tag events have None as their text. Missing end tags are tolerated.
    """
    current = _Element("", None)
    current.block = current
    elements, events, open_tag_counts = [current], [], Counter()

    def close_tag(name: str) -> None:
        nonlocal current
        closed_name = None
        while closed_name != name:
            events.append((current, None))
            open_tag_counts[closed_name := current.name] -= 1
            current = current.parent

    for _, slash, name, raw_attrs, text in MARKUP_PATTERN.findall(
        html.removeprefix("﻿")
    ):
        name = name.lower()
        if text:
            events.append(
                (
                    current,
                    (
                        unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                        if "&" in text
                        else text
                    ),
                )
            )
        elif slash and open_tag_counts[name]:
            close_tag(name)
        elif name and (not slash or name in ("p", "br")):
            if name in BLOCK_TAGS and name != "br" and current.block.name == "p":
                close_tag("p")
            while name in IMPLIED_END_TAGS.get(current.block.name, ()):
                close_tag(current.block.name)
            elements.append(_create_element(name, raw_attrs, current))
            events.append((elements[-1], None))
            if not (
                slash or name in VOID_TAGS or name == "svg" and raw_attrs.endswith("/")
            ):
                current = elements[-1]
                open_tag_counts[name] += 1
    return elements, events


def _count_subtree_words(
    elements: list[_Element], counts: Iterable[tuple[_Element, int]]
) -> Counter[_Element]:
    totals = Counter()
    for element, word_count in counts:
        totals[element] += word_count
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _mark_boilerplate(
    elements: list[_Element], events: list[tuple[_Element, str | None]]
) -> None:
    """Set `hidden_by` on boilerplate elements and their descendants, except headings in an article's header.

    An element that encloses the main element, a titled article, or a title and most of the page is a layout wrapper
    rather than boilerplate. So is a form that wraps most of the page and contains sectioning elements, as generated
    by some server frameworks.
    """
    word_counts = _count_subtree_words(
        elements, ((element, text.count(" ")) for element, text in events if text)
    )
    layout_elements = set()
    with_title = set()
    with_sections = set()
    for element in reversed(elements):
        if element.name == "h1" or element in with_title and not element.is_header:
            with_title.add(element.parent)
        if element.name == "h1":
            layout_elements.add(element.article)
        if element.name in SECTIONING_TAGS or element in with_sections:
            with_sections.add(element.parent)
        is_wrapper = (
            element in with_title
            and not element.is_header
            or element.name == "form"
            and element in with_sections
        )
        wraps_most_text = (
            is_wrapper and 2 * word_counts[element] > word_counts[elements[0]]
        )
        if element in layout_elements or element.is_main or wraps_most_text:
            layout_elements |= {element, element.parent}
    for element in elements[1:]:
        boilerplate_root = element.parent.hidden_by
        if (
            boilerplate_root
            and boilerplate_root.is_header
            and boilerplate_root.article
            and element.name in HEADING_TAGS
        ):
            boilerplate_root = None
        wraps_page = element in layout_elements and element.name not in (
            "aside",
            "footer",
            "nav",
        )
        element.hidden_by = boilerplate_root or (
            element if element.is_furniture and not wraps_page else None
        )


def _find_landmark(elements: list[_Element]) -> _Element | None:
    """Return the article with the most prose, skipping small teasers if there are several, or else the main element."""
    word_counts = _count_subtree_words(
        elements, ((element, element.plain_words) for element in elements)
    )
    with_title = {element.article for element in elements if element.name == "h1"}
    articles = [
        element
        for element in elements
        if element.name == "article" and word_counts[element]
    ]
    if len(articles) > 1:
        articles = [
            article
            for article in articles
            if article in with_title
            or 4 * word_counts[article] >= word_counts[elements[0]]
        ]
    main_elements = [
        element for element in elements if element.is_main and word_counts[element]
    ]
    return max(articles or main_elements, key=word_counts.get, default=None)


def _find_core_elements(elements: list[_Element]) -> list[_Element]:
    """Return the highest-scoring container, its matching sibling sections and the page's titles.

    Containers are scored by the prose directly in them or one level below. Prose next to a title counts double.
    """
    containers, scores = {}, Counter()
    for element in elements:
        is_container = element.block is element and element.name not in PARAGRAPH_TAGS
        container = containers[element] = (
            element if is_container else containers[element.parent]
        )
        scores[container] += element.plain_words
        scores[container.parent or container] += element.plain_words * (
            0.9 if is_container else 0.6
        )
    titles = [
        element
        for element in elements
        if element.name == "h1" and not element.hidden_by
    ]
    with_title = {
        containers[title]
        for title in titles
        if containers[title].name not in ("", "body")
    }
    best = max(
        scores,
        key=lambda node: scores[node]
        * (2 if node in with_title or node.parent in with_title else 1),
    )
    if not (best.classes or best.name == "section" or best.parent in with_title):
        return [best, *titles]
    sibling_key = (best.parent, best.name, best.classes)
    return [
        element
        for element in elements
        if (element.parent, element.name, element.classes) == sibling_key
    ] + titles


def _collect_subtrees(elements: list[_Element], roots: list[_Element]) -> set[_Element]:
    members = set(roots)
    for element in elements:
        if element.parent in members:
            members.add(element)
    return members


def _classify_token(element: _Element, is_tag: bool) -> str:
    block = element.block
    if element.hidden_by:
        return "furniture tag"
    if block.link_words and not block.plain_words and block.name not in HEADING_TAGS:
        return "menu tag" if is_tag else "menu word"
    if not is_tag:
        return "word"
    return (
        "inline tag"
        if element is not block
        else "paragraph tag" if block.name in PARAGRAPH_TAGS else "container tag"
    )


def tokenize_html(html: str) -> list[Token]:
    """Return the page's tokens in document order. Any string is accepted as HTML."""
    elements, events = _parse_html(html)
    _mark_boilerplate(elements, events)
    visible_events = []
    for element, text in events:
        if not element.hidden_by or element.hidden_by is element and text is None:
            words = text.split() if text else ()
            visible_events.append((element, text, len(words)))
            if element.in_link:
                element.block.link_words += len(words)
            elif words and (len(words) > 1 or words[0] not in "|·•»›>/-"):
                element.block.plain_words += len(words)
    landmark = _find_landmark(elements)
    landmark_nodes = _collect_subtrees(elements, [landmark] if landmark else [])
    core_nodes = _collect_subtrees(elements, _find_core_elements(elements))
    return [
        Token(
            _classify_token(node, text is None),
            text or "",
            word_count,
            text is None and node.block is node,
            node in landmark_nodes,
            node in core_nodes,
        )
        for node, text, word_count in visible_events
    ]
