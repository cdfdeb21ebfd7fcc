"""Parse an HTML page into a tree of scored containers, in linear time for any markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import filterfalse

import xxhash

# HTML element categories. Containers may hold an article; all block elements end a line.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 "
    "h5 h6 hr li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Tags that only style text. They are often unclosed or misnested, so the tree omits them.
FORMATTING_TAGS = frozenset(
    "b big em font i mark s small strike strong sub sup tt u".split()
)
# Non-semantic tags used for page layout.
LAYOUT_TAGS = frozenset("center div form table tbody td tr".split())
# Section and table headings, where a "header" class does not indicate the page header.
CAPTION_TAGS = frozenset("caption h2 h3 h4 h5 h6 th thead".split())
# Open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
COMMENT_WORDS = frozenset(
    "cmt comment commentlist comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs complementary consent contentinfo cookie cookies copyright crumbs dialog foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo related share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

# Every alternative can match up to the end of input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:/>|.*?(?:</\1\b[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as has-sidebar or comments-open describe a state or topic, not the element's role.
_STATE_CLASS = re.compile(
    r"(?:has|with|without|no|is|tag|category)[-_]|.*[-_](?:open|closed|enabled|disabled|free)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*+(?:(?:reader )?(?:comments|replies)|leave a (?:comment|reply))[\W\d]*+"
)
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")

# Fraction of a container's score that propagates to its parent container.
_SCORE_PROPAGATION_FACTOR = 0.3


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with totals aggregated over its subtree, excluding user comments.

    ``name`` combines its tag, classes and id. ``path`` is a hash of the names from the root down to
    this element, with digits masked.
    """

    tag: str
    name: str = ""
    path: int = 0
    parent: Element | None = None
    block: Element | None = None
    first_run: int = 0
    last_run: int | None = None
    is_clutter: bool = False
    is_comment: bool = False
    is_code: bool = False
    holds_main: bool = False
    holds_heading: bool = False
    holds_blocks: bool = False
    holds_clutter: bool = False
    is_article: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    score: float = 0.0

    def readable_path(self) -> str:
        names, element = [], self
        while element:
            names.append(_mask_digits(element.name))
            element = element.parent
        return " > ".join(reversed(names))


class Page:
    """A parsed page that exposes its non-boilerplate containers and their text."""

    def __init__(self, html: str):
        self._elements = [Element("body", "body")]
        # Text runs paired with their containing element. None marks a block boundary.
        self._runs: list[tuple[Element, str | None]] = []
        self._read(html)
        self._add_up()
        self._mark_clutter()
        self._score()
        self.containers = [
            element
            for element in self._elements
            if not element.is_clutter
            and (element.tag in CONTAINER_TAGS or not element.parent)
        ]

    def best(self, path: int | None = None) -> Element | None:
        """Return the highest-scoring container (first on ties), optionally filtered by ``path``."""
        candidates = (
            element for element in self.containers if path in (None, element.path)
        )
        return max(candidates, key=lambda element: element.score, default=None)

    def text(self, container: Element) -> str:
        """Return the text of the article that ``container`` belongs to, one block per line."""
        blocks: list[list[str]] = []
        for part in self._parts(container):
            blocks.append([])
            for parent, run in self._runs[part.first_run : part.last_run]:
                if run is None:
                    blocks.append([])
                elif not parent.is_clutter:
                    blocks[-1].append(unescape(_OVERLONG_NUMBER.sub("\ufffd", run)))
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _parts(self, container: Element) -> list[Element]:
        """Return same-path containers in document order, or their enclosing articles if several.

        A path of only anonymous layout tags (no class or id) matches sidebars as well as the
        article, so in that case only ``container`` is returned.
        """
        path_nodes, element = [], container
        while element.parent:
            path_nodes.append(element)
            element = element.parent
        if all(
            node.name in LAYOUT_TAGS and not (node.is_article or node.holds_main)
            for node in path_nodes
        ):
            return [container]
        parts = [part for part in self.containers if part.path == container.path]
        if len(parts) > 1 and any(node.tag == "article" for node in path_nodes):
            while parts[0].tag != "article":
                parts = list(dict.fromkeys(part.parent for part in parts))
        return parts

    def _read(self, html: str) -> None:
        current, open_counts, position = self._elements[0], Counter(), 0
        current.block = current

        def close_tag(tag: str) -> None:
            nonlocal current
            closed_tag = None
            while closed_tag != tag:
                closed_tag, current.last_run = current.tag, len(self._runs)
                open_counts[closed_tag] -= 1
                current = current.parent

        def add_text(text: str) -> None:
            if text:
                self._runs.append((current, text))
                current.n_chars += len(text.strip())

        for markup in _MARKUP.finditer(html):
            add_text(html[position : markup.start()])
            position, (_, is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS:
                self._runs.append((current, None))
            if not tag or tag in NON_NESTING_TAGS:
                continue
            if is_end_tag:
                if open_counts[tag]:
                    close_tag(tag)
                continue
            while tag in BLOCK_TAGS and current.block.tag in {
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            }:
                close_tag(current.block.tag)
            if tag in BLOCK_TAGS or attributes[-2:].strip("\"' ") != "/":
                element = _build_element(tag, attributes, current, len(self._runs))
                if tag in FORMATTING_TAGS and not element.is_clutter:
                    continue
                current = element
                # Per the HTML standard, a nested article is a comment or a teaser.
                current.is_clutter |= tag == "article" and open_counts[tag] > 0
                self._elements.append(current)
                open_counts[tag] += 1
        add_text(html[position:])

    def _add_up(self) -> None:
        for element in reversed(self._elements[1:]):
            parent = element.parent
            is_link = element.tag == "a" and element.n_links
            if self._opens_comments(element):
                parent.is_clutter = parent.is_comment = True
            parent.holds_main |= element.holds_main
            parent.holds_blocks |= element.tag in BLOCK_TAGS
            parent.holds_clutter |= element.holds_clutter
            parent.holds_clutter |= element.is_clutter and element.tag in CONTAINER_TAGS
            if element.is_comment and not element.holds_main:
                continue
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_chars if is_link else element.n_link_chars
            parent.n_links += element.n_links
            parent.holds_heading |= element.holds_heading
            parent.is_article |= element.tag == "h1" and parent.parent is not None

    def _opens_comments(self, element: Element) -> bool:
        """Check for a heading such as "3 comments" at the start of a ``div`` or ``section``."""
        parent = element.parent
        if element.tag not in ("h2", "h3", "h4") or element.holds_blocks:
            return False
        if (
            parent.tag not in ("div", "section")
            or element.first_run > parent.first_run + 2
        ):
            return False
        runs = self._runs[element.first_run : element.last_run]
        return bool(_COMMENTS_HEADING.fullmatch("".join(run or "" for _, run in runs)))

    def _mark_clutter(self) -> None:
        """Flag link lists as boilerplate, unflag page wrappers, and propagate flags to descendants."""
        root, *descendants = self._elements
        for element in descendants:
            is_most_of_page = (
                element.n_chars > 0.8 * root.n_chars and not element.is_comment
            )
            is_link_dense = (
                element.n_links > 2 and element.n_link_chars > 0.7 * element.n_chars
            )
            if element.holds_main or (
                is_most_of_page and (element.holds_heading or element.holds_clutter)
            ):
                element.is_clutter = False
            elif (
                is_link_dense
                and element.tag in BLOCK_TAGS
                and not element.holds_heading
            ):
                element.is_clutter |= element.tag != "p"
            ancestor = element.parent
            # Keep the article's title even if the rest of its header is boilerplate.
            if (
                element.tag == "h1"
                and ancestor.tag == "header"
                and ancestor.parent.tag == "article"
            ):
                ancestor = ancestor.parent
            element.is_clutter |= ancestor.is_clutter

    def _score(self) -> None:
        """Score containers by text length, decaying the score at each enclosing container.

        There is no decay into an ``article`` or the container of the main heading, nor out of an
        anonymous ``section`` or an anonymous ``div`` with no block children.
        """
        for parent, run in self._runs:
            if run and not parent.is_clutter:
                parent.score += len(run.strip()) * (0.1 if parent.tag == "a" else 1)
        for element in reversed(self._elements[1:]):
            is_paragraph = element.name == "div" and not element.holds_blocks
            is_content_block = is_paragraph or element.name == "section"
            skip_decay = (
                is_content_block
                or element.parent.is_article
                or element.tag not in CONTAINER_TAGS
            )
            element.parent.score += element.score * (
                1 if skip_decay else _SCORE_PROPAGATION_FACTOR
            )


def _build_element(
    tag: str, raw_attributes: str, parent: Element, first_run: int
) -> Element:
    element = Element(
        tag, tag, parent=parent, first_run=first_run, is_clutter=tag in BOILERPLATE_TAGS
    )
    element.block = element if tag in BLOCK_TAGS else parent.block
    element.holds_main, element.holds_heading = tag == "main", tag in ("article", "h1")
    element.is_article = tag == "article"
    element.is_code = tag in ("code", "pre") or (
        parent.is_code and tag not in BLOCK_TAGS
    )
    if raw_attributes:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        classes = sorted(
            filterfalse(_STATE_CLASS.match, attributes.get("class", "").split())
        )
        element_id = attributes.get("id", "")
        role = attributes.get("role", "")
        element.name = ".".join([tag, *classes]) + (
            f"#{element_id}" if element_id else ""
        )
        # The id of a heading or paragraph describes its topic, not its role in the layout.
        identifiers = " ".join(
            [*classes, role, element_id if tag in CONTAINER_TAGS | {"ul", "ol"} else ""]
        )
        words = {word.lower() for word in _NAME_WORD.findall(identifiers)}
        if parent.is_code and element.is_code:
            # Syntax highlighting classes, such as "comment", label code rather than boilerplate.
            words.clear()
        elif tag in CAPTION_TAGS or parent.tag in CAPTION_TAGS:
            words.discard("header")
        style = attributes.get("style", "").replace(" ", "").lower()
        is_hidden = "hidden" in attributes or "display:none" in style
        element.is_clutter |= is_hidden or not words.isdisjoint(BOILERPLATE_WORDS)
        element.is_comment = not words.isdisjoint(COMMENT_WORDS)
        element.holds_main |= (
            role == "main" or attributes.get("itemprop") == "articleBody"
        )
        element.n_links = int(tag == "a" and "href" in attributes)
    element.path = (
        xxhash.xxh64_intdigest(_mask_digits(element.name).encode(), parent.path) >> 1
    )
    return element


def _mask_digits(name: str) -> str:
    return name if name.isalpha() else re.sub(r"\d+", "*", name)
