"""Extract titles, visible text and links from HTML pages.

The patterns use possessive quantifiers to avoid backtracking and stack overflows on long pages.
An unclosed comment, script or style hides the rest of the page, as in a browser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkmill.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    nested_lit,
)
from perkmill.functions.text import or_empty, trim

NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": "\xa0",
}

_ENTITY = f"&({'|'.join(NAMED_ENTITIES)}|#0*[0-9]{{1,7}}|#[xX]0*[0-9a-fA-F]{{1,6}});"
_TAG = "<[a-zA-Z/!?][^>]*+>"
_TAG_END = r"(?=[\s/>])[^>]*+>"
_HIDDEN = "|".join(
    [r"<!--.*?(?:-->|\z)"]
    + [
        rf"<{name}(?=[\s/>]).*?(?:</{name}{_TAG_END}|\z)"
        for name in ("script", "style")
    ]
)
_MARKUP = f"(?is)(?=<)(?:{_HIDDEN}|{_TAG})"
_BEFORE_TITLE = rf"\A(?:[^<]++|{_HIDDEN}|(?!<title[\s/>])(?:{_TAG}|<))*+"
_FIRST_TITLE = f"(?is){_BEFORE_TITLE}<title{_TAG_END}(.*?)</title{_TAG_END}"
_ANCHOR_AMONG_MARKUP = rf"(?is)(?=<)(?:{_HIDDEN}|(<a\s[^>]*+>)|{_TAG})"
_OTHER_ATTRIBUTE = (
    r"""(?!href\s*=)[^\s=>]++(?:\s*=\s*(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_HREF = rf'(?i)\A<a(?:\s*+{_OTHER_ATTRIBUTE})*+\s*href\s*=\s*"([^"]*)"'

# Elements that end a paragraph or line. All other tags are treated as inline.
_BLOCKS = (
    "address|article|aside|blockquote|body|br|dd|details|div|dl|dt|figcaption|figure|footer|form|"
    "h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|summary|table|td|th|title|tr|ul"
)
_BLOCK_TAG_AMONG_MARKUP = f"(?is)(?=<)(?:{_HIDDEN}|(</?(?:{_BLOCKS}){_TAG_END})|{_TAG})"
_NON_HIDDEN_TAG_START = r"<(?!!--|(?i:script|style)[\s/])"
_SPACE = r"[\p{Z}\t-\r\x1C-\x1F\x85]"


def _escape_unclosed_tags(
    html: ColumnOrName, opening: str = _NON_HIDDEN_TAG_START
) -> Column:
    """Escape each ``<`` after the last ``>``, by default skipping comments, scripts and styles.

    These tags never close, so every attempt to match one would scan to the end of the page.
    """
    html = as_column(html)
    tail = F.substring_index(html, ">", -1)
    head = F.left(html, F.length(html) - F.length(tail))
    escaped = F.concat(head, F.regexp_replace(tail, opening, "&lt;"))
    return F.when(tail.contains("<"), escaped).otherwise(html)


def _decode_entity(name: Column) -> Column:
    digits = F.ltrim(name, F.lit("#xX"))
    code = (
        F.when(name.rlike("#[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    is_valid_code_point = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    # Prepend a byte order mark so the decoder does not strip a literal U+FEFF.
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    return (
        F.when(name.isNull(), "")
        .when(
            ~name.startswith("#"),
            nested_lit(NAMED_ENTITIES, "map<string,string>")[name],
        )
        .when(is_valid_code_point, F.decode(utf32, "UTF-32"))
        .otherwise("\ufffd")
    )


def decode_entities(text: Column) -> Column:
    """Decode numeric and common named entities in one pass, so ``&amp;lt;`` becomes ``&lt;``."""
    segments = F.zip_with(
        F.split(text, _ENTITY),
        F.regexp_extract_all(text, F.lit(_ENTITY), 1),
        lambda plain_text, entity: F.concat(plain_text, _decode_entity(entity)),
    )
    return F.when(text.contains("&"), F.array_join(segments, "")).otherwise(text)


def extract_title(html: ColumnOrName) -> Column:
    """Return the first title outside comments, scripts and styles, or '' if there is none."""
    return trim(
        evaluate_once(
            F.regexp_extract(_escape_unclosed_tags(html), _FIRST_TITLE, 1),
            decode_entities,
        )
    )


def extract_text(html: ColumnOrName) -> Column:
    """Return the visible text nodes, decoded, trimmed and joined with spaces."""
    text_nodes = F.array_remove(F.split(_escape_unclosed_tags(html), _MARKUP), "")
    cleaned = F.transform(text_nodes, lambda node: trim(decode_entities(node)))
    return F.array_join(F.array_remove(cleaned, ""), " ")


def extract_blocks(html: ColumnOrName) -> Column:
    """Return the visible text with one line per paragraph, list item or line break.

    Inline tags are removed without adding a separator, and whitespace within a line is collapsed.
    """

    def render_text_node(node: Column, block_tag: Column) -> Column:
        text = F.regexp_replace(decode_entities(node), _SPACE, " ")
        return F.concat(text, F.when(block_tag != "", "\n").otherwise(""))

    page = _escape_unclosed_tags(html)
    block_tags = F.regexp_extract_all(page, F.lit(_BLOCK_TAG_AMONG_MARKUP), 1)
    text = F.array_join(
        F.zip_with(F.split(page, _MARKUP), block_tags, render_text_node), ""
    )
    return trim(
        F.regexp_replace(F.regexp_replace(text, " {2,}", " "), " ?\n[ \n]*", "\n")
    )


def extract_links(html: ColumnOrName) -> Column:
    """Return the distinct double-quoted ``href`` values of visible ``a`` tags."""
    tags = F.regexp_extract_all(
        _escape_unclosed_tags(html), F.lit(_ANCHOR_AMONG_MARKUP), 1
    )
    anchors = F.array_remove(tags, "")
    hrefs = F.flatten(
        F.transform(anchors, lambda a: F.regexp_extract_all(a, F.lit(_HREF), 1))
    )
    return F.array_distinct(F.transform(hrefs, decode_entities))


def clean_text(text: ColumnOrName) -> Column:
    """Strip tags and garbled or invisible characters, decode common entities, collapse spaces."""
    cleaned = F.regexp_replace(
        _escape_unclosed_tags(or_empty(text), opening="<"), _TAG, " "
    )
    # Decode the ampersand last to avoid double decoding.
    for name in ("lt", "gt", "quot", "nbsp", "amp"):
        cleaned = F.replace(cleaned, F.lit(f"&{name};"), F.lit(NAMED_ENTITIES[name]))
    cleaned = F.regexp_replace(cleaned, _SPACE, " ")
    cleaned = F.regexp_replace(cleaned, r"[\uFFFD\p{Cc}\p{Cf}\p{Co}]", "")
    return F.trim(F.regexp_replace(cleaned, " {2,}", " "))
