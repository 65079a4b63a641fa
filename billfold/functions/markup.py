"""Extract text and structure from HTML pages, HTML tables and SVGs.

Matching of comments, scripts, rows, cells and SVG text stops at the first unclosed element, since no later one can
be closed. Otherwise a table that omits its closing tags would be rescanned to the end for every cell.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    trim,
    when,
)

from billfold.functions.text import clean_lines

# Supported entities. The ampersand must come last to avoid double decoding.
XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}
HTML_ENTITIES = {"&nbsp;": " ", **XML_ENTITIES}

_TAG_END = r"(?:[\s/][^>]*+)?>"
_BLOCK_TAG = "(?:title|h1|p|li)"


def html_text(html: Column) -> Column:
    """Extract a page's visible text as cleaned lines, one per block or table row, with space-separated cells."""
    text = regexp_replace(
        _strip_invisible_elements(html),
        rf"<(?i:br|/(?:title|h1|p|li|div|tr)){_TAG_END}",
        "\n",
    )
    text = regexp_replace(text, rf"</(?i:t[dh]){_TAG_END}", " ")
    return clean_lines(_decode_entities(_replace_tags(text, ""), HTML_ENTITIES))


def extract_html_blocks(html: Column) -> Column:
    """Extract non-empty title, h1, p and li elements in document order, as structs of ``type`` and ``content``.

    An element ends at the next tag of any of these types, so unclosed paragraphs are included.
    """

    def parse_block(block: Column) -> Column:
        content = _decode_entities(_replace_tags(block, " "), HTML_ENTITIES)
        return struct(
            lower(regexp_extract(block, r"\A<(\w+)", 1)).alias("type"),
            trim(regexp_replace(content, r"\s(?:\s+|(?<! ))", " ")).alias("content"),
        )

    segment_pattern = (
        rf"<(?i)/?{_BLOCK_TAG}{_TAG_END}(?:[^<]++|<(?!/?{_BLOCK_TAG}{_TAG_END}))*+"
    )
    segments = regexp_extract_all(
        _strip_invisible_elements(html), lit(segment_pattern), 0
    )
    blocks = F.filter(segments, lambda segment: ~segment.startswith("</"))
    return F.filter(
        transform(blocks, parse_block), lambda element: element["content"] != ""
    )


def table_rows(table: Column) -> Column:
    """Parse each closed row of an HTML table into an array of cells with ``is_header``, ``spans`` and ``text``."""

    def parse_cell(markup: Column) -> Column:
        return struct(
            substring(markup, 3, 1).isin("h", "H").alias("is_header"),
            markup.rlike(r"(?i)\A<[^>]*\scolspan[\s=/>]").alias("spans"),
            inner_text(markup).alias("text"),
        )

    def parse_row(row: Column) -> Column:
        return transform(
            _extract_closed_elements(
                row, f"<(?i:t[dh]){_TAG_END}", r"</(?i:t[dh])\s*>"
            ),
            parse_cell,
        )

    return transform(
        _extract_closed_elements(table, f"<(?i:tr){_TAG_END}", r"</(?i:tr)\s*>"),
        parse_row,
    )


def flatten_html_tables(text: Column) -> Column:
    """Convert embedded HTML tables to the printed invoice format: one line per row, with ``|``-delimited cells."""

    def flatten_segment(segment: Column) -> Column:
        cells = regexp_replace(segment, rf"</(?i)t[dh]\s*>\s*<t[dh]{_TAG_END}", " | ")
        rows = regexp_replace(cells, rf"</?(?i:tr){_TAG_END}", "\n")
        return when(segment.rlike(r"\A<(?i:table)\b"), inner_text(rows)).otherwise(
            segment
        )

    segments = regexp_extract_all(
        text, lit(r"(?is)<table\b.*?(?:</table\s*>|\z)|.[^<]*+"), 0
    )
    return array_join(transform(segments, flatten_segment), "")


def svg_text(svg: Column) -> Column:
    """Extract the non-empty text elements of an SVG, one per line."""
    contents = regexp_extract_all(
        svg, lit(r"(?s)<text(?:\s[^>]*+)?(?<!/)>(?:(.*?)</text\s*>|.*)"), 1
    )
    return array_join(array_remove(transform(contents, inner_text), ""), "\n")


def inner_text(markup: Column) -> Column:
    """Strip tags, decode entities and trim surrounding spaces."""
    return trim(_decode_entities(_replace_tags(markup, ""), XML_ENTITIES))


def strip_comments(markup: Column) -> Column:
    """Remove closed comments. An unclosed comment and everything after it are preserved."""
    return regexp_replace(markup, "(?s)<!--(?:.*?-->|(?<=(<!--))(.*))", "$1$2")


def _strip_invisible_elements(html: Column) -> Column:
    """Remove comments, scripts and styles. After an unclosed script or style, each tag type is matched separately."""
    html = strip_comments(html)
    for tags in ("script|style", "script", "style"):
        closed = rf"({tags}){_TAG_END}.*?</\1\s*>"
        unclosed = rf"(?=(?:{tags})[\s/>])(?<=(<))(.*)"
        html = regexp_replace(html, f"<(?is:{closed}|{unclosed})", "$2$3")
    return html


def _extract_closed_elements(
    markup: Column, opening_tag: str, closing_tag: str
) -> Column:
    matches = regexp_extract_all(
        markup, lit(f"(?s)({opening_tag}.*?{closing_tag})|{opening_tag}.*"), 1
    )
    return array_remove(matches, "")


def _replace_tags(markup: Column, replacement: str) -> Column:
    return regexp_replace(markup, r"\G([^<]*)<[^>]*>", f"$1{replacement}")


def _decode_entities(text: Column, entities: Mapping[str, str]) -> Column:
    for entity, character in entities.items():
        text = replace(text, lit(entity), lit(character))
    return text
