"""Parse printed invoice text: ``Label: value`` lines, line items and layout blocks."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    concat,
    flatten,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from billfold.functions.binding import let
from billfold.functions.text import (
    LINE_BREAK,
    LINE_BREAKS,
    LINE_PADDING,
    clean_lines,
    trimmed,
)
from billfold.functions.values import CURRENCY, printed_amount, parse_quantity

# Matches a seven-cell row that starts with a number, plus any serial-number lines directly below it.
_LINE_ITEM_PATTERN = r"(?md)^[0-9]++ *+(?:\|[^|\n]*+){6}$(?:\nS/N:.*+)*+"


def extract_labeled_lines(text: Column, labels: Iterable[str]) -> Column:
    """Extract and clean the lines that start with one of the labels.

    This scans the full document once, so each later field lookup only searches a few short lines.
    """
    pattern = (
        f"{LINE_BREAK}[{LINE_PADDING}]*+{_build_label_pattern(labels)}[^{LINE_BREAKS}]*"
    )
    matches = regexp_extract_all(concat(lit("\n"), text), lit(pattern), 0)
    return clean_lines(array_join(matches, ""))


def extract_labeled_value(cleaned_text: Column, labels: Iterable[str]) -> Column:
    """Extract the value of the first ``Label: value`` line that matches one of the labels, ignoring ASCII case."""
    return let(
        regexp_extract(cleaned_text, f"(?md)^{_build_label_pattern(labels)}(.*+)", 1),
        trimmed,
    )


def extract_address(cleaned_text: Column, labels: Iterable[str]) -> Column:
    """Extract the consecutive address lines below a labeled name. Each must contain a digit and no ``:`` or ``|``."""
    lines = regexp_extract(
        cleaned_text,
        rf"(?md)^{_build_label_pattern(labels)}.*+((?:\n(?=.*\d)[^:|\n]*+$)*+)",
        1,
    )
    return array_remove(split(lines, "\n"), "")


def insert_cell_delimiters(cleaned_text: Column) -> Column:
    """Insert ``|`` delimiters into space-separated line items, such as those extracted from HTML."""
    quantity_pattern = r"(-?[0-9]++)"
    amount_pattern = rf"(-?{CURRENCY}?-?[0-9.,]+[.,][0-9]{{2}}(?: ?{CURRENCY})?)"
    row_pattern = rf"(?md)^([0-9]++) ([^\s|]++) ([^|\n]+) {quantity_pattern} {quantity_pattern} {amount_pattern} {amount_pattern}$"
    return regexp_replace(cleaned_text, row_pattern, "$1|$2|$3|$4|$5|$6|$7")


def item_count(cleaned_text: Column) -> Column:
    """Count the line items in cleaned text."""
    return regexp_count(cleaned_text, lit(_LINE_ITEM_PATTERN))


def extract_leading_serial_lines(cleaned_text: Column) -> Column:
    """Extract the leading serial-number lines, which belong to a line item on an earlier page."""
    return regexp_extract(cleaned_text, r"(?d)\A(?:S/N:.*+\n?)*+", 0)


def parse_line_items(
    cleaned_text: Column, parse_amount: Callable[[Column], Column] = printed_amount
) -> Column:
    """Parse the line items in cleaned text into the invoice ``lineItems`` schema, preserving order."""

    def parse_item(block: Column) -> Column:
        serial_lines = regexp_replace(block, r"(?d)\A.*+|\nS/N:", ",")
        return let(
            transform(split(substring_index(block, "\n", 1), r"\|"), trimmed),
            lambda cells: struct(
                cells[0].alias("lineNumber"),
                cells[1].alias("manufacturerPartNumber"),
                cells[2].alias("description"),
                parse_quantity(cells[3]).alias("quantityOrdered"),
                parse_quantity(cells[4]).alias("quantityShipped"),
                parse_amount(cells[5]).alias("unitPrice"),
                parse_amount(cells[6]).alias("extendedPrice"),
                array_compact(transform(split(serial_lines, ","), trimmed)).alias(
                    "serialNumbers"
                ),
            ),
        )

    return transform(
        regexp_extract_all(cleaned_text, lit(_LINE_ITEM_PATTERN), 0), parse_item
    )


def split_page_blocks(pages: Column) -> Column:
    """Split page texts on blank lines into elements with ``type``, ``content`` and ``page_id``.

    Blocks with ``|``-delimited cells are tables. Single unlabeled lines are classified by position.
    """

    def split_page(page: Column, page_id: Column) -> Column:
        contents = array_remove(transform(split(page, r"\R\h*+\R"), clean_lines), "")
        return transform(
            contents,
            lambda content: struct(content.alias("content"), page_id.alias("page_id")),
        )

    def classify_blocks(blocks: Column) -> Column:
        def classify_block(block: Column, index: Column) -> Column:
            content = block["content"]
            block_type = (
                when(content.rlike(r"\|.*\|"), "table")
                .when(content.rlike(r"[\n:]"), "text")
                .when((index == 0) & content.contains("@"), "page_header")
                .when(index <= 1, "title")
                .when(index == array_size(blocks) - 1, "page_footer")
                .otherwise("section_header")
            )
            return block.withField("type", block_type)

        return transform(blocks, classify_block)

    return let(flatten(transform(pages, split_page)), classify_blocks)


def _build_label_pattern(labels: Iterable[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, labels))}):"
