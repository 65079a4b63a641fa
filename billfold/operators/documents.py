"""Validate layout replies and flatten them, along with web pages, into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType

from billfold.functions.binding import let
from billfold.functions.markup import extract_html_blocks, table_rows
from billfold.functions.python import try_call
from billfold.functions.text import clean_lines
from billfold.functions.trees import ELEMENTS_PATH, tree_elements, tree_text
from billfold.functions.variants import (
    array_at,
    integer_at,
    is_strict_json,
    parse_json,
    string_at,
    text_at,
)
from billfold.operators.columns import explode_with_position, with_expensive_column

# Layout reply statuses that downstream stages can use.
USABLE_STATUSES = ("ok", "empty")


def validate_layouts(replies: DataFrame) -> DataFrame:
    """Add each layout reply's parsed ``tree`` and a ``status`` that reports the first failed check, if any.

    Spark cannot represent valid JSON that exceeds 128 MiB or contains a number with over 1,000 digits. Replies that
    Spark rejects are rechecked with a fallback parser, and those it accepts are 'too_large' instead of 'invalid'.
    """
    tree = col("tree")
    is_too_large = try_call(
        is_strict_json, when(tree.isNull(), col("parsed")), BooleanType()
    )["result"]
    status = let(
        array_size(tree_elements(tree)),
        lambda element_count: when(col("parsed").isNull(), "missing")
        .when(tree.isNull(), "invalid")
        .when(element_count > 0, "ok")
        .when(element_count == 0, "empty")
        .when(text_at(tree, ELEMENTS_PATH).isNull(), "no_elements")
        .otherwise("not_array"),
    )
    return with_expensive_column(replies, "tree", parse_json(col("parsed"))).withColumn(
        "status", when(is_too_large, "too_large").otherwise(status)
    )


def summarize_layouts(validated: DataFrame) -> DataFrame:
    """Return the status, element and page counts, format version and reported error of each validated reply."""
    tree = col("tree")
    return validated.select(
        "content_hash",
        "status",
        array_size(tree_elements(tree)).alias("element_count"),
        array_size(array_at(tree, "$.document.pages")).alias("page_count"),
        string_at(tree, "$.metadata.version").alias("version"),
        string_at(tree, "$.error_status").alias("error_status"),
    )


def parse_layout_trees(replies: DataFrame) -> DataFrame:
    """Replace the JSON string in ``parsed`` with its parsed tree, or null if it is malformed."""
    return replies.withColumn("parsed", parse_json(col("parsed")))


def extract_layout_texts(replies: DataFrame) -> DataFrame:
    """Return the ``text`` of each layout reply, or null if the reply has no elements array."""
    text = tree_text(parse_json(col("parsed")))
    return with_expensive_column(replies, "text", text).select("content_hash", "text")


def explode_elements(
    trees: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per element of each tree in ``parsed``. Non-object elements yield null columns."""
    element = col("element")
    return explode_with_position(
        trees, tree_elements(col("parsed")), "position", "element", keep_empty
    ).select(
        "content_hash",
        "position",
        string_at(element, "$.type").alias("element_type"),
        integer_at(element, "$.page_id").alias("page_id"),
        text_at(element, "$.content").alias("content"),
        *passthrough_cols,
    )


def cell_rows(elements: DataFrame) -> DataFrame:
    """Return one row per table cell, with its column heading unless the cell spans multiple columns."""
    tables = elements.filter(col("element_type") == "table").select(
        "content_hash", "position", table_rows(col("content")).alias("rows")
    )
    headings = transform(
        get("rows", 0), lambda cell: when(cell["is_header"], cell["text"])
    )
    rows = explode_with_position(
        tables.withColumn("headings", headings), col("rows"), "row_no", "cells"
    )
    return explode_with_position(rows, col("cells"), "cell_no", "cell").select(
        "content_hash",
        "position",
        "row_no",
        "cell_no",
        "cell.is_header",
        when(~col("cell.spans"), try_element_at("headings", "cell_no")).alias(
            "heading"
        ),
        col("cell.text").alias("cell_text"),
    )


def explode_html_elements(pages: DataFrame) -> DataFrame:
    """Return one row per title, heading, paragraph and list item of each web page."""
    return explode_with_position(
        pages, extract_html_blocks(col("html")), "position", "element"
    ).select(
        "page_id",
        "position",
        col("element.type").alias("element_type"),
        "element.content",
    )


def select_text_source(local_texts: DataFrame, replies: DataFrame) -> DataFrame:
    """Use locally extracted ``text``, falling back to the layout model's, and record the source in ``route``.

    For a document with no text, ``route`` is 'failed' if the model has replied and 'pending' otherwise.
    """
    service_texts = extract_layout_texts(replies).select(
        "content_hash",
        coalesce(clean_lines(col("text")), lit("")).alias("service_text"),
    )
    local_text = col("text")
    service_text = col("service_text")
    route = (
        when(local_text != "", "local")
        .when(service_text != "", "service")
        .when(service_text == "", "failed")
    )
    text = when(local_text != "", local_text).when(service_text != "", service_text)
    joined = local_texts.join(service_texts, "content_hash", "left")
    return joined.withColumns({"route": route.otherwise("pending"), "text": text}).drop(
        "service_text"
    )
