"""Assemble decoded PDF pages into documents and parse line items that span page breaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    col,
    collect_list,
    collect_set,
    concat_ws,
    floor,
    greatest,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from billfold.functions.printed import (
    item_count,
    parse_line_items,
    extract_leading_serial_lines,
)
from billfold.functions.text import clean_lines
from billfold.operators.invoices import line_columns, explode_line_items


def assemble_pages(pages: DataFrame) -> DataFrame:
    """Concatenate each document's non-empty pages in order, with page counts for detecting missing pages.

    Duplicate rows are removed before the shuffle, so a group is never larger than its assembled text.
    """
    page_numbers = col("pages.page_no")
    expected_count = greatest(array_max(page_numbers), lit(0))
    actual_count = array_size(F.filter(page_numbers, lambda page_no: page_no > 0))
    return _collect_pages(pages, "content_hash").select(
        "content_hash",
        array_join("texts", "\n").alias("text"),
        array_size(page_numbers).cast("bigint").alias("page_count"),
        array_size("texts").cast("bigint").alias("text_pages"),
        (expected_count - actual_count).cast("bigint").alias("missing_pages"),
    )


def item_rows(pages: DataFrame, pages_per_section: int = 256) -> DataFrame:
    """Return one row per line item, with its position in the document and the serial numbers listed below it.

    Long documents are split into sections and parsed in parallel. Only each section's item count and its leading
    serial number lines, which belong to an item in an earlier section, are combined per document.
    """
    section = floor(col("page_no") / pages_per_section).alias("section")
    sections_df = _collect_pages(pages, "content_hash", section).select(
        "content_hash", "section", clean_lines(array_join("texts", "\n")).alias("text")
    )
    items_df = sections_df.join(
        _compute_section_boundaries(sections_df), ["content_hash", "section"]
    ).select(
        "content_hash",
        "items_before",
        parse_line_items(concat_ws("\n", "text", "continuation")).alias("lineItems"),
    )
    position = (col("items_before") + col("position")).cast("int")
    return explode_line_items(items_df).select(
        "content_hash", position.alias("position"), *line_columns()
    )


def _collect_pages(pages: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and collect the sorted distinct ``pages`` and their non-empty ``texts``."""
    grouped_df = pages.groupBy(*keys).agg(
        sort_array(collect_set(struct("page_no", "text"))).alias("pages")
    )
    return grouped_df.withColumn(
        "texts", F.filter("pages.text", lambda text: text != "")
    )


def _compute_section_boundaries(sections: DataFrame) -> DataFrame:
    """Compute ``items_before`` and ``continuation`` for each section that contains more than serial numbers.

    The continuation is the contiguous run of serial number lines immediately after the section. It may span any
    number of subsequent sections.
    """
    text = col("text")
    section_window = Window.partitionBy("content_hash").orderBy("section")
    summaries_df = sections.withColumn(
        "opening", extract_leading_serial_lines(text)
    ).select(
        "content_hash",
        "section",
        "opening",
        item_count(text).alias("items"),
        (text != col("opening")).alias("ends_run"),
    )
    offsets_df = summaries_df.select(
        "content_hash",
        F.max(when(col("ends_run"), col("section")))
        .over(section_window)
        .alias("owner"),
        (F.sum("items").over(section_window) - col("items")).alias("items_before"),
        struct("section", lead("opening").over(section_window).alias("lines")).alias(
            "following"
        ),
    )
    return offsets_df.groupBy("content_hash", col("owner").alias("section")).agg(
        F.min("items_before").alias("items_before"),
        clean_lines(
            array_join(sort_array(collect_list("following"))["lines"], "\n")
        ).alias("continuation"),
    )
