"""Jobs that parse files, pages and layout model responses into text and elements."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    count,
    split,
    to_json,
    transform,
    when,
)

from billfold.functions import text as text_functions
from billfold.functions.files import SCAN_SIGNATURES, starts_with
from billfold.functions.trees import (
    build_document,
    text_element,
    tree_elements,
    tree_text,
)
from billfold.operators.convert import with_conversion
from billfold.operators.documents import (
    USABLE_STATUSES,
    cell_rows,
    validate_layouts,
    summarize_layouts,
    explode_elements,
    explode_html_elements,
    parse_layout_trees,
    select_text_source,
)
from billfold.operators.ingest import (
    ingest_files,
    compute_per_content,
    readable_files,
    with_file_type,
)
from billfold.operators.pages import assemble_pages
from billfold.operators.parse import BuiltinParser, Parser, tree_columns
from billfold.operators.replays import replay_layouts_or_text_layer
from billfold.plans.settings import resolve_model_settings
from billfold.session import new_work_folder
from billfold.sources.tables import read_table, read_tables, stream_table
from billfold.sources.versioned import TableSet
from billfold.streaming.sinks import AppendTable


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the lines of each decoded page and drop blank lines."""
    pages = read_table(spark, data_dir, "page_texts")
    cleaned = pages.select(
        "content_hash",
        "page_no",
        text_functions.clean_lines(col("text")).alias("cleaned"),
    )
    return cleaned.distinct().withColumn(
        "line_count", text_functions.line_count(col("cleaned"))
    )


def pages_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate decoded pages into one text per document, and count missing pages."""
    return assemble_pages(read_table(spark, data_dir, "page_texts"))


def json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each archived document's cleaned text in a JSON tree in the layout model's response format."""
    envelope = to_json(
        build_document(array(text_element(text_functions.clean_lines(col("text")))))
    )
    return pages_to_text(spark, data_dir).select(
        "content_hash", envelope.alias("parsed")
    )


def html_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw web pages into their titles, headings, paragraphs and list items."""
    return explode_html_elements(read_table(spark, data_dir, "pages"))


def parse_variant(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store well-formed layout responses as trees, quarantine the rest with their raw text, and summarize both."""
    tables = TableSet(spark, output or new_work_folder(spark, "layouts"))
    validated = validate_layouts(read_table(spark, data_dir, "parser_replies"))
    is_usable = col("status").isin(*USABLE_STATUSES)
    tables.triage(
        validated.withColumn("parsed", when(~is_usable, col("parsed"))),
        accept=is_usable,
    )
    return summarize_layouts(tables.read("accepted").union(tables.read("quarantine")))


def variant_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements of each layout response and flatten them into text."""
    tree = col("parsed")
    return parse_layout_trees(read_table(spark, data_dir, "parser_replies")).select(
        "content_hash",
        array_size(tree_elements(tree)).alias("element_count"),
        tree_text(tree).alias("text"),
    )


def document_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten layout responses into one row per element."""
    return explode_elements(
        parse_layout_trees(read_table(spark, data_dir, "parser_replies"))
    )


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tables in layout responses into one row per cell, with its column header."""
    return cell_rows(document_elements(spark, data_dir))


def parse_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct content into a JSON document tree with the built-in parser, in batch."""
    parser, text = BuiltinParser(), col("text")
    texts = compute_per_content(
        parser.with_text(_load_converted_files(spark, data_dir)),
        parser.reader().alias("parser"),
        text,
    )
    tree = build_document(
        transform(array_remove(split(text, "\n"), ""), lambda line: text_element(line))
    )
    return texts.select(
        "content_hash", "parser", when(text.isNotNull(), to_json(tree)).alias("parsed")
    )


def parse_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse contents locally where possible, fall back to the layout model, and flag those that neither parsed."""
    texts = BuiltinParser().with_text(
        readable_files(_load_converted_files(spark, data_dir))
    )
    local_texts = texts.groupBy("content_hash", "text").agg(count("*").alias("copies"))
    routed = select_text_source(
        local_texts, read_table(spark, data_dir, "parser_replies")
    )
    return routed.select("content_hash", "route", "text", "copies")


def scan_layout_parse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | Parser | None = None,
) -> DataFrame:
    """Send each distinct scan and PDF to a layout model once, and store its typed elements or its error.

    ``model`` defaults to the URL in ``spark.billfold.layoutModel``. If neither is set, stored responses are replayed,
    falling back to the PDF's text layer; the ``parser`` column records which was used. A file without elements
    still produces one row.
    """
    settings = resolve_model_settings(spark, parser=model)
    if not settings.parser:
        settings = replace(
            settings,
            parser=replay_layouts_or_text_layer(
                read_table(spark, data_dir, "parser_replies")
            ),
        )
    parser = settings.chosen_parser()
    files = stream_table(spark, data_dir, "volume_files")
    scans = files.filter(starts_with(col("content"), *SCAN_SIGNATURES))
    parsed = parser.read_originals(
        ingest_files(scans, read_table(spark, data_dir, "mime_extensions"))
    )
    layout_table = AppendTable(spark, output or new_work_folder(spark, "scan-layouts"))
    layout_table.append(
        parsed.select(
            "content_hash", "path", "parser", *tree_columns(col("parts")), "parse_error"
        )
    )
    layouts = layout_table.read().withColumnRenamed("parse_error", "error_message")
    return explode_elements(layouts, "parser", "error_message", keep_empty=True)


def _load_converted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    typed_files = with_file_type(
        *read_tables(spark, data_dir, "volume_files", "mime_extensions")
    )
    return with_conversion(typed_files, BuiltinParser.converters)
