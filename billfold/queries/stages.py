"""Queries that run individual pipeline stages and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from billfold.functions.trees import ELEMENTS_PATH, parts_element_count, parts_text
from billfold.functions.variants import text_at
from billfold.operators.convert import convert_files
from billfold.operators.extract import Extractor, apply_result_schema
from billfold.operators.ingest import (
    ingest_files,
    deduplicate_by_content,
    readable_files,
)
from billfold.operators.parse import (
    BuiltinParser,
    PdfFallbackParser,
    extract_texts,
    parse_files,
    stored_tree_parts,
    tree_columns,
)
from billfold.plans.flow import InvoiceFlow
from billfold.plans.settings import resolve_model_settings
from billfold.session import cut_lineage, new_work_folder
from billfold.sources.names import short_hash
from billfold.sources.tables import read_table, read_tables, stream_table, stream_tables
from billfold.streaming.arrivals import join_replies_with_path, join_texts_with_lineage
from billfold.streaming.evolution import EvolvingTable
from billfold.streaming.inbox import extract_from_pages
from billfold.streaming.sinks import AppendTable


def file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream landed files into a table deduplicated by content, with a timestamp, hash and MIME type per row."""
    content_bytes = length("content").cast("bigint").alias("content_bytes")
    ingested = _run_through_stage("file_ingest", spark, data_dir, output).read()
    return ingested.select(
        "content_hash",
        "path",
        "modification_time",
        "length",
        "mime_type",
        "extension",
        content_bytes,
    )


def file_convert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ingested files into a table with the text of each SVG file, and null for other files."""
    converted = _run_through_stage("file_convert", spark, data_dir, output).read()
    return converted.select(
        "content_hash", col("content").cast("string").alias("converted")
    )


def file_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the ingest and convert streams, and store each file's document tree in a silver catalog table."""
    table = _run_through_stage("file_parse", spark, data_dir, output)
    table.register(f"file_parse_{short_hash(table.folder)}")
    return table.read().select(
        "content_hash",
        "parser",
        parts_element_count(stored_tree_parts()).alias("element_count"),
        parts_text(stored_tree_parts()).alias("text"),
    )


def file_parse_pdf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream files into a table with each PDF's text as a single-element tree; other files get no tree."""
    parsed = PdfFallbackParser().read_originals(
        readable_files(stream_table(spark, data_dir, "volume_files"))
    )
    deduplicated = deduplicate_by_content(
        parsed.select("content_hash", "modification_time", "parts", "parse_error")
    )
    table = AppendTable(spark, output or new_work_folder(spark, "pdf-trees"))
    table.append(
        deduplicated.select("content_hash", *tree_columns(col("parts")), "parse_error")
    )
    return table.read().select(
        "content_hash",
        parts_element_count(stored_tree_parts()).alias("element_count"),
        text_at(col("parsed"), f"{ELEMENTS_PATH}[0].type").alias("element_type"),
        parts_text(stored_tree_parts()).alias("element_content"),
    )


def text_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the file and layout reply streams into a table of document texts with their lineage."""
    table = AppendTable(spark, output or new_work_folder(spark, "texts"))
    table.append(
        join_texts_with_lineage(
            *stream_tables(spark, data_dir, "volume_files", "parser_replies")
        )
    )
    return table.read()


def info_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extractor: str | Extractor = "labels",
) -> DataFrame:
    """Stream archived texts through an extractor, storing a JSON result or an error for each row."""
    extractor = resolve_model_settings(spark, extractor=extractor).chosen_extractor()
    pages = read_table(spark, data_dir, "page_texts")
    replies = extract_from_pages(
        pages, extractor, output or new_work_folder(spark, "extracted")
    )
    return apply_result_schema(replies, extractor.result_schema, ["content_hash"])


def info_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the replies for landed files into a table with an inferred schema, and return it in long format."""
    table = EvolvingTable(
        spark,
        output or new_work_folder(spark, "typed-replies"),
        ["content_hash", "path"],
    )
    table.append(
        join_replies_with_path(
            *stream_tables(spark, data_dir, "volume_files", "extractor_replies")
        )
    )
    return table.cells()


def join_ingest_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ingested files with their conversions in batch, to compare original and converted sizes."""
    ingested = _load_ingested_files(spark, data_dir)
    originals = ingested.select(
        "content_hash", "path", "mime_type", length("content").alias("original_bytes")
    )
    conversions = convert_files(ingested).select(
        "content_hash", length("content").alias("converted_bytes")
    )
    return originals.join(conversions, "content_hash")


def join_ingest_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first four stages and their joins in batch, returning each file's lineage and text."""
    ingested = _load_ingested_files(spark, data_dir)
    parser = BuiltinParser()
    return extract_texts(
        parse_files(
            ingested,
            convert_files(ingested, parser.converters),
            parser,
            parser.converters,
        )
    )


def _load_ingested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(
        ingest_files(*read_tables(spark, data_dir, "volume_files", "mime_extensions"))
    )


def _run_through_stage(
    stage: str, spark: SparkSession, data_dir: str, output: str | None
) -> AppendTable:
    flow = InvoiceFlow(
        spark,
        output or new_work_folder(spark, "flow"),
        read_table(spark, data_dir, "mime_extensions"),
    )
    flow.run(stream_table(spark, data_dir, "volume_files"), through=stage)
    return flow.table(stage)
