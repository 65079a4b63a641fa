"""Jobs that convert file contents into formats a parser can read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, make_valid_utf8

from billfold.functions.archives import unpack_archive
from billfold.functions.files import (
    GZIP_SIGNATURE,
    ZIP_SIGNATURE,
    content_hash,
    is_html,
)
from billfold.functions.markup import html_text
from billfold.functions.text import decode_utf8, line_count
from billfold.operators.convert import (
    INTAKE_CONVERTERS,
    SVG_TO_PNG,
    SVG_TEXT,
    TEXT_CONVERTERS,
    BytesFunction,
    Converter,
    rasterize_svgs,
    run_converter,
    is_convertible,
    with_conversion,
)
from billfold.operators.ingest import compute_per_content, with_file_type
from billfold.plans.flow import InvoiceFlow
from billfold.session import new_work_folder
from billfold.sources.tables import read_table, read_tables, stream_table


def mime_prefix_filter(
    spark: SparkSession, data_dir: str, converters: Sequence[Converter] = (SVG_TEXT,)
) -> DataFrame:
    """List the files that match a converter in the registry, without running any conversion."""
    typed_files = with_file_type(
        *read_tables(spark, data_dir, "volume_files", "mime_extensions")
    )
    return typed_files.filter(is_convertible(converters)).select("path", "mime_type")


def convert_registry(
    spark: SparkSession,
    data_dir: str,
    converters: Sequence[Converter] = TEXT_CONVERTERS,
) -> DataFrame:
    """Normalize each distinct content with the first converter in the registry that changes it."""
    typed_files = with_file_type(
        *read_tables(spark, data_dir, "volume_files", "mime_extensions")
    )
    return compute_per_content(
        with_conversion(typed_files, converters),
        is_convertible(converters).alias("matched"),
        "converter",
        make_valid_utf8(col("converted").cast("string")).alias("converted"),
    )


def convert_user_function(
    spark: SparkSession,
    data_dir: str,
    converter: BytesFunction = unpack_archive,
    signatures: Sequence[bytes] = (GZIP_SIGNATURE, ZIP_SIGNATURE),
) -> DataFrame:
    """Apply a bytes-to-bytes function to the contents that match ``signatures``, recording failures per file."""
    return run_converter(
        read_table(spark, data_dir, "volume_files"), converter, signatures
    ).select(
        "content_hash",
        "outcome",
        length("converted").cast("bigint").alias("converted_bytes"),
        content_hash(col("converted")).alias("converted_hash"),
        "error_message",
    )


def conversion_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    converters: Sequence[Converter] = INTAKE_CONVERTERS,
) -> DataFrame:
    """Stream files through the convert stage, and log every attempt with its outcome and any failure reason."""
    extensions = read_table(spark, data_dir, "mime_extensions")
    flow = InvoiceFlow(
        spark,
        output or new_work_folder(spark, "flow"),
        extensions,
        converters=converters,
    )
    flow.run(stream_table(spark, data_dir, "volume_files"), through="file_convert")
    return flow.log_conversions().read()


def svg_rasterize(
    spark: SparkSession, data_dir: str, renderer: Converter = SVG_TO_PNG
) -> DataFrame:
    """Render each distinct SVG as a PNG, or report why rendering failed."""
    return rasterize_svgs(read_table(spark, data_dir, "volume_files"), renderer)


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct HTML file to plain text lines for label-based extraction."""
    content = col("content")
    html_files = read_table(spark, data_dir, "volume_files").filter(is_html(content))
    texts = compute_per_content(
        html_files, html_text(decode_utf8(content)).alias("text")
    )
    return texts.withColumn("line_count", line_count(col("text")))
