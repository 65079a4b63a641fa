"""Parse and text stages: parse files into document trees, then extract their text with lineage columns."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    coalesce,
    col,
    lit,
    try_validate_utf8,
    when,
)

from billfold.functions.binding import let
from billfold.functions.files import SCAN_SIGNATURES, has_bytes, starts_with
from billfold.functions.markup import html_text
from billfold.functions.pdf import (
    PageReader,
    join_page_texts,
    extract_pdf_pages,
    read_pages,
)
from billfold.functions.printed import split_page_blocks
from billfold.functions.text import clean_lines, decode_utf8
from billfold.functions.trees import (
    as_parts,
    parts_of_lines,
    parts_of_text,
    parts_text,
    build_tree,
    build_error_tree,
)
from billfold.functions.variants import parse_json, string_at
from billfold.operators.convert import SVG_TO_PNG, SVG_TEXT, Converter, has_converter
from billfold.sources.endpoints import NO_REPLY, FileUploadProtocol, Service
from billfold.streaming.matching import join_one_to_one

LINEAGE_COLUMNS = ("content_hash", "modification_time", "length", "path")

# The built-in reader for each MIME type.
READERS_BY_MIME_TYPE = {
    "application/pdf": "pdf",
    "image/svg+xml": "svg",
    "text/html": "html",
    "text/plain": "text",
    "text/xml": "text",
    "application/json": "text",
}


class Parser(ABC):
    """Base class for document tree parsers. Unparseable files keep their rows and do not fail the job."""

    # Whether parsing duplicates is cheaper than shuffling file content to deduplicate first.
    is_cheap: ClassVar[bool] = True
    # Whether files are sent to a service, which makes reprocessing a failed micro-batch expensive.
    calls_model: bool = False
    # Converters that produce a format this parser supports.
    converters: ClassVar[Sequence[Converter]] = (SVG_TEXT,)

    @abstractmethod
    def read_originals(self, files: DataFrame) -> DataFrame:
        """Add the ``parser`` name, tree ``parts`` and ``parse_error`` to files that have a hash and file type."""

    def read_conversion(self, converted: Column) -> Column:
        """Parse converted content into tree parts. A non-null result replaces the parts of the original file."""
        return lit(None).cast("array<variant>")

    def prepared(self, files: DataFrame) -> DataFrame:
        """Prepare files for ``read_conversion`` when they have not been processed by ``read_originals``."""
        return files

    def with_text(self, files: DataFrame) -> DataFrame:
        """Add ``text`` to files that already have a ``converted`` column, which avoids a join."""
        parts = coalesce(self.read_conversion(col("converted")), col("parts"))
        return self.read_originals(files).select(
            *files.columns, parts_text(parts).alias("text")
        )


@dataclass(frozen=True)
class BuiltinParser(Parser):
    """Parses PDF, SVG, HTML and text files into one element per line, without calling an external service."""

    page_reader: PageReader = read_pages

    def read_originals(self, files: DataFrame) -> DataFrame:
        pdf = extract_pdf_pages(col("content"), self.page_reader)
        return _with_parse_result(
            files,
            self.reader(),
            parts_of_lines(self._original_text(pdf)),
            pdf["error_message"],
        )

    def read_conversion(self, converted: Column) -> Column:
        return parts_of_lines(self._converted_text(converted))

    def with_text(self, files: DataFrame) -> DataFrame:
        """Add the same ``text`` without building an intermediate tree, which would cost more than reading the file."""
        original_text = self._original_text(
            extract_pdf_pages(col("content"), self.page_reader)
        )
        return files.withColumn(
            "text",
            clean_lines(
                coalesce(self._converted_text(col("converted")), original_text)
            ),
        )

    @staticmethod
    def reader() -> Column:
        """Return the reader name for each file, or 'none' if the file is empty or its type is unsupported."""
        reader_name = when(~has_bytes(col("content")), "none")
        for mime_type, reader in READERS_BY_MIME_TYPE.items():
            reader_name = reader_name.when(col("mime_type") == mime_type, reader)
        return reader_name.otherwise("none")

    def _original_text(self, pdf: Column) -> Column:
        content, reader = col("content"), self.reader()
        return (
            when(reader == "pdf", join_page_texts(pdf))
            .when(reader == "html", html_text(decode_utf8(content)))
            .when(reader == "text", decode_utf8(content))
        )

    @staticmethod
    def _converted_text(converted: Column) -> Column:
        return try_validate_utf8(converted.cast("string"))


@dataclass(frozen=True)
class PdfFallbackParser(Parser):
    """Parses each original PDF into a single element, ignoring converted content."""

    page_reader: PageReader = read_pages

    def read_originals(self, files: DataFrame) -> DataFrame:
        pdf = extract_pdf_pages(col("content"), self.page_reader)
        return _with_parse_result(
            files, lit("pdf"), parts_of_text(join_page_texts(pdf)), pdf["error_message"]
        )


@dataclass(frozen=True)
class TextLayerParser(Parser):
    """Splits the text layer of PDFs into typed blocks. Scans produce an error stating that a layout model is needed."""

    page_reader: PageReader = read_pages

    def read_originals(self, files: DataFrame) -> DataFrame:
        return _with_parse_result(
            files, lit("text_layer"), as_parts(self.tree(col("content")))
        )

    def tree(self, content: Column) -> Column:
        """Return the document tree for a scan or PDF, or null for other file types."""

        def build_tree_from_pages(pdf: Column) -> Column:
            error = coalesce(
                pdf["error_message"],
                lit("no text layer: the file needs a layout endpoint"),
            )
            return let(
                split_page_blocks(pdf["result"]),
                lambda blocks: when(
                    array_size(blocks) > 0, build_tree(blocks)
                ).otherwise(build_error_tree(error)),
            )

        return when(
            starts_with(content, *SCAN_SIGNATURES),
            let(extract_pdf_pages(content, self.page_reader), build_tree_from_pages),
        )


@dataclass(frozen=True)
class LayoutModelParser(Parser):
    """Posts each scan or PDF, with ``options``, to a layout service that returns its document tree.

    SVG files are converted to PNG first. If ``scans_only`` is false, files of every type are posted.
    """

    service: Service
    options: Mapping[str, str] = field(default_factory=dict)
    scans_only: bool = True
    is_cheap = False
    converters = (SVG_TO_PNG,)

    @property
    def calls_model(self) -> bool:
        return self.service.calls_model

    def read_originals(self, files: DataFrame) -> DataFrame:
        return _with_parse_result(
            self.prepared(files),
            self.service.origin(),
            self.read_conversion(col("content")),
        )

    def read_conversion(self, converted: Column) -> Column:
        def parse_reply(reply: Column) -> Column:
            error = when(reply.isNull(), NO_REPLY).otherwise(
                "the answer is not JSON that Spark can read"
            )
            return coalesce(
                parse_json(reply["result"]),
                build_error_tree(coalesce(reply["error_message"], error)),
            )

        payload = (
            when(starts_with(converted, *SCAN_SIGNATURES), converted)
            if self.scans_only
            else converted
        )
        return when(
            payload.isNotNull(),
            array(
                let(
                    self.service.call(FileUploadProtocol(self.options), payload),
                    parse_reply,
                )
            ),
        )

    def prepared(self, files: DataFrame) -> DataFrame:
        return self.service.prepared(files)


def tree_columns(parts: Column) -> list[Column]:
    """Split tree parts into storage columns: ``parsed`` for the first part and ``continued`` for the rest."""
    return [
        parts[0].alias("parsed"),
        F.slice(parts, 2, array_size(parts)).alias("continued"),
    ]


def stored_tree_parts() -> Column:
    """Reassemble the tree parts from the columns produced by ``tree_columns``."""
    return array_prepend("continued", col("parsed"))


def parse_files(
    ingested_df: DataFrame,
    converted_df: DataFrame,
    parser: Parser,
    converters: Sequence[Converter],
    lineage_columns: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Run the parse stage, returning ``lineage_columns`` and the tree of every readable file, in batch or streaming.

    Only files whose type is supported by one of the ``converters`` are joined to the convert stage output. All others
    have a null conversion and skip the shuffle. Both sides are parsed before the join, so it never buffers raw bytes.
    """
    ingested_df, converted_df = (
        df.filter(col("content_hash").isNotNull()) for df in (ingested_df, converted_df)
    )
    convertible_df, passthrough_df = (
        parser.read_originals(ingested_df.filter(condition)).select(
            *lineage_columns, "parser", "parts", "parse_error"
        )
        for condition in (has_converter(converters), ~has_converter(converters))
    )
    conversions_df = parser.prepared(
        converted_df.filter(has_converter(converters))
    ).select("content_hash", parser.read_conversion(col("content")).alias("conversion"))
    conversion = col("conversion")
    error = when(conversion.isNull(), col("parse_error")).otherwise(
        _reported_error(conversion)
    )
    overrides = {"parts": coalesce(conversion, "parts"), "parse_error": error}
    parsed_df = passthrough_df.unionByName(
        join_one_to_one(convertible_df, conversions_df)
        .withColumns(overrides)
        .drop(conversion)
    )
    return parsed_df.select(
        *lineage_columns, "parser", *tree_columns(col("parts")), "parse_error"
    )


def extract_texts(
    parsed_df: DataFrame, lineage_columns: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Run the text stage: flatten each tree into ``text``, keeping the ``lineage_columns`` from the parse table."""
    return parsed_df.select(
        *lineage_columns, parts_text(stored_tree_parts()).alias("text")
    )


def _with_parse_result(
    files: DataFrame, parser_name: Column, parts: Column, error: Column | None = None
) -> DataFrame:
    parsed_df = files.withColumns({"parser": parser_name, "parts": parts})
    return parsed_df.withColumn(
        "parse_error", _reported_error(col("parts")) if error is None else error
    )


def _reported_error(parts: Column) -> Column:
    return string_at(parts[0], "$.error_status")
