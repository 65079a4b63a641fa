"""Stage 2: normalize file contents with converters selected by MIME type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    decode,
    encode,
    is_valid_utf8,
    lit,
    replace,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from billfold.functions.archives import unpack_archive
from billfold.functions.binding import let, struct_of
from billfold.functions.drawings import png_size, render_svg
from billfold.functions.files import has_bytes, sniff_type, starts_with
from billfold.functions.markup import html_text, svg_text
from billfold.functions.python import try_call
from billfold.functions.text import decode_utf8
from billfold.operators.columns import explode_with_position
from billfold.operators.ingest import compute_per_content

BytesFunction = Callable[[bytes], bytes | None]

_ATTEMPTS_TYPE = (
    "array<struct<converter: string, outcome: string, reason: string, output: binary>>"
)


@dataclass(frozen=True)
class Converter:
    """Converts the binary content of files whose MIME type starts with ``prefix``.

    ``convert`` returns a struct with the ``result`` and, on failure, an ``error_message``.
    """

    prefix: str
    name: str
    convert: Callable[[Column], Column]

    @classmethod
    def of_text(
        cls,
        prefix: str,
        name: str,
        transform: Callable[[Column], Column],
        strict: bool = False,
    ) -> Self:
        """Create a converter that transforms the content as UTF-8 text. If ``strict``, it fails on invalid UTF-8."""

        def convert(content: Column) -> Column:
            error = when(
                lit(strict) & ~is_valid_utf8(content.cast("string")),
                "the content is not valid UTF-8",
            )
            return struct_of(
                result=transform(decode_utf8(content)).cast("binary"),
                error_message=error,
            )

        return cls(prefix, name, convert)

    @classmethod
    def of_function(cls, prefix: str, name: str, func: BytesFunction) -> Self:
        """Create a converter that calls a Python function. Exceptions are reported as conversion failures."""
        return cls(prefix, name, lambda content: try_call(func, content, BinaryType()))


def _normalize_line_endings(content: Column) -> Column:
    latin1_text = decode(content, "ISO-8859-1")
    result = encode(replace(latin1_text, lit("\r\n"), lit("\n")), "ISO-8859-1")
    return struct_of(result=result, error_message=lit(None).cast("string"))


SVG_TEXT = Converter.of_text("image/svg", "svg_text", svg_text)
SVG_STRICT = Converter.of_text("image/svg", "svg_strict", svg_text, strict=True)
SVG_TO_PNG = Converter(
    "image/svg", "svg_png", lambda content: render_svg(decode_utf8(content))
)
HTML_TEXT = Converter.of_text("text/html", "html_text", html_text)
UTF8_REPAIR = Converter.of_text("text/", "utf8_repair", lambda text: text)
NORMALIZE_LINE_ENDINGS = Converter("text/", "line_ends", _normalize_line_endings)
GUNZIP = Converter.of_function("application/gzip", "gunzip", unpack_archive)

TEXT_CONVERTERS = (SVG_TEXT, HTML_TEXT, UTF8_REPAIR, NORMALIZE_LINE_ENDINGS)
INTAKE_CONVERTERS = (SVG_STRICT, SVG_TEXT, GUNZIP, UTF8_REPAIR)


def has_converter(converters: Sequence[Converter]) -> Column:
    """Check whether ``mime_type`` starts with the literal prefix of any converter. The result is never null."""
    has_match = lit(False)
    for converter in converters:
        has_match |= col("mime_type").startswith(converter.prefix).eqNullSafe(True)
    return has_match


def is_convertible(converters: Sequence[Converter]) -> Column:
    """Check whether a file has content and a converter for its MIME type. The result is never null."""
    return has_bytes(col("content")) & has_converter(converters)


def with_conversion(files: DataFrame, converters: Sequence[Converter]) -> DataFrame:
    """Add ``converter`` and ``converted``: the first matching converter that changes the content, and its output.

    Converters are not chained; if one fails, the next is tried. No rows are dropped. ``attempts`` lists each
    ``converter`` that was tried, its ``outcome`` ('converted', 'unchanged' or 'failed') and any ``reason``.
    """
    attempts = col("attempts")
    last_attempt = try_element_at(attempts, lit(-1))
    is_converted = last_attempt["outcome"].eqNullSafe("converted")
    attempted = files.withColumn("attempts", array().cast(_ATTEMPTS_TYPE))
    for converter in converters:
        appended = when(
            is_convertible([converter]) & ~is_converted,
            concat(attempts, array(_try_convert(converter))),
        )
        attempted = attempted.withColumn("attempts", appended.otherwise(attempts))
    return attempted.withColumns(
        {
            "converter": when(is_converted, last_attempt["converter"]),
            "converted": when(is_converted, last_attempt["output"]),
            "attempts": F.transform(
                attempts, lambda attempt: attempt.dropFields("output")
            ),
        }
    )


def convert_files(
    ingested: DataFrame, converters: Sequence[Converter] = (SVG_TEXT,)
) -> DataFrame:
    """Run the convert stage, returning one row per ingested file. ``content`` is null unless it was converted."""
    return with_conversion(ingested, converters).select(
        "content_hash",
        current_timestamp().alias("event_timestamp"),
        col("converted").alias("content"),
        "path",
        "mime_type",
        "attempts",
    )


def explode_conversion_attempts(converted: DataFrame) -> DataFrame:
    """Return one row per conversion ``attempt``, numbered from 1. A readable file with no attempts gets attempt 0."""
    readable = converted.filter(col("content_hash").isNotNull())
    return explode_with_position(
        readable, col("attempts"), "number", "attempt", keep_empty=True
    ).select(
        "content_hash",
        zeroifnull("number").alias("attempt"),
        "path",
        "mime_type",
        "attempt.converter",
        coalesce("attempt.outcome", lit("no_converter")).alias("outcome"),
        "attempt.reason",
    )


def run_converter(
    files: DataFrame, func: BytesFunction, signatures: Sequence[bytes]
) -> DataFrame:
    """Call ``func`` once for each distinct file content that starts with one of the signatures.

    Each distinct content gets an ``outcome``: 'converted', 'failed' with an ``error_message``, or 'skipped'.
    """
    content = col("content")
    inputs = compute_per_content(
        files, when(starts_with(content, *signatures), content).alias("content")
    )
    results = inputs.select(
        "content_hash", try_call(func, content, BinaryType()).alias("call")
    )
    converted = col("call.result")
    error = col("call.error_message")
    outcome = (
        when(error.isNotNull(), "failed")
        .when(converted.isNotNull(), "converted")
        .otherwise("skipped")
    )
    return results.select(
        "content_hash", outcome.alias("outcome"), converted.alias("converted"), error
    )


def rasterize_svgs(files: DataFrame, renderer: Converter = SVG_TO_PNG) -> DataFrame:
    """Render each distinct SVG, returning the ``png`` and its dimensions, or an ``error_message``."""
    content = col("content")
    svgs = compute_per_content(
        files.filter(sniff_type(content)["extension"] == "svg"), content
    )
    # SVGs are small but slow to render, so repartition by row count to avoid coalescing into a few tasks by size.
    repartitioned = svgs.repartition(
        4 * files.sparkSession.sparkContext.defaultParallelism
    )
    rendered = repartitioned.select(
        "content_hash", renderer.convert(content).alias("picture")
    )
    png = col("picture.result")
    return rendered.select(
        "content_hash", *png_size(png), png.alias("png"), "picture.error_message"
    )


def _try_convert(converter: Converter) -> Column:
    content = col("content")

    def build_attempt(conversion: Column) -> Column:
        output = conversion["result"]
        reason = conversion["error_message"]
        outcome = (
            when(reason.isNotNull(), "failed")
            .when(output != content, "converted")
            .otherwise("unchanged")
        )
        return struct_of(
            converter=lit(converter.name), outcome=outcome, reason=reason, output=output
        )

    return let(
        converter.convert(when(is_convertible([converter]), content)), build_attempt
    )
