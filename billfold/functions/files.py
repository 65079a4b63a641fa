"""File type detection, content hashing and path parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    length,
    lit,
    nullif,
    sha2,
    startswith,
    struct,
    substring,
    substring_index,
    when,
)

from billfold.functions.text import is_plain_text
from billfold.functions.variants import parse_json

PDF_SIGNATURE = b"%PDF"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"
TIFF_SIGNATURES = (b"II*\x00", b"MM\x00*")
GZIP_SIGNATURE = b"\x1f\x8b"
ZIP_SIGNATURE = b"PK\x03\x04"
SCAN_SIGNATURES = (PDF_SIGNATURE, PNG_SIGNATURE, JPEG_SIGNATURE, *TIFF_SIGNATURES)

UNKNOWN_TYPE = "application/octet-stream"

# Magic bytes of binary formats, with the corresponding MIME type and extension.
SIGNATURES = (
    (PDF_SIGNATURE, "application/pdf", "pdf"),
    (b"GIF8", "image/gif", "gif"),
    (b"PAR1", "application/vnd.apache.parquet", "parquet"),
    (PNG_SIGNATURE, "image/png", "png"),
    (JPEG_SIGNATURE, "image/jpeg", "jpg"),
    (GZIP_SIGNATURE, "application/gzip", "gz"),
    (ZIP_SIGNATURE, "application/zip", "zip"),
)

# Patterns that detect markup formats from a file's leading bytes, in order of precedence.
MARKUP_SNIFF_BYTES = 512
_START_PATTERN = r"\A(?:\xEF\xBB\xBF)?"
_HTML_START_PATTERN = _START_PATTERN + r"(?i)\s*+<(?:!doctype html|html)"
MARKUP_SIGNATURES = (
    (_HTML_START_PATTERN, "text/html", "html"),
    ("(?i)<svg", "image/svg+xml", "svg"),
    (_START_PATTERN + r"(?i)\s*+<\?xml", "text/xml", "xml"),
)


def content_hash(content: Column) -> Column:
    """Return the lowercase SHA-256 hex digest of the content, or null for null content."""
    return sha2(content, 256)


def has_bytes(content: Column) -> Column:
    """Check whether the content is neither null nor empty."""
    return content.isNotNull() & (length(content) > 0)


def starts_with(content: Column, *signatures: bytes) -> Column:
    """Check whether the content starts with any of the signatures."""
    condition = lit(False)
    for signature in signatures:
        condition |= startswith(content, lit(signature))
    return condition


def is_html(content: Column) -> Column:
    """Check for a leading HTML doctype or ``<html>`` tag, ignoring a byte-order mark and any amount of whitespace."""
    return decode(content, "ISO-8859-1").rlike(_HTML_START_PATTERN)


def file_type(mime_type: Column | str, extension: Column | str) -> Column:
    """Build a struct of ``mime_type`` and ``extension``."""
    return struct(lit(mime_type).alias("mime_type"), lit(extension).alias("extension"))


def sniff_type(content: Column) -> Column:
    """Detect the ``file_type`` from the content alone. Returns null for empty or unrecognized content."""
    header = decode(substring(content, 1, MARKUP_SNIFF_BYTES), "ISO-8859-1")
    text = content.cast("string")
    detected_type = when(~has_bytes(content), None)
    for signature, mime_type, extension in SIGNATURES:
        detected_type = detected_type.when(
            startswith(content, lit(signature)), file_type(mime_type, extension)
        )
    for pattern, mime_type, extension in MARKUP_SIGNATURES:
        detected_type = detected_type.when(
            header.rlike(pattern), file_type(mime_type, extension)
        )
    return (
        detected_type.when(~is_plain_text(content), None)
        .when(
            text.rlike(r"\A\s*[\[{]") & parse_json(text).isNotNull(),
            file_type("application/json", "json"),
        )
        .otherwise(file_type("text/plain", "txt"))
    )


def file_name(path: Column) -> Column:
    """Return the last path segment, or null if it is empty."""
    return nullif(substring_index(path, "/", -1), lit(""))


def name_extension(path: Column) -> Column:
    """Return the suffix after the file name's last dot, preserving case, or the whole name if it has no dot."""
    return substring_index(file_name(path), ".", -1)


def has_extension(path: Column) -> Column:
    """Check whether the file name contains a non-leading dot. False for ``pdf`` and ``.pdf``."""
    return file_name(path).rlike("[^.][.]")


def top_folder(path: Column) -> Column:
    """Return the top-level directory of a relative path, or an empty string for a file at the root."""
    return when(path.contains("/"), substring_index(path, "/", 1)).otherwise("")
