"""Column expressions for decoding, cleaning and comparing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    contains,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    split,
    startswith,
    substr,
    transform,
    trim,
    upper,
    when,
)

# Unicode line terminators, and the whitespace characters trimmed from both ends of a line.
LINE_BREAKS = "\n\x0b\x0c\r\x1c\x1d\x1e\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
LINE_PADDING = "".join(
    map(
        chr,
        (
            0x09,
            0x1F,
            0x20,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Matches one line break. Excluding printable ASCII first nearly halves the scan time.
LINE_BREAK = f"[^ -~](?<=[{LINE_BREAKS}])"


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes, dropping a leading byte-order mark and replacing malformed bytes with U+FFFD."""
    start = when(startswith(content, lit(b"\xef\xbb\xbf")), 4).otherwise(1)
    return make_valid_utf8(substr(content, start).cast("string"))


def is_plain_text(content: Column) -> Column:
    """Check whether the content is valid UTF-8 with no NUL bytes."""
    return is_valid_utf8(content.cast("string")) & ~contains(content, lit(b"\x00"))


def stripped_lines(text: Column) -> Column:
    """Split text into trimmed, non-blank lines, preserving order."""
    lines = split(text, LINE_BREAK)
    return array_remove(
        transform(lines, lambda line: btrim(line, lit(LINE_PADDING))), ""
    )


def clean_lines(text: Column) -> Column:
    """Trim every line, drop blank lines and join the rest with newlines."""
    return array_join(stripped_lines(text), "\n")


def has_lines(text: Column) -> Column:
    """Check whether the text has a non-blank line. Short-circuits at the first non-whitespace character."""
    return text.rlike(f"[^{LINE_BREAKS}{LINE_PADDING}]")


def line_count(cleaned_text: Column) -> Column:
    """Count the lines in cleaned text. Returns 0 for an empty string."""
    return array_size(array_remove(split(cleaned_text, "\n"), ""))


def has_text(text: Column) -> Column:
    """Check whether the text contains anything other than ASCII whitespace. Returns false for null."""
    return coalesce(text.rlike(r"\S"), lit(False))


def matches_entirely(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def lower_key(text: Column) -> Column:
    """Normalize a name to a trimmed, lowercase comparison key, or null if empty."""
    return lower(trimmed(text))


def upper_key(text: Column) -> Column:
    """Normalize a code to a trimmed, uppercase comparison key, or null if empty."""
    return upper(trimmed(text))
