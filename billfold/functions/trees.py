"""Document trees: VARIANT values shaped ``{"document": {"elements": [{"type", "content"}, ...]}}``.

Spark limits the size of a VARIANT, so a text is stored as an ordered array of trees, called parts. Most documents have
a single part. If an element is split across parts, the next part starts with an element of type 'continuation'.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    concat,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    to_variant_object,
    transform,
    try_variant_get,
    when,
)

from billfold.functions.binding import let
from billfold.functions.text import clean_lines
from billfold.functions.variants import array_at, text_at

ELEMENTS_PATH = "$.document.elements"
CONTINUATION = "continuation"

# Spark's VARIANT size limit, an upper bound on per-element overhead, and a text length that always fits in one part.
_MAX_VARIANT_BYTES = 128 << 20
_ELEMENT_BYTES = 64
PART_CHARACTERS = 1_000_000


def build_document(elements: Column) -> Column:
    """Wrap an array of element structs in a struct with the document tree schema."""
    return struct(struct(elements.alias("elements")).alias("document"))


def text_element(content: Column, element_type: Column | None = None) -> Column:
    """Build an element struct. The type defaults to 'text'."""
    return struct(
        content.alias("content"),
        (lit("text") if element_type is None else element_type).alias("type"),
    )


def build_tree(elements: Column) -> Column:
    """Build a tree from an array of element structs, or an error tree if they exceed the VARIANT size limit."""

    def to_tree(items: Column) -> Column:
        size = (
            octet_length(array_join(items["content"], ""))
            + F.size(items).cast("long") * _ELEMENT_BYTES
        )
        error_tree = build_error_tree(
            lit("the elements are more than Spark can hold in one VARIANT")
        )
        return when(
            size < _MAX_VARIANT_BYTES - 1024, to_variant_object(build_document(items))
        ).otherwise(error_tree)

    return let(elements, to_tree)


def parts_of_lines(text: Column) -> Column:
    """Build tree parts with one text element per cleaned line. Returns null for null text."""
    return _split_into_parts(
        clean_lines(text), lambda chunk: array_remove(split(chunk, "\n"), ""), r"[^\n]"
    )


def parts_of_text(text: Column) -> Column:
    """Build tree parts with the entire cleaned text as a single element. Returns null for null text."""
    return _split_into_parts(clean_lines(text), array, r"(?s).")


def as_parts(tree: Column) -> Column:
    """Wrap a tree in a single-part array. Returns null for a null tree."""
    return let(tree, lambda value: when(value.isNotNull(), array(value)))


def parts_text(parts: Column) -> Column:
    """Concatenate the ``tree_text`` of all parts into the full document text."""

    def prefixed_text(part: Column, index: Column) -> Column:
        return concat(
            when((index == 0) | _is_continuation(part), "").otherwise("\n"),
            tree_text(part),
        )

    return let(
        transform(parts, prefixed_text),
        lambda texts: when(texts[0].isNotNull(), array_join(texts, "")),
    )


def parts_element_count(parts: Column) -> Column:
    """Count the elements across all parts, excluding continuations. Returns null if an elements array is missing."""

    def count_new_elements(part: Column, index: Column) -> Column:
        return array_size(tree_elements(part)) - (
            (index > 0) & _is_continuation(part)
        ).cast("int")

    return aggregate(
        transform(parts, count_new_elements), lit(0), lambda total, count: total + count
    )


def build_error_tree(message: Column) -> Column:
    """Build a tree with no elements whose ``error_status`` explains why a file could not be read."""
    return when(
        message.isNotNull(), to_variant_object(struct(message.alias("error_status")))
    )


def tree_elements(tree: Column) -> Column:
    """Return a tree's elements as VARIANT values, or null if it has no elements array."""
    return array_at(tree, ELEMENTS_PATH)


def typed_elements(tree: Column) -> Column:
    """Return a tree's elements as structs of ``type`` and ``content`` strings, or null if it has no elements array."""
    return try_variant_get(
        tree, ELEMENTS_PATH, "array<struct<type:string,content:string>>"
    )


def tree_text(tree: Column) -> Column:
    """Join the contents of a tree's elements with newlines. Returns null if it has no elements array.

    Elements without content are skipped, and non-string content is rendered as compact JSON.
    """
    return array_join(
        try_variant_get(tree, ELEMENTS_PATH, "array<struct<content:string>>")[
            "content"
        ],
        "\n",
    )


def _split_into_parts(
    cleaned_text: Column,
    split_chunk: Callable[[Column], Column],
    element_char_pattern: str,
) -> Column:
    """Split text into chunks and build one tree part per chunk.

    ``split_chunk`` splits a chunk into element contents. ``element_char_pattern`` matches any character that can
    occur inside an element.
    """

    def build_part(chunk: Column, index: Column) -> Column:
        is_continuation = (index > 0) & left(chunk, lit(1)).rlike(element_char_pattern)

        def build_element(content: Column, position: Column) -> Column:
            return text_element(
                content,
                when((position == 0) & is_continuation, CONTINUATION).otherwise("text"),
            )

        return to_variant_object(
            build_document(transform(split_chunk(chunk), build_element))
        )

    # Chunks never end with a newline, so the start of the next chunk shows whether the split fell mid-line.
    chunks = regexp_extract_all(
        cleaned_text, lit(rf"(?s)\A\z|.{{1,{PART_CHARACTERS}}}+(?:(?<=\n).)?"), 0
    )
    return transform(chunks, build_part)


def _is_continuation(part: Column) -> Column:
    return text_at(part, f"{ELEMENTS_PATH}[0].type") == CONTINUATION
