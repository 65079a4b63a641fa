"""Infer field paths and their data types from JSON objects.

A field path joins keys with dots and marks array elements with ``[]``, as in ``lineItems[].unitPrice``.
Keys are case-sensitive, and those with characters other than ASCII letters, digits and ``_`` are backtick-quoted.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from billfold.functions.binding import let, struct_of
from billfold.functions.text import matches_entirely
from billfold.functions.variants import array_at, quoted

# Matches one field path segment: an array marker, a backtick-quoted key or a plain key.
PATH_SEGMENT = r"\[\]|\.?`(?:[^`]|``)*+`|\.?[A-Za-z0-9_]+"

_PLAIN_KEY = "[A-Za-z0-9_]+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'


def json_skeleton(text: Column) -> Column:
    """Normalize valid JSON to a skeleton with the same paths and types, leaving few distinct documents.

    String values are emptied, digit runs become 1 unless they may exceed 64 bits, and repeated array elements collapse.
    """
    text = regexp_replace(
        text, rf'({_STRING})\s*+(:)|("){_STRING_BODY}(")|\s++', "$1$2$3$4"
    )
    text = regexp_replace(
        text, rf'\G((?:{_STRING}|[^"0-9]++|[0-9]{{19,}}+)*+)[0-9]++', r"$1\1"
    )
    for element_pattern in ('""', rf'\{{(?:{_STRING}|[^{{}}"]++)*+\}}'):
        text = regexp_replace(
            text, rf"({_STRING}:)|({element_pattern})(?:,\2(?!:))++", "$1$2"
        )
    return text


def extract_child_fields(path: Column, value: Column) -> Column:
    """Return the ``field_path``, ``data_type`` and (for containers) ``value`` of each direct child of a VARIANT.

    An empty array yields its element path with a null type. Spark's ``schema_of_variant`` is used only for scalars,
    because inside arrays it merges keys that differ in case and hides nulls and mixed element types.
    """

    def describe_member(entry: Column) -> Column:
        key = entry["key"]
        quoted_key = concat(lit("`"), replace(key, lit("`"), lit("``")), lit("`"))
        segment = when(matches_entirely(key, _PLAIN_KEY), key).otherwise(quoted_key)
        return _describe_field(
            concat_ws(".", when(path != "", path), segment), entry["value"]
        )

    def describe_elements(elements: Column) -> Column:
        element_path = concat(path, lit("[]"))
        placeholder = array(
            struct_of(field_path=element_path, data_type=lit(None), value=lit(None))
        )
        return when(array_size(elements) == 0, placeholder).otherwise(
            transform(elements, lambda e: _describe_field(element_path, e))
        )

    members = transform(map_entries(_members(value)), describe_member)
    return coalesce(members, let(array_at(value, "$"), describe_elements), array())


def ancestor_paths(path: Column) -> Column:
    """Return the ancestors of a field path, from the root (an empty string) to its parent."""
    segments = regexp_extract_all(path, lit(PATH_SEGMENT), 0)
    return transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "")
    )


def schema_field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Recursively yield the field paths of a Spark data type."""
    if path:
        yield path
    if isinstance(data_type, ArrayType):
        yield from schema_field_paths(data_type.elementType, path + "[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            segment = (
                field.name
                if re.fullmatch(_PLAIN_KEY, field.name)
                else quoted(field.name)
            )
            yield from schema_field_paths(
                field.dataType, f"{path}.{segment}" if path else segment
            )


def _members(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _describe_field(path: Column, value: Column) -> Column:
    def normalize_scalar_type(name: Column) -> Column:
        is_null = name.isNull() | (name == "void")
        return (
            when(is_null, "null")
            .when(name.isin("string", "boolean", "bigint"), name)
            .otherwise("double")
        )

    def build_field_struct(data_type: Column) -> Column:
        return struct_of(
            field_path=path,
            data_type=data_type,
            value=when(data_type.isin("struct", "array"), value),
        )

    data_type = (
        when(_members(value).isNotNull(), "struct")
        .when(array_at(value, "$").isNotNull(), "array")
        .otherwise(let(lower(schema_of_variant(value)), normalize_scalar_type))
    )
    return let(data_type, build_field_struct)
