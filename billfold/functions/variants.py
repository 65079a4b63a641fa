"""Strict JSON parsing into VARIANT values, and typed access to them."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from billfold.functions.binding import let

# ``from_json`` options: raise Spark's default string limit of 20 million characters, and reject non-standard JSON.
LONG_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column) -> Column:
    """Parse text into a VARIANT. Returns null unless it is exactly one JSON value with no duplicate keys.

    ``try_parse_json`` stops after the first value, so it accepts ``{"a": 1} and some prose``. To detect trailing
    content, the text is wrapped in an array whose second element must parse as the text's hash. ``try_parse_json``
    also rejects very long strings, so failures fall back to ``from_json``, which is slower but has a configurable limit.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    fallback = from_json(
        concat(lit("["), wrapped, lit("]")),
        "array<variant>",
        LONG_STRING_OPTIONS | _STRICT_JSON_OPTIONS,
    )
    return let(
        coalesce(try_parse_json(wrapped), get(fallback, 0)),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == checksum,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def parse_object(text: Column) -> Column:
    """Like ``parse_json``, but return null for anything other than a JSON object."""
    return when(text.rlike(r"\A\s*\{"), parse_json(text))


def is_strict_json(text: str) -> bool:
    """Check whether a Python string of any size is valid JSON under the rules of ``parse_json``."""
    errors = []

    def check_duplicate_keys(pairs: list[tuple[str, object]]) -> None:
        if len(dict(pairs)) < len(pairs):
            errors.append("repeated key")

    try:
        json.loads(
            text,
            object_pairs_hook=check_duplicate_keys,
            parse_constant=errors.append,
            parse_int=len,
        )
    except ValueError:
        return False
    return not errors


def string_at(value: Column, path: str) -> Column:
    """Return the JSON string at a path, or null if the value has another type."""
    return _get_if_type(value, path, "string")


def integer_at(value: Column, path: str) -> Column:
    """Return the number at a path, or null unless it is written as a 64-bit integer."""
    return _get_if_type(value, path, "bigint")


def text_at(value: Column, path: str) -> Column:
    """Return the value at a path as text: strings unchanged, anything else as compact JSON."""
    return try_variant_get(value, path, "string")


def array_at(value: Column, path: str) -> Column:
    """Return the array at a path, or null if the value is not an array."""
    return try_variant_get(value, path, "array<variant>")


def typed_at(value: Column, path: str, data_type: DataType) -> Column:
    """Cast the value at a path to ``data_type``. Missing or invalid fields become null without affecting the rest.

    Scalars are cast to string first, because a direct cast would turn the quantity 1.5 into 1 and ``true``
    into the amount 1.00.
    """
    return try_variant_get(
        value, path, to_ddl(_with_string_leaves(data_type))
    ).try_cast(data_type)


def to_ddl(data_type: DataType) -> str:
    """Render a data type as a DDL string with quoted field names."""
    if isinstance(data_type, StructType):
        return f"struct<{','.join(f'{quoted(field.name)}:{to_ddl(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{to_ddl(data_type.elementType)}>"
    return data_type.simpleString()


def quoted(name: str) -> str:
    """Quote a JSON key as a Spark identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _get_if_type(value: Column, path: str, expected_type: str) -> Column:
    actual_type = schema_of_variant(try_variant_get(value, path, "variant"))
    return when(
        actual_type == expected_type.upper(),
        try_variant_get(value, path, expected_type),
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()
