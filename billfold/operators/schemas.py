"""Convert JSON replies to typed columns using a declared or inferred schema."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from billfold.functions.shapes import PATH_SEGMENT
from billfold.functions.variants import LONG_STRING_OPTIONS, to_ddl, quoted, typed_at
from billfold.operators.replies import RESULT_COLUMN

# Spark cannot handle types nested a few hundred levels deep.
_MAX_NESTING_DEPTH = 100


def declared_field_columns(
    schema: StructType, taken: Sequence[str] = ()
) -> list[Column]:
    """Extract a typed column from ``RESULT_COLUMN`` for each schema field, avoiding the names in ``taken``."""
    names = column_names(schema.names, taken)
    return [
        typed_at(col(RESULT_COLUMN), f'$["{field.name}"]', field.dataType).alias(name)
        for field, name in zip(schema, names)
    ]


def column_names(keys: Iterable[str], taken: Sequence[str] = ()) -> list[str]:
    """Map JSON keys to unique column names that do not collide with ``taken``.

    Empty keys and keys in ``taken`` get the prefix ``info_``. Names that still collide, ignoring case, get a
    numeric suffix.
    """
    used_names = {name.lower() for name in taken}
    names = []
    for key in keys:
        name = base_name = f"info_{key}" if key in taken or not key else key
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


class JsonSchema:
    """A table schema built from inferred field types: the ``keep`` columns, then one column per top-level key.

    Numeric fields with non-integer values use ``fractional_type``; pass a decimal type to keep monetary amounts exact.
    Objects and arrays beyond the maximum nesting depth are stored as JSON strings.
    """

    def __init__(
        self,
        types: Mapping[str, str],
        keep: Sequence[str] = (),
        fractional_type: DataType = DoubleType(),
    ):
        self.types = dict(sorted(_limit_nesting_depth(types)))
        self.keep = list(keep)
        self._scalars = {
            "boolean": BooleanType(),
            "bigint": LongType(),
            "double": fractional_type,
        }
        self._members: dict[str, dict[str, str]] = defaultdict(dict)
        for path in self.types:
            *parent_segments, segment = re.findall(PATH_SEGMENT, path)
            if segment != "[]":
                key = segment.removeprefix(".")
                self._members["".join(parent_segments)][
                    key[1:-1].replace("``", "`") if key[0] == "`" else key
                ] = path
        self._names = {
            member_path: name
            for path, members in self._members.items()
            for member_path, name in zip(
                members.values(), column_names(members, () if path else self.keep)
            )
        }

    @classmethod
    def of(
        cls,
        field_types: DataFrame,
        keep: Sequence[str] = (),
        fractional_type: DataType = DoubleType(),
    ) -> Self:
        """Build a schema from the output of ``infer_field_types``, either newly computed or read from a table."""
        return cls(
            dict(field_types.select("field_path", "data_type").collect()),
            keep,
            fractional_type,
        )

    def field_types(self, spark: SparkSession) -> DataFrame:
        """Return the field types as a DataFrame that ``infer_field_types`` can widen."""
        columns = [
            pa.array(values, pa.string())
            for values in (self.types.keys(), self.types.values())
        ]
        return spark.createDataFrame(pa.table(columns, ["field_path", "data_type"]))

    def apply(self, df: DataFrame, variant_col: Column) -> DataFrame:
        """Select the ``keep`` columns and expand a VARIANT column into typed columns."""
        if not self._members[""]:
            return df.select(*self.keep)
        typed = variant_col.try_cast(self._type("", renamed=False)).cast(
            self._type("", renamed=True)
        )
        return df.select(*self.keep, typed.alias("_typed")).select(
            *self.keep, "_typed.*"
        )

    def widening_sql(self, old_schema: Self, source: str) -> str:
        """Build a SQL query that widens ``source``, produced by ``old_schema.apply``, to this schema."""
        keep = ", ".join(map(quoted, self.keep))
        if old_schema.types == self.types:
            return f"SELECT * FROM {source}"
        struct_sql = f"CAST(struct({', '.join(map(quoted, old_schema.columns()))}) AS {to_ddl(old_schema._type('', renamed=False))})"
        options = ", ".join(
            f"'{name}', '{value}'" for name, value in LONG_STRING_OPTIONS.items()
        )
        json_sql = f"to_json(array({struct_sql}), map('ignoreNullFields', 'true'))"
        variant_sql = (
            f"from_json({json_sql}, 'array<variant>', map({options}))[0]"
            if old_schema.types
            else "NULL"
        )
        original_ddl, renamed_ddl = (
            to_ddl(self._type("", renamed)) for renamed in (False, True)
        )
        typed_sql = f"CAST(TRY_CAST({variant_sql} AS {original_ddl}) AS {renamed_ddl})"
        return f"SELECT {keep}, _typed.* FROM (SELECT {keep}, {typed_sql} AS _typed FROM {source})"

    def columns(self) -> dict[str, str]:
        """Return the name and type of each top-level column."""
        return {
            self._names[path]: self.type_at(path) for path in self._members[""].values()
        }

    def type_at(self, path: str) -> str:
        """Return the storage type of the field at ``path``."""
        return "string" if self.types[path] == "null" else self.types[path]

    def is_filled(self, path: str) -> Column:
        """Check whether a row produced by ``apply`` has at least one non-null value at ``path``."""

        def has_value(value: Column | None, prefix: str, segments: list[str]) -> Column:
            if not segments:
                return value.isNotNull()
            segment, *rest = segments
            if segment == "[]":
                return exists(
                    value, lambda element: has_value(element, prefix + segment, rest)
                )
            name = self._names[prefix + segment]
            return has_value(
                col(quoted(name)) if value is None else value[name],
                prefix + segment,
                rest,
            )

        return has_value(None, "", re.findall(PATH_SEGMENT, path))

    def _type(self, path: str, renamed: bool) -> DataType:
        type_name = self.types.get(path, "struct")
        if type_name == "array":
            return ArrayType(self._type(path + "[]", renamed))
        if type_name not in ("struct", "map"):
            return self._scalars.get(type_name, StringType())
        members, names = self._members[path], self._names
        if not members:
            # Parquet cannot store empty structs, so they are also stored as maps.
            return MapType(StringType(), StringType())
        return StructType(
            [
                StructField(
                    names[member_path] if renamed else key,
                    self._type(member_path, renamed),
                )
                for key, member_path in members.items()
            ]
        )


def _limit_nesting_depth(types: Mapping[str, str]) -> Iterator[tuple[str, str]]:
    for path, type_name in types.items():
        depth = len(re.findall(PATH_SEGMENT, path))
        if depth <= _MAX_NESTING_DEPTH:
            yield path, (
                "string"
                if depth == _MAX_NESTING_DEPTH and type_name in ("struct", "array")
                else type_name
            )
