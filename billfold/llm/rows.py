"""Helpers for passing input columns through an operator and for seeded sampling that is stable across task retries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from billfold.functions.variants import quoted


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unnest_columns(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct from ``nest_columns`` and add ``result_columns``, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def sanitize_utf8(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8, which Spark allows but Python cannot decode, with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived only from the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / lit(float(1 << 53))


def row_checksum(df: DataFrame) -> Column:
    """Hash all columns into a tiebreaker that orders rows with the same ID consistently across task retries."""
    return xxhash64(
        *(
            (
                col(quoted(field.name))
                if isinstance(field.dataType, AtomicType)
                and not isinstance(field.dataType, VariantType)
                else col(quoted(field.name)).cast("string")
            )
            for field in df.schema
        )
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
