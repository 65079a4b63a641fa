"""Column helpers that evaluate expensive expressions only once and perform lookups without a shuffle."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lit, posexplode_outer


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row, even if it is later used in a filter.

    Predicate pushdown through a projection inlines the expression into the filter, which would re-parse each
    document for every predicate. The optimizer cannot push a filter below the generator that produces the value.
    """
    return df.withColumn(name, explode(F.array(value)))


def with_lookup_column(
    df: DataFrame, name: str, key: Column, lookup: DataFrame
) -> DataFrame:
    """Add a column by looking up each row's key in a table with two string columns, key and value.

    The lookup table is part of the job configuration and does not grow with the input. It is inlined as a literal
    map to avoid shuffling wide rows on skewed keys. For duplicate keys, the smallest value is used.
    """
    mapping = dict(sorted(lookup.dropna().collect(), reverse=True))
    return df.withColumn(
        name, from_json(lit(json.dumps(mapping)), "map<string, string>")[key]
    )


def explode_with_position(
    df: DataFrame, array: Column, pos_col: str, value_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode an array with 1-based positions. With ``keep_empty``, a null or empty array yields one row with nulls.

    ``posexplode_outer`` is used in both cases because, for ``posexplode``, Spark infers a non-empty filter that
    evaluates the array two more times.
    """
    exploded = df.select("*", posexplode_outer(array).alias(pos_col, value_col))
    filtered = exploded if keep_empty else exploded.filter(col(pos_col).isNotNull())
    return filtered.withColumn(pos_col, col(pos_col) + 1)
