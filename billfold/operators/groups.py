"""Per-key operations that tolerate data skew.

A window or a plain join would send every row of a hot key to a single task. These operations pre-aggregate
rows before the shuffle, or salt the key when every row must be kept.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    max_by,
    min_by,
    pandas_udf,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType

from billfold.functions.variants import quoted

# Maximum number of tasks that one key is spread over. A key's summary is replicated only for the salts it uses.
NUM_SALTS = 4096
SALT_COLUMN = "_salt"
SALT_SET_COLUMN = "_salts"


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row for each key according to ``order_by``, along with any per-key ``aggregates``."""
    return _select_one_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by)), aggregates
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row for each key according to ``order_by``, along with any per-key ``aggregates``."""
    return _select_one_per_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by)), aggregates
    )


def deduplicate_within_batches(df: DataFrame, key: str, priority: Column) -> DataFrame:
    """Partially deduplicate before a shuffle by keeping the highest-priority row per key in each Arrow batch.

    Streaming deduplication has no map-side step, so every copy of a common attachment would otherwise be
    shuffled to the same task. Only the key and the numeric priority are sent to Python.
    """

    def is_highest_priority(keys: pd.Series, priorities: pd.Series) -> pd.Series:
        sorted_index = priorities.sort_values(ascending=False, kind="stable").index
        return ~keys[sorted_index].duplicated().sort_index()

    filter_udf = pandas_udf(is_highest_priority, BooleanType()).asNondeterministic()
    return df.where(filter_udf(key, priority))


def with_salt(df: DataFrame, *spread_by: str) -> DataFrame:
    """Add a salt column for ``join_salted_summary``. The salt is a hash, so it is stable across task retries."""
    return df.withColumn(
        SALT_COLUMN, pmod(xxhash64(*spread_by), lit(NUM_SALTS)).cast("smallint")
    )


def collect_salts() -> Column:
    """Collect a group's distinct salts, which ``join_salted_summary`` requires in the per-key summary."""
    return collect_set(SALT_COLUMN).alias(SALT_SET_COLUMN)


def join_salted_summary(
    salted: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their per-key summary, replicating the summary once for each salt that the key uses."""
    replicated = summary.withColumn(SALT_COLUMN, explode(SALT_SET_COLUMN)).drop(
        SALT_SET_COLUMN
    )
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_salted_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a salted inner join with a lookup table that has few rows per key. ``df`` is scanned twice."""
    salted = with_salt(df, spread_by)
    return join_salted_summary(
        salted,
        salted.groupBy(*keys).agg(collect_salts()).join(lookup, list(keys)),
        keys,
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(quoted(name) for name in df.columns if name not in keys))


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], selector: Column, aggregates: Sequence[Column]
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(selector.alias("_picked"), *aggregates)
    return aggregated.select(*keys, "_picked.*", *aggregated.columns[len(keys) + 1 :])
