"""Exact running totals and ranks within groups of any size.

A window partitioned only by group would sort each group in a single task. Instead, each group is range-partitioned
into buckets: per-bucket sums give each bucket's starting offset, and the buckets are then sorted independently. Rows
need a non-null ``group`` (wrap nullable keys in a struct) and a ``bucket`` that is non-decreasing in the sort order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from billfold.llm.rows import shuffle_partitions

_BUCKETS_PER_TASK = 4


def assign_bucket(spark: SparkSession, fraction: Column) -> Column:
    """Map a uniformly distributed value in [0, 1) to a bucket, using enough buckets to keep all tasks busy."""
    return floor(fraction * (_BUCKETS_PER_TASK * shuffle_partitions(spark)))


def compute_bucket_offsets(df: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per bucket with ``<col>_before`` (sum of the group's earlier buckets) and ``<col>_total``."""
    group_window = Window.partitionBy("group")
    running_window = group_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_sums = df.groupBy("group", "bucket").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return bucket_sums.select(
        "group",
        "bucket",
        *(
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )


def apply_bucket_offsets(
    df: DataFrame, offsets_df: DataFrame, order_by: list[str], *value_cols: str
) -> DataFrame:
    """Join the offsets from ``compute_bucket_offsets`` and add the bucket's preceding rows to each ``<col>_before``."""
    running_window = (
        Window.partitionBy("group", "bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(offsets_df, ["group", "bucket"]).withColumns(
        {
            f"{name}_before": col(f"{name}_before")
            + F.sum(name).over(running_window)
            - col(name)
            for name in value_cols
        }
    )


def with_running_totals(
    df: DataFrame, order_by: list[str], *value_cols: str
) -> DataFrame:
    """Add ``<col>_before`` (sum of the group's preceding rows) and ``<col>_total`` (group sum) for each value column."""
    return apply_bucket_offsets(
        df, compute_bucket_offsets(df, *value_cols), order_by, *value_cols
    )


def with_rank(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``rank``, the zero-based row number within the group, and ``group_size``."""
    ranked_df = with_running_totals(
        df.drop("rank", "group_size").withColumn("one", lit(1)), order_by, "one"
    )
    return ranked_df.withColumnsRenamed(
        {"one_before": "rank", "one_total": "group_size"}
    ).drop("one")
