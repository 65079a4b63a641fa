"""Approximate aggregations using fixed-size, mergeable sketches, for planning queries that need no exact result."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    call_function,
    col,
    conv,
    count,
    explode,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from billfold.operators.tracing import folder_and_month
from billfold.session import cut_lineage
from billfold.sources.versioned import VersionedTable

ROLLUP_ALL = "*"

# Pre-merge sketches into this many groups so that no single task has to read a sketch from every other task.
_NUM_MERGE_GROUPS = 256


def estimate_distinct_contents(files: DataFrame, precision: int = 14) -> DataFrame:
    """Count files and estimate distinct contents per folder and month, per folder and overall.

    The files are scanned once; rollup rows merge the monthly HyperLogLog sketches. The standard
    error is ``1.04 / sqrt(2 ** precision)``.
    """
    content_hash = when(col("content").isNotNull(), xxhash64("content"))
    monthly = files.groupBy(*folder_and_month()).agg(
        count("*").alias("files"),
        hll_sketch_agg(content_hash, precision).alias("sketch"),
    )
    return (
        monthly.rollup("folder", "month")
        .agg(
            F.sum("files").alias("files"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_contents"),
        )
        .fillna(ROLLUP_ALL, ["folder", "month"])
    )


def estimate_latency_quantiles(
    latencies: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per stage and month, with a rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy)
    return latencies.groupBy("stage", "month").agg(
        count("*").alias("documents"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p95", "p99"))
        ),
    )


def estimate_frequent_items(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each ``item`` making up at least ``min_share`` of a column's ``total`` non-null rows, with its ``count``.

    Uses a frequent-items sketch in a single pass. The count error is less than ``min_share * total / 10``.
    """
    max_items_tracked = lit(math.ceil(40 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    sketches = (
        df.dropna(subset=column)
        .withColumn("_group", spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant: a global aggregation would combine zero sketches on empty partitions, which Spark cannot do.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total"),
    )
    items = merged.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), top_k)), "total"
    )
    return items.filter(col("count") >= col("total") * min_share)


class ContentBloomFilter:
    """A persisted, blocked Bloom filter over content hashes, with 1.5 bytes per hash and about 0.3% false positives.

    The filter is a table of 4 KB blocks, and all bits for a given hash fall in the same block. Building it is
    therefore an aggregation and querying it is a join, so no single node has to hold the whole filter.
    """

    _BLOCK_BITS = 32_768
    _BITS_PER_CONTENT = 12
    _PROBES = 8

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder)

    def summarize(self, df: DataFrame) -> None:
        """Rebuild the filter from the ``content_hash`` values in ``df``."""
        hashes = cut_lineage(df.select("content_hash").distinct())
        num_blocks = hashes.count() * self._BITS_PER_CONTENT // self._BLOCK_BITS + 1
        # Repartition first: shuffling the hashes moves far less data than shuffling a partial bitmap per task and block.
        partitioned = hashes.withColumn("block", self._block(num_blocks)).repartition(
            "block"
        )
        bitmaps = (
            partitioned.select("block", explode(array(*self._bits())).alias("bit"))
            .groupBy("block")
            .agg(bitmap_construct_agg("bit").alias("bitmap"))
        )
        self.table.replace(bitmaps, note={"blocks": num_blocks})

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_seen`` to rows that are unique by ``content_hash``. False means the hash is definitely new."""
        maybe_seen = col("bitmap").isNotNull()
        for bit in self._bits():
            byte = conv(
                F.hex(substring("bitmap", (shiftright(bit, 3) + 1).cast("int"), 1)),
                16,
                10,
            )
            maybe_seen &= getbit(byte.cast("int"), (bit % 8).cast("int")) == 1
        with_block = df.withColumn("block", self._block(self.table.note()["blocks"]))
        return with_block.join(self.table.read(), "block", "left").select(
            *df.columns, maybe_seen.alias("maybe_seen")
        )

    def _block(self, num_blocks: int) -> Column:
        return pmod(xxhash64("content_hash"), lit(num_blocks))

    def _bits(self) -> list[Column]:
        return [
            pmod(xxhash64("content_hash", lit(probe)), lit(self._BLOCK_BITS))
            for probe in range(self._PROBES)
        ]
