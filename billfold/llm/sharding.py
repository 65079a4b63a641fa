"""Stratified sharding that preserves the corpus's source mixture in every shard.

Each source is shuffled by a seeded hash and spread evenly over [0, 1) by rank. Sorting all rows by that fraction
interleaves the sources proportionally, so any contiguous range of rows, and thus any shard, matches the mixture.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from billfold.llm.rows import nest_columns, row_checksum, unnest_columns, hash_uniform
from billfold.llm.running import assign_bucket, with_rank


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    strata: tuple[str, ...] = ("source",),
    seed: int = 0,
) -> DataFrame:
    """Add each document's zero-based ``shard`` and its ``slot``, a consecutive zero-based position within the shard.

    Shard row counts differ by at most one, and the result depends only on the rows and the seed. Null is treated as
    its own stratum. Null or long texts need no special handling; duplicate rows and duplicate or null ids each get
    their own slot. Other columns pass through unless an output column has the same name. Empty input gives no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    nested = nest_columns(
        documents,
        group=struct(*strata),
        draw=hash_uniform(seed, "doc_id"),
        tie=row_checksum(documents),
    )
    shuffled = with_rank(
        nested.withColumn("bucket", assign_bucket(spark, col("draw"))), ["draw", "tie"]
    )

    # Give each stratum its own random offset; with a shared one, all small strata would land in the middle shard.
    fraction = (col("rank") + hash_uniform(seed, "group")) / col("group_size")
    positioned = shuffled.withColumns(
        {
            "fraction": fraction,
            "bucket": assign_bucket(spark, fraction),
            "group": lit(0),
        }
    )
    interleaved = with_rank(positioned, ["fraction", "draw", "tie"])

    sharded = interleaved.withColumn(
        "shard", expr(f"rank * {num_shards:d} div group_size")
    )
    shard_start_rank = expr(
        f"(shard * group_size + {num_shards - 1:d}) div {num_shards:d}"
    )
    return unnest_columns(
        sharded, shard=col("shard").cast("int"), slot=col("rank") - shard_start_rank
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned as ``shard=N/part=M``, sorted by slot."""
    partitioned = sharded.withColumn(
        "part", expr(f"slot div {rows_per_file:d}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)
