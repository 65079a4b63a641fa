"""Split groups into bounded-size tiles for pairwise comparison, so that no task has to hold an entire large group.

A group's members are hash-partitioned into blocks, and a tile is a pair of blocks. A group that fits in one block is
a single tile and needs no replication. Only members are shuffled; pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from billfold.llm.batches import iter_sorted_groups, to_batches
from billfold.llm.rows import shuffle_partitions
from billfold.operators.groups import join_salted_summary, with_salt, collect_salts


def with_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members to tiles so that each ``active`` one is paired once with every other member of its ``group``.

    Members must have an ``id`` and a ``weight``. Passive (non-active) members need not be paired with each other.
    Adds the member's ``block`` and the ``tile``, a struct of ``group`` and the blocks ``first`` and ``second``.
    """
    is_active = col("active")
    members = with_salt(members, "id")
    # When active members are few they are cheap to replicate, so use smaller passive blocks for more parallelism.
    passive_weight = least(
        greatest(2 * _total_weight(is_active), lit(block_weight / 8)), lit(block_weight)
    )
    block_counts = members.groupBy("group").agg(
        block_count(is_active, block_weight).alias("active_blocks"),
        block_count(~is_active, passive_weight).alias("passive_blocks"),
        collect_salts(),
    )
    active_blocks = col("active_blocks")
    passive_blocks = col("passive_blocks")
    id_hash = F.hash("id")
    blocked = join_salted_summary(
        members, block_counts.where(active_blocks > 0), ["group"]
    ).withColumn(
        "block",
        when(is_active, pmod(id_hash, active_blocks)).otherwise(
            active_blocks + pmod(id_hash, passive_blocks)
        ),
    )
    partner_blocks = sequence(
        lit(0), active_blocks - 1 + when(is_active, passive_blocks).otherwise(0)
    )
    tile = struct(
        "group",
        least("block", "partner").alias("first"),
        greatest("block", "partner").alias("second"),
    )
    tiled = blocked.withColumn("partner", explode(partner_blocks)).withColumn(
        "tile", tile
    )
    return tiled.drop("group", "active_blocks", "passive_blocks", "partner")


def block_count(condition: Column, block_weight: Column | int) -> Column:
    """Build an aggregate for the number of blocks needed by members matching ``condition``, at most one per member."""
    return least(ceil(_total_weight(condition) / block_weight), count_if(condition))


def map_tiles(
    df: DataFrame, func: Callable[[pa.Table], list[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to the rows of each ``tile``. Small tiles share Arrow batches on both input and output."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_batches(
            (row for tile in iter_sorted_groups(batches, "tile") for row in func(tile)),
            schema,
        )

    # An explicit partition count stops AQE from coalescing partitions by size, which is a poor proxy for their cost.
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        process_partition, from_arrow_schema(schema)
    )


def spanning_edges(
    num_nodes: int, get_neighbour_mask: Callable[[int], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield ``(node, root)`` for each non-root node, where the root is the first node of its connected component."""
    unvisited = np.ones(num_nodes, bool)
    for root in range(num_nodes):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier and unvisited.any():
            neighbours = np.flatnonzero(
                get_neighbour_mask(frontier.pop()) & unvisited
            ).tolist()
            unvisited[neighbours] = False
            frontier += neighbours
            yield from ((node, root) for node in neighbours)


def _total_weight(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0))
