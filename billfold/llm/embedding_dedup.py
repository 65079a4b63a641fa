"""Near-duplicate detection for embeddings using an exact, pivot-based range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector's primary cell is that of its
nearest pivot. By the triangle inequality, it can have a neighbour in another cell only if that cell's pivot is at most
two radii farther away than its own, so it is replicated only to such cells. Each cell is then joined independently.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from billfold.llm.rows import hash_uniform
from billfold.llm.tiles import map_tiles, spanning_edges, with_tiles
from billfold.operators.components import connected_components
from billfold.operators.groups import (
    SALT_SET_COLUMN,
    join_salted_summary,
    with_salt,
    collect_salts,
)
from billfold.session import cut_lineage, working_tables

_MATCH_SCHEMA = pa.schema(
    {"id": pa.int64(), "version": pa.int64(), "links": pa.int64(), "other": pa.int64()}
)
# Well above the floating-point error of a distance, so rounding can add an extra replica but never drop a needed one.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Vectors match when their cosine similarity is at least ``cosine``. The other fields only affect performance.

    Each comparison group gets about one pivot per ``cell_rows`` distinct vectors, up to ``max_pivots``. Cells with
    more than ``block_rows`` rows are joined in tiles.
    """

    cosine: float
    cell_rows: int = 1024
    max_pivots: int = 2048
    block_rows: int = 2048

    def __post_init__(self) -> None:
        if not -1 <= self.cosine <= 1:
            raise ValueError("a cosine lies from -1 to 1")


def cluster_similar_vectors(
    embeddings_df: DataFrame, config: EmbeddingDedupConfig, within: Column | None = None
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per ``embedding``: ``vec_id``, ``n_links``, ``component_id`` (smallest reachable id) and ``kept``.

    Vectors are compared in double precision, and only to vectors with the same dimension and ``within`` value.
    A row has no matches and is kept if that value or its id is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Duplicate rows match each other, and rows that share an id form one node.
    Other columns are ignored, and empty input produces empty output.
    """
    vectors_df = with_salt(
        _assign_vector_spaces(embeddings_df, lit("") if within is None else within),
        "vec_id",
    )
    with working_tables(embeddings_df.sparkSession, "embedding-dedup") as materialize:
        distinct_df = materialize(
            vectors_df.where(col("space").isNotNull())
            .groupBy("space", "vector")
            .agg(
                F.min("vec_id").alias("id"), count("*").alias("copies"), collect_salts()
            )
            .withColumn("version", xxhash64("space", "vector"))
        )
        tiles_df = with_tiles(
            _members(
                materialize(_with_cells(distinct_df.drop(SALT_SET_COLUMN), config))
            ),
            config.block_rows,
        )
        matches_df = materialize(
            map_tiles(
                tiles_df,
                functools.partial(_join_tile, cosine=config.cosine),
                _MATCH_SCHEMA,
            )
        )

        degrees_df = matches_df.groupBy("id", "version").agg(
            F.sum("links").alias("links")
        )
        link_counts_df = join_salted_summary(
            vectors_df,
            distinct_df.join(degrees_df, ["id", "version"], "left"),
            ["space", "vector"],
            "left",
        )
        n_links = zeroifnull("links") + zeroifnull(col("copies") - 1)
        link_counts_df = materialize(
            link_counts_df.select("vec_id", "id", n_links.alias("n_links"))
        )

        edges_df = (
            matches_df.select("id", "other")
            .union(link_counts_df.select("vec_id", "id"))
            .toDF("node", "other")
        )
        component = coalesce("component", "vec_id")
        return cut_lineage(
            link_counts_df.join(
                connected_components(edges_df), col("vec_id") == col("node"), "left"
            ).select(
                "vec_id",
                "n_links",
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _assign_vector_spaces(embeddings_df: DataFrame, within: Column) -> DataFrame:
    """Return each ``vector`` with its comparison group key (``space``), which is null if it cannot be compared."""
    vector = col("embedding")
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (
        (F.size(array_compact(vector)) == F.size(vector))
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    space = concat(F.size(vector).cast("string"), lit(":"), within.cast("string"))
    return embeddings_df.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        when(is_valid & col("vec_id").isNotNull(), space).alias("space"),
    )


def _with_cells(vectors_df: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Add each vector's ``cells``, primary cell first. A space's pivots are replicated to every chunk of that space."""
    size = col("size")
    uniform_sample = hash_uniform(0, "id", "version")
    salted_df = with_salt(vectors_df, "id")
    with_size_df = join_salted_summary(
        salted_df,
        salted_df.groupBy("space").agg(count("*").alias("size"), collect_salts()),
        ["space"],
    )
    num_chunks = ceil(size / config.block_rows)
    is_pivot = uniform_sample < least(
        lit(1 / config.cell_rows), config.max_pivots / size
    )
    primary_chunk = pmod("version", num_chunks)
    target_chunks = when(is_pivot, sequence(lit(0), num_chunks - 1)).otherwise(
        array(primary_chunk)
    )
    chunked_df = with_size_df.withColumn("chunk", explode(target_chunks)).withColumns(
        {
            "tile": struct("space", "chunk"),
            "is_pivot": is_pivot,
            "is_own": col("chunk") == primary_chunk,
        }
    )
    radius = math.sqrt(2 - 2 * config.cosine)
    input_cols = vectors_df.columns

    def assign_chunk_cells(chunk: pa.Table) -> list[tuple]:
        pivots = chunk.filter(chunk["is_pivot"]).sort_by(
            [("id", "ascending"), ("version", "ascending")]
        )
        chunk = chunk.filter(chunk["is_own"])
        cells = (
            _assign_cells(_normalize_vectors(chunk), _normalize_vectors(pivots), radius)
            if len(pivots) and len(chunk)
            else None
        )
        return list(
            zip(
                *(chunk[name].to_numpy() for name in input_cols),
                cells or [[0]] * len(chunk)
            )
        )

    return map_tiles(
        chunked_df,
        assign_chunk_cells,
        to_arrow_schema(vectors_df.schema).append(
            pa.field("cells", pa.list_(pa.int64()))
        ),
    )


def _assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> list[list[int]]:
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))
    primary_cells = distances.argmin(axis=1)[:, None]
    cell_ids = np.arange(len(pivots))
    in_range = (
        distances <= distances.min(axis=1, keepdims=True) + 2 * radius + _TOLERANCE
    )
    # Replicate in only one direction for each pair of cells. Choosing the direction by parity balances the load.
    replica_mask = (
        in_range
        & (cell_ids != primary_cells)
        & ((cell_ids > primary_cells) == ((cell_ids + primary_cells) % 2 == 0))
    )
    return [
        [primary, *np.flatnonzero(row).tolist()]
        for (primary,), row in zip(primary_cells.tolist(), replica_mask)
    ]


def _members(assigned_df: DataFrame) -> DataFrame:
    """Build the input for ``with_tiles``. Replicas must be compared to a cell's primary vectors, but not to each other."""
    return assigned_df.select("*", posexplode("cells").alias("turn", "cell")).select(
        concat_ws(":", "cell", "space").alias("group"),
        (col("turn") == 0).alias("active"),
        lit(1).alias("weight"),
        "id",
        "version",
        "copies",
        "vector",
    )


def _join_tile(tile: pa.Table, cosine: float) -> list[tuple]:
    """Return each matched vector in a tile with its count of matching rows there and its component's root id."""
    tile = tile.sort_by("id")
    blocks = tile["block"].to_numpy()
    key = tile["tile"][0].as_py()
    left = np.flatnonzero(blocks == key["first"])
    right = np.flatnonzero(blocks == key["second"])
    vectors = _normalize_vectors(tile)
    is_similar = vectors[left] @ vectors[right].T >= cosine
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = (
        np.triu(is_similar, 1) if key["first"] == key["second"] else is_similar
    )
    adjacency |= adjacency.T

    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    ids, versions, copy_counts = (
        tile[name].to_numpy()[matched_indices] for name in ("id", "version", "copies")
    )
    adjacency = adjacency[np.ix_(matched_indices, matched_indices)]
    roots = dict(spanning_edges(len(matched_indices), adjacency.__getitem__))
    return [
        (ids[i], versions[i], copy_counts[row].sum(), ids[roots.get(i, i)])
        for i, row in enumerate(adjacency)
    ]


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two is exact and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
