"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

Documents whose sketches match on an entire band share a bucket, and buckets with the same shortest member form a
candidate group. Each task compares the full shingle sets of a group's texts and returns only a spanning forest.

An oversized group is first verified in small blocks. Each block also gets the two members most likely to match: the
shortest, which is closest to a shared template, and the hub (the member in the largest buckets), which is closest to
the original of many copies. This connects a large cluster of near duplicates in linear time. If the group still has
several components, its documents go through an exact prefix filter, and the remaining cross-component candidates are
verified in tiles.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from billfold.llm.batches import text_slices
from billfold.llm.hashing import row_hashes
from billfold.llm.prefix_filter import (
    has_multiple_components,
    prefixes,
    find_candidate_groups,
)
from billfold.llm.rows import text_or_empty
from billfold.llm.shingles import hashed_shingles, numbered_shingles, similarity_sketch
from billfold.llm.tiles import block_count, map_tiles, spanning_edges, with_tiles
from billfold.operators.components import connected_components, link_by_shared_keys
from billfold.operators.groups import (
    first_per_key,
    join_salted_summary,
    with_salt,
    collect_salts,
)
from billfold.session import Materializer, cut_lineage, working_tables

_SLICE_BYTES = 1 << 20
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "key": pa.binary(), "buckets": pa.list_(pa.int64())}
)
# Comparison cost is quadratic in a tile's member count, so add this overhead, in shingles, to each member's weight.
_MEMBER_WEIGHT = 2000


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    The band count is chosen so that a pair at the threshold is missed with probability at most ``miss_probability``.
    Groups exceeding ``block_shingles`` or ``block_documents`` are split into blocks; these limits bound the work per
    task without dropping candidates.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_probability: float = 1e-6
    block_shingles: int = 1_000_000
    block_documents: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the similarity must lie in (0, 100] and the miss probability in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands in a sketch."""
        band_miss_probability = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_probability))
            if band_miss_probability
            else 1
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` for each document.

    Texts are compared in full regardless of length, and the threshold is inclusive. Null texts and texts without words
    have no shingles and never match. Rows with the same ``doc_id`` are one node and share its result. Rows with a null
    id never match and are always kept. Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    with working_tables(documents.sparkSession, "near-dedup") as materialize:
        sketches = materialize(_compute_sketches(texts, similarity))
        valid_sketches = sketches.filter(
            col("id").isNotNull() & (col("n_shingles") > 0)
        )
        components = _find_components(valid_sketches, texts, similarity, materialize)
        component = coalesce("component", "id")
        return cut_lineage(
            sketches.join(components, col("id") == col("node"), "left").select(
                col("id").alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the original rows of the documents that ``cluster_near_duplicates`` marks as kept."""
    duplicate_ids = (
        cluster_near_duplicates(documents, similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def _find_components(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: NearDedupConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``component`` of each matched ``node``, searching only one document per distinct shingle set."""
    exact_edges = link_by_shared_keys(sketches.select(col("id").alias("node"), "key"))
    members = materialize(
        _assign_blocks(
            materialize(
                _build_candidate_groups(first_per_key(sketches, ["key"], ["id"]))
            ),
            similarity,
        )
    )
    # Never broadcast the candidates, as they grow with the corpus. Materialize their texts once for all later steps.
    texts = materialize(
        texts.join(members.select("id").hint("shuffle_hash"), "id", "semi")
    )
    components = connected_components(
        exact_edges.union(
            materialize(
                _verify_candidates(_build_block_tiles(members), texts, similarity)
            )
        )
    )

    unresolved = materialize(_find_unresolved_documents(members, components))
    (num_batches,) = unresolved.agg(
        ceil(F.sum("weight") / similarity.block_shingles)
    ).first()
    if not num_batches:
        return components
    prefix_rows = prefixes(
        texts.join(unresolved, "id"),
        num_batches,
        similarity.shingle_words,
        similarity.percent,
        materialize,
    )
    candidates = find_candidate_groups(prefix_rows, materialize).withColumn(
        "weight", col("size") + _MEMBER_WEIGHT
    )
    tiles = with_tiles(candidates, similarity.block_shingles).withColumnRenamed(
        "component", "node"
    )
    return _merge_components(
        components, connected_components(_verify_candidates(tiles, texts, similarity))
    )


def _compute_sketches(texts: DataFrame, similarity: NearDedupConfig) -> DataFrame:
    """Compute each text's ``n_shingles``, a 128-bit hash ``key`` of its shingle set, and ``buckets``, one per band."""
    bands = similarity.bands
    band_rows = similarity.band_rows

    def sketch_texts(text_slice: pa.Array) -> pa.Array:
        shingle_sets = hashed_shingles(text_slice, similarity.shingle_words)
        sketches = np.zeros((len(shingle_sets), bands * band_rows), np.uint64)
        for sketch, shingles in zip(sketches, shingle_sets):
            if len(shingles):
                sketch[:] = similarity_sketch(shingles, bands * band_rows)
        buckets = row_hashes(sketches.reshape(-1, bands, band_rows)).view(np.int64)
        return pa.array(
            list(
                zip(
                    map(len, shingle_sets),
                    map(xxhash.xxh3_128_digest, shingle_sets),
                    buckets,
                )
            ),
            _SKETCH_TYPE,
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = pa.concat_arrays(
                [
                    sketch_texts(text_slice)
                    for text_slice in text_slices(batch["text"], _SLICE_BYTES)
                ]
            )
            yield pa.RecordBatch.from_struct_array(sketches).add_column(
                0, "id", batch["id"]
            )

    return texts.mapInArrow(
        sketch_partition, "id long, n_shingles long, key binary, buckets array<long>"
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return one row per document and ``group``, where ``group`` is the id of a shared bucket's shortest member.

    ``weight`` is the document's shingle count, and ``company`` is the total size of its shared buckets.
    """
    weight = col("n_shingles").alias("weight")
    entries = with_salt(
        sketches.select("id", weight, explode("buckets").alias("bucket")), "id"
    )
    buckets = entries.groupBy("bucket").agg(
        min_by("id", struct("weight", "id")).alias("group"),
        count("*").alias("size"),
        collect_salts(),
    )
    return (
        join_salted_summary(entries, buckets.filter(col("size") > 1), ["bucket"])
        .groupBy("id")
        .agg(
            F.max("weight").alias("weight"),
            F.sum("size").alias("company"),
            collect_set("group").alias("groups"),
        )
        .select("id", "weight", "company", explode("groups").alias("group"))
    )


def _assign_blocks(members: DataFrame, similarity: NearDedupConfig) -> DataFrame:
    """Assign each member to a ``block``, and add its group's ``hub`` and number of ``blocks``."""
    members = with_salt(members, "id")
    blocks_by_count = ceil(count("*") / similarity.block_documents)
    groups = members.groupBy("group").agg(
        max_by("id", struct("company", "id")).alias("hub"),
        greatest(
            blocks_by_count, block_count(lit(True), similarity.block_shingles)
        ).alias("blocks"),
        collect_salts(),
    )
    return join_salted_summary(members, groups, ["group"]).withColumn(
        "block", pmod(xxhash64("id", "group"), "blocks")
    )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one ``tile`` per block, replicating the group's shortest member and hub into each."""
    ids = explode(array("id", "group", "hub"))
    tiles = members.select(
        ids.alias("id"), struct("group", "block").alias("tile")
    ).distinct()
    return tiles.withColumn("node", col("id"))


def _find_unresolved_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``id``, ``weight`` and ``component`` for documents in groups with multiple blocks and components."""
    oversized = members.filter(col("blocks") > 1).join(
        components, col("id") == col("node"), "left"
    )
    oversized = with_salt(
        oversized.withColumn("component", coalesce("component", "id")), "id"
    )
    disconnected_groups = (
        oversized.groupBy("group")
        .agg(has_multiple_components(), collect_salts())
        .filter("divided")
    )
    return (
        join_salted_summary(oversized, disconnected_groups, ["group"])
        .select("id", "weight", "component")
        .distinct()
    )


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel components using ``merges``, whose nodes are component ids, to avoid recomputing over all edges."""
    members = with_salt(components, "node")
    label_mapping = (
        members.groupBy("component")
        .agg(collect_salts())
        .join(merges.toDF("component", "into"), "component")
    )
    relabelled = join_salted_summary(
        members, label_mapping, ["component"], "left"
    ).select("node", coalesce("into", "component"))
    return merges.union(relabelled)


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: NearDedupConfig
) -> DataFrame:
    """Return spanning edges for the similar pairs in each tile, using each document's ``node`` as its endpoint."""
    rows = tiles.select("id", "node", "tile").join(texts, "id")
    return map_tiles(
        rows, functools.partial(_find_tile_edges, similarity=similarity), _EDGE_SCHEMA
    )


def _find_tile_edges(
    tile: pa.Table, similarity: NearDedupConfig
) -> list[tuple[int, int]]:
    tile = tile.sort_by("node")
    shingle_sets = numbered_shingles(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_ids = np.concatenate(shingle_sets)
    nodes = tile["node"].to_pylist()
    doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingle_mask = np.zeros(shingle_ids.max() + 1, bool)

    def find_matches(member: int) -> np.ndarray:
        shingle_mask[shingle_sets[member]] = True
        overlap = np.bincount(
            doc_indices[shingle_mask.take(shingle_ids)], minlength=len(shingle_sets)
        )
        shingle_mask[shingle_sets[member]] = False
        return (overlap > 0) & (
            100 * overlap >= similarity.percent * (sizes + sizes[member] - overlap)
        )

    return [
        (nodes[member], nodes[root])
        for member, root in spanning_edges(len(shingle_sets), find_matches)
    ]
