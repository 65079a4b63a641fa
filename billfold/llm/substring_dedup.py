"""Exact substring deduplication: remove every repeated passage by comparing adjacent entries of a suffix array.

A suffix is repeated if another suffix shares its first ``min_bytes`` bytes. The corpus does not fit in one task, so
suffixes are partitioned by an anchor (a minimizer): the substring with the lowest hash within those bytes. Equal
prefixes have equal anchors, and consecutive suffixes usually share one, so each such run is shuffled as one short
substring, called a piece. Each task then builds the suffix array of its pieces blockwise and compares adjacent
suffixes. Hashes are used only for partitioning; matches are determined by comparing bytes.

As in any bucket sort, a piece whose anchor occurs once needs no sorting. Identical pieces are deduplicated before
sorting. A hot anchor with many distinct pieces is widened until they split into smaller groups. Only the ranges of
unique suffixes are joined back to the documents. Each belongs to a single document, so a frequent passage never
causes join skew.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from billfold.llm.batches import (
    concatenated_ranges,
    iter_row_tuples,
    slices_by_size,
    to_batches,
)
from billfold.llm.hashing import GOLDEN_RATIO_64, mix64
from billfold.llm.rows import nest_columns, text_or_empty, unnest_columns
from billfold.llm.suffix_array import SuffixSorter
from billfold.llm.tiles import map_tiles
from billfold.session import Materializer, cut_lineage, working_tables

# Rows with the same id are distinguished by a hash of their text.
_DOCUMENT_KEY = ["id", "version"]
_SUFFIX_RANGE_SCHEMA = pa.schema(
    {"id": pa.int64(), "version": pa.int64(), "start": pa.int64(), "stop": pa.int64()}
)
_RUN_SCHEMA = _SUFFIX_RANGE_SCHEMA.append(pa.field("anchor", pa.int64()))
_PIECE_SCHEMA = pa.schema(
    [
        *_SUFFIX_RANGE_SCHEMA.remove(3),
        pa.field("anchor_at", pa.int64()),
        pa.field("piece", pa.binary()),
    ]
)
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)

_SUFFIXES_PER_CHUNK = 1 << 15
_CHUNKS_PER_BATCH = 64
_POSITION_MASK = np.uint64((1 << 24) - 1)
_WIDENING_FANOUT = 6
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``min_bytes`` is the minimum repeat length. The other fields limit task memory and do not affect the result."""

    min_bytes: int = 200
    pieces_per_anchor: int = 1024
    pieces_per_block: int = 16_384
    suffixes_per_bucket: int = 32_768

    def __post_init__(self) -> None:
        if not 3 <= self.min_bytes <= _SUFFIXES_PER_CHUNK:
            raise ValueError(f"min_bytes must be from 3 to {_SUFFIXES_PER_CHUNK}")

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: a power of two, long enough to rarely match by chance, short enough for many suffixes to share."""
        return 1 << ((self.min_bytes // 3).bit_length() - 1)


def remove_repeats(
    documents: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length ``min_bytes`` that also occurs elsewhere in the input.

    Adds the maximal ``removed_spans`` (``start`` and ``stop`` byte offsets), the remaining ``kept_bytes``, and their
    decoded ``kept_text``, where partially removed characters become U+FFFD. All occurrences are removed, including
    those within one document or in duplicate rows. Null texts are treated as empty, long texts are searched in full,
    and ids may be null or duplicated. Other columns pass through unless an output column has the same name. Empty
    input gives no rows.
    """
    content = text_or_empty().cast("binary")
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    nested = nest_columns(documents, id=doc_id, version=xxhash64(content))
    texts = documents.select(
        doc_id.alias("id"), xxhash64(content).alias("version"), content.alias("content")
    )
    unique_ranges = _find_unique_suffixes(
        texts.where(length("content") >= repeats.min_bytes), repeats
    )

    @arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        def process_slice(row_slice: slice) -> pa.Array:
            pairs = zip(texts[row_slice].to_pylist(), boundaries[row_slice].to_pylist())
            return pa.array(
                [
                    _remove_repeated_spans(text, bounds or [], repeats.min_bytes)
                    for text, bounds in pairs
                ],
                _DEDUP_RESULT_TYPE,
            )

        return pa.concat_arrays(
            list(
                map(
                    process_slice,
                    slices_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES),
                )
            )
        )

    result = remove_spans(coalesce("row.text", lit("")).cast("binary"), "edges")
    return unnest_columns(
        nested.join(unique_ranges, _DOCUMENT_KEY, "left").withColumn("cut", result),
        removed_spans=col("cut.spans"),
        kept_bytes=col("cut.kept"),
        kept_text=make_valid_utf8(col("cut.kept").cast("string")),
    )


def _find_unique_suffixes(texts: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Return each document's ``edges``: the alternating start and stop offsets of its ranges of unique suffixes."""
    boundaries = array("start", "stop").alias("edges")
    with working_tables(texts.sparkSession, "substring-dedup") as materialize:
        anchors = (
            _runs(texts, repeats)
            .groupBy("anchor")
            .agg(
                count("*").alias("runs"),
                *_any_value_aggregates(*_SUFFIX_RANGE_SCHEMA.names),
            )
        )
        singletons = materialize(
            _collect_range_boundaries(
                anchors.where(col("runs") == 1).select(*_DOCUMENT_KEY, boundaries)
            )
        )

        pieces = _split_hot_anchors(
            _extract_pieces(texts.join(singletons, _DOCUMENT_KEY, "left"), repeats),
            repeats,
            materialize,
        )
        num_blocks = pieces.count() // repeats.pieces_per_block + 1
        tiled = pieces.withColumn(
            "tile", struct(pmod("anchor", lit(num_blocks)).alias("block"))
        )
        unique_ranges = map_tiles(
            tiled,
            functools.partial(_find_unique_ranges_in_block, repeats=repeats),
            _SUFFIX_RANGE_SCHEMA,
        )
        return cut_lineage(
            _collect_range_boundaries(
                singletons.union(
                    materialize(unique_ranges.select(*_DOCUMENT_KEY, boundaries))
                )
            )
        )


def _any_value_aggregates(*column_names: str) -> list[Column]:
    """Build ``any_value`` aggregates. Their results are only used for single-row groups."""
    return [any_value(name).alias(name) for name in column_names]


def _collect_range_boundaries(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges, merging adjacent ones by dropping their shared boundary."""

    @arrow_udf("array<long>")
    def drop_shared_boundaries(boundary_lists: pa.Array) -> pa.Array:
        value_counts = (
            np.unique(boundaries.values.to_numpy(), return_counts=True)
            for boundaries in boundary_lists
        )
        return pa.array(
            [boundaries[counts == 1] for boundaries, counts in value_counts],
            pa.list_(pa.int64()),
        )

    grouped = ranges.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY)
    return grouped.agg(
        drop_shared_boundaries(flatten(collect_list("edges"))).alias("edges")
    )


def _iter_anchored_runs(
    text: bytes, repeats: SubstringDedupConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, the starts, stops, anchor positions and anchor hashes of runs of suffixes sharing an anchor."""
    min_bytes = repeats.min_bytes
    anchor_bytes = repeats.anchor_bytes
    for offset in range(0, len(text) - min_bytes + 1, _SUFFIXES_PER_CHUNK):
        chunk = text[offset : offset + _SUFFIXES_PER_CHUNK + min_bytes - 1]
        width = min(8, anchor_bytes)
        hashes = mix64(
            np.ndarray(len(chunk) - width + 1, f"<u{width}", chunk, strides=1).astype(
                np.uint64
            )
        )
        while width < anchor_bytes:
            hashes = hashes[:-width] * (GOLDEN_RATIO_64 + width) + hashes[width:]
            width = 2 * width

        # Pack the position into the low bits so that the sliding-window minimum breaks ties by leftmost position.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        while step := min(window_size, min_bytes - anchor_bytes + 1 - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        boundaries = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
        )
        positions = (minima[boundaries[:-1]] & _POSITION_MASK).view(np.int64)
        yield offset + boundaries[:-1], offset + boundaries[
            1:
        ], offset + positions, hashes[positions].view(np.int64)


def _runs(texts: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Return one row per run of suffixes, with its document key and ``anchor`` hash but without its text."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            (
                np.full(len(starts), doc_id),
                np.full(len(starts), version),
                starts,
                stops,
                anchors,
            )
            for doc_id, version, text in iter_row_tuples(batches)
            for starts, stops, _, anchors in _iter_anchored_runs(text, repeats)
        )
        for chunk_batch in itertools.batched(chunks, _CHUNKS_PER_BATCH):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*chunk_batch)], _RUN_SCHEMA
            )

    return texts.mapInArrow(process_partition, from_arrow_schema(_RUN_SCHEMA))


def _extract_pieces(texts: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Extract the text and anchor offset of each run outside its document's known unique ranges (``edges``)."""

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, version, text, boundaries in iter_row_tuples(batches):
            unique_boundaries = np.array(boundaries or [], np.int64)
            for starts, stops, positions, _ in _iter_anchored_runs(text, repeats):
                is_candidate = (
                    np.searchsorted(unique_boundaries, starts, "right") % 2 == 0
                )
                for start, stop, anchor_pos in zip(
                    *(
                        column[is_candidate].tolist()
                        for column in (starts, stops, positions)
                    )
                ):
                    yield doc_id, version, start, anchor_pos - start, text[
                        start : stop + repeats.min_bytes - 1
                    ]

    all_unique = col("edges").eqNullSafe(
        array(lit(0), length("content") - repeats.min_bytes + 1)
    )
    pieces = texts.where(~all_unique).mapInArrow(
        lambda batches: to_batches(iter_pieces(batches), _PIECE_SCHEMA),
        from_arrow_schema(_PIECE_SCHEMA),
    )
    return pieces.withColumn("copies", lit(1))


def _split_hot_anchors(
    pieces: DataFrame, repeats: SubstringDedupConfig, materialize: Materializer
) -> DataFrame:
    """Deduplicate pieces, counting their ``copies``, and split them until no ``anchor`` exceeds ``pieces_per_anchor``."""
    finalized, anchor_bytes = [], repeats.anchor_bytes
    while True:
        deduplicated = pieces.groupBy("piece", "anchor_at").agg(
            F.sum("copies").alias("copies"),
            *_any_value_aggregates(*_DOCUMENT_KEY, "start"),
        )
        anchor = substring("piece", col("anchor_at").cast("int") + 1, anchor_bytes)
        pieces = materialize(deduplicated.withColumn("anchor", xxhash64(anchor)))
        hot_anchors = materialize(
            pieces.groupBy("anchor")
            .count()
            .where(col("count") > repeats.pieces_per_anchor)
        )
        if anchor_bytes == repeats.min_bytes or hot_anchors.isEmpty():
            return functools.reduce(DataFrame.union, finalized, pieces)
        finalized.append(
            pieces.join(hot_anchors, "anchor", "anti").select(pieces.columns)
        )
        bin_width = math.ceil((repeats.min_bytes - anchor_bytes + 1) / _WIDENING_FANOUT)
        pieces = _split_by_anchor_distance(
            pieces.join(hot_anchors, "anchor", "semi"), bin_width, repeats.min_bytes
        )
        anchor_bytes = repeats.min_bytes - bin_width + 1


def _split_by_anchor_distance(
    pieces: DataFrame, bin_width: int, min_bytes: int
) -> DataFrame:
    """Split each piece's suffixes into bins of ``bin_width`` by their distance from the anchor.

    A bin's new anchor is the overlap of the first ``min_bytes`` bytes of all its suffixes. Matching suffixes are the
    same distance from the old anchor, so they get the same new one.
    """
    anchor_at = col("anchor_at")
    last_suffix = length("piece") - min_bytes
    binned = pieces.withColumn(
        "anchor_at", explode(sequence(anchor_at, lit(0), lit(-bin_width)))
    )
    first = greatest(anchor_at - bin_width + 1, lit(0))
    last = least(anchor_at, last_suffix)
    return binned.where(first <= last).withColumns(
        {
            "piece": substring(
                "piece", first.cast("int") + 1, (last - first).cast("int") + min_bytes
            ),
            "start": col("start") + first,
            "anchor_at": anchor_at - first,
        }
    )


def _find_unique_ranges_in_block(
    block: pa.Table, repeats: SubstringDedupConfig
) -> list[tuple]:
    """Return the ranges of unique suffixes in a block.

    A suffix is unique if its piece occurs once and its first ``min_bytes`` bytes match neither suffix-array neighbour.
    """
    block = block.filter(
        pc.is_in(block["anchor"], block["anchor"].filter(pc.equal(block["copies"], 1)))
    )
    if not len(block):
        return []
    sizes = pc.binary_length(block["piece"]).to_numpy().astype(np.int64)
    is_single_copy = block["copies"].to_numpy() == 1
    offsets = np.cumsum(sizes) - sizes
    suffix_counts = sizes - repeats.min_bytes + 1
    is_unique = np.zeros(sizes.sum(), bool)
    is_unique[
        concatenated_ranges(offsets[is_single_copy], suffix_counts[is_single_copy])
    ] = True

    sorter = SuffixSorter(b"".join(block["piece"].to_pylist()))
    suffixes = offsets[:0]
    for bucket in sorter.sorted_buckets(
        concatenated_ranges(offsets, suffix_counts), repeats.suffixes_per_bucket
    ):
        suffixes = np.concatenate([suffixes[-1:], bucket])
        prefixes = sorter.prefixes(repeats.min_bytes)[suffixes]
        matches = np.flatnonzero(prefixes[1:] == prefixes[:-1])
        is_unique[suffixes[matches]] = is_unique[suffixes[matches + 1]] = False

    starts, stops = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = block["start"].to_numpy()[piece_idx] - offsets[piece_idx]
    columns = (
        block["id"].to_numpy()[piece_idx],
        block["version"].to_numpy()[piece_idx],
        starts + shift,
        stops + shift,
    )
    return list(zip(*(column.tolist() for column in columns)))


def _remove_repeated_spans(
    text: bytes, unique_boundaries: list[int], min_bytes: int
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the first ``min_bytes`` bytes of each repeated suffix; return the remaining bytes and the removed spans."""
    removed_boundaries: list[int] = []
    for start, stop in itertools.batched(
        [0, *unique_boundaries, len(text) - min_bytes + 1], 2
    ):
        if start < stop:
            if removed_boundaries and start <= removed_boundaries[-1]:
                removed_boundaries[-1] = stop + min_bytes - 1
            else:
                removed_boundaries += start, stop + min_bytes - 1
    kept_bytes = b"".join(
        text[start:stop]
        for start, stop in itertools.batched([0, *removed_boundaries, len(text)], 2)
    )
    return kept_bytes, list(itertools.batched(removed_boundaries, 2))
