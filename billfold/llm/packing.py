"""Bin-pack documents into training sequences using large-item matching and best-fit decreasing.

Only documents that exceed the capacity are split. At most two pieces longer than a third of the capacity fit in a
sequence, so these are paired first, greedily in descending length. The smaller pieces are then placed, longest
first, in the smallest gap that fits them.

Pieces of equal length are interchangeable, so one plan for the whole corpus is computed from the length histogram,
whose size depends only on the capacity. Each piece is then joined to its placement by length and rank.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
)

from billfold.llm.batches import concatenated_ranges, to_batches
from billfold.llm.rows import (
    nest_columns,
    sanitize_utf8,
    row_checksum,
    unnest_columns,
    hash_uniform,
)
from billfold.llm.running import assign_bucket, with_rank
from billfold.llm.tokens import Encoder
from billfold.session import cut_lineage

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class Placement(NamedTuple):
    """Assignment of equal-length ``pieces``, from ``first_rank`` on, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


_PLAN_SCHEMA = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))


def tokenize_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents that exceed ``capacity``.

    Each row has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, its ``length``, and its
    token ``ids`` as little-endian uint32. Null or empty text gives one piece containing only ``end_id``. Duplicate rows
    and duplicate or null ids each produce their own pieces. Other columns are dropped, and empty input gives an empty
    result.
    """
    encode = encoder.for_tasks(documents.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for token_ids in encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(token_ids)),
                    token_ids,
                    capacity,
                    end_id,
                )
                row_offset += len(token_ids)

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_utf8(col("text")).alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Every row must have a ``length`` from 1 to ``capacity``. Pieces of equal length are assigned in hash order, and
    duplicate rows are placed separately. Other columns pass through unless an output column has the same name, and
    empty input gives an empty result.
    """
    spark = pieces.sparkSession
    rows = cut_lineage(
        nest_columns(pieces, group=col("length").cast("long"), tie=row_checksum(pieces))
    )
    counts = dict(
        rows.groupBy(when(col("group").between(1, capacity), col("group")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = spark.createDataFrame(
        pa.Table.from_batches(
            to_batches(plan_sequences(counts, capacity), _PLAN_SCHEMA), _PLAN_SCHEMA
        )
    )

    # The plan's size depends only on the capacity, so it can be broadcast for a corpus of any size.
    ranked = with_rank(
        rows.withColumn("bucket", assign_bucket(spark, hash_uniform(0, "tie"))), ["tie"]
    )
    index = col("rank") - col("first_rank")
    join_condition = (
        (col("group") == col("length")) & (index >= 0) & (index < col("pieces"))
    )
    return unnest_columns(
        ranked.join(broadcast(plan), join_condition).withColumn("index", index),
        sequence_id=expr("first_sequence + index div per_sequence"),
        offset=col("offset") + col("index") % col("per_sequence") * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` rows into one row per sequence: ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a length histogram. It has O(capacity * log(capacity)) entries for any counts."""
    packer = _Packer(counts, capacity)
    lengths_desc = sorted(counts, reverse=True)
    large_lengths = [length for length in lengths_desc if 3 * length > capacity]
    for length in large_lengths:
        packer.match(
            length,
            [
                partner
                for partner in large_lengths
                if partner <= min(length, capacity - length)
            ],
        )
    for length in lengths_desc[len(large_lengths) :]:
        packer.best_fit(length)
    return packer.placements


class _Packer:
    """Bin packer that operates on runs of consecutive sequences with the same piece lengths and free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts = counts
        self._left = Counter(counts)
        self._capacity = capacity
        self._runs: list[tuple[int, int, int]] = []
        self._opened = 0

    def match(self, length: int, partner_lengths: list[int]) -> None:
        """Pair the large pieces of this length with the longest remaining pieces that fit."""
        for partner in partner_lengths:
            num_pairs = (
                self._left[length] // 2
                if partner == length
                else min(self._left[length], self._left[partner])
            )
            self._open(num_pairs, length, partner)
        self._open(self._left[length], length)

    def best_fit(self, length: int) -> None:
        """Place the pieces of this length in the smallest gaps that fit, opening new sequences as needed."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index == len(self._runs):
                self._open(-(-remaining // (self._capacity // length)))
            gap, first_sequence, num_sequences = self._runs.pop(best_index)
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                self._runs,
                (
                    self._put(length, per_sequence, first_sequence, num_filled, gap),
                    first_sequence,
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(
                    self._runs,
                    (gap, first_sequence + num_filled, num_sequences - num_filled),
                )

    def _open(self, num_sequences: int, *lengths: int) -> None:
        if num_sequences:
            gap = self._capacity
            for length in lengths:
                gap = self._put(length, 1, self._opened, num_sequences, gap)
            insort(self._runs, (gap, self._opened, num_sequences))
            self._opened += num_sequences

    def _put(
        self,
        length: int,
        per_sequence: int,
        first_sequence: int,
        num_sequences: int,
        gap: int,
    ) -> int:
        """Add ``per_sequence`` pieces to each of ``num_sequences`` sequences and return the remaining gap."""
        rank = self._counts[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                per_sequence * num_sequences,
                first_sequence,
                per_sequence,
                self._capacity - gap,
            )
        )
        self._left[length] -= per_sequence * num_sequences
        return gap - per_sequence * length


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
    terminated_ids = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(doc_lengths), end_id
    ).astype("<u4", copy=False)
    piece_counts = doc_lengths // capacity + 1
    doc_index = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_index = concatenated_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(capacity, doc_lengths[doc_index] + 1 - piece_index * capacity)
    offsets = np.cumulative_sum(
        lengths * _ID_BYTES, dtype=np.int32, include_initial=True
    )
    encoded = pa.Array.from_buffers(
        pa.binary(),
        len(piece_index),
        [None, pa.py_buffer(offsets), pa.py_buffer(terminated_ids)],
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        piece_index * capacity,
        lengths,
        encoded,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
