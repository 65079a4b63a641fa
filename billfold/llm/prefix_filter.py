"""Prune near-duplicate candidates with prefix filtering, without dropping any similar pair.

Implements the prefix filter of Bayardo, Ma and Srikant (2007). Shingles are ordered by ascending document frequency.
The overlap of two documents is limited to the shingles from their rarest shared shingle onward. Only a document's
rarest shingles (its prefix) can therefore produce a match, and each one gives an upper bound on the matching
document's size. Documents that share only boilerplate have too many unique shingles and get an empty prefix.

Document frequencies are exact. Each batch counts its shingles locally and shuffles the partial counts, as arrays, to
the shards that aggregate them. A batch receives totals only for shingles that also occur in other batches.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from billfold.llm.shingles import hashed_shingles
from billfold.operators.groups import join_salted_summary, with_salt, collect_salts
from billfold.session import Materializer

_INT64_LIST = pa.list_(pa.int64())
_COUNTS_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "shingles": _INT64_LIST,
        "frequencies": _INT64_LIST,
    }
)
_PREFIX_SCHEMA = pa.schema(
    dict.fromkeys(["id", "component", "size", "shingle", "largest_partner"], pa.int64())
)


def prefixes(
    texts: DataFrame,
    num_batches: int,
    width: int,
    percent: int,
    materialize: Materializer,
) -> DataFrame:
    """Return one row per prefix ``shingle``, with the text's ``size`` and the maximum match size, ``largest_partner``.

    ``texts`` must have ``id``, ``text`` and the current connected ``component``. Rows are hash-partitioned into
    ``num_batches`` batches, each of which must fit in a single task's memory.
    """
    by_batch = texts.withColumn(
        "batch", pmod(xxhash64("id"), lit(num_batches))
    ).groupBy("batch")
    counts = by_batch.applyInArrow(
        lambda batch: _count_shingles(batch, num_batches, width),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    totals = materialize(
        counts.groupBy("receiver").applyInArrow(_sum_shingle_counts, counts.schema)
    )
    return by_batch.cogroup(totals.groupBy("receiver")).applyInArrow(
        functools.partial(_batch_prefixes, width=width, percent=percent),
        from_arrow_schema(_PREFIX_SCHEMA),
    )


def find_candidate_groups(prefix_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of each candidate ``group``. Every similar pair from different components shares a group.

    Members of a group's largest component have ``active`` set to false, as they need not be compared with each other.
    """
    entries = with_salt(materialize(prefix_df), "id")
    size_bounds = entries.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
        has_multiple_components(),
        collect_salts(),
    )
    within_bounds = (col("largest_partner") >= col("smallest")) & (
        col("size") <= col("largest")
    )
    candidates = join_salted_summary(
        entries, size_bounds.where("divided"), ["shingle"]
    ).where(within_bounds)

    # Group shingles by their minimum document ID, so a cluster of similar documents is not compared once per shingle.
    entries = with_salt(
        materialize(candidates.select("shingle", "id", "component", "size")), "id"
    )
    shingle_groups = entries.groupBy("shingle").agg(
        F.min("id").alias("group"), has_multiple_components(), collect_salts()
    )
    grouped = join_salted_summary(entries, shingle_groups.where("divided"), ["shingle"])
    members = with_salt(
        materialize(grouped.select("group", "id", "component", "size").distinct()), "id"
    )

    component_sizes = members.groupBy("group", "component").count()
    largest_components = component_sizes.groupBy("group").agg(
        max_by("component", struct("count", "component")).alias("largest")
    )
    groups = (
        members.groupBy("group").agg(collect_salts()).join(largest_components, "group")
    )
    is_active = (col("component") != col("largest")).alias("active")
    return materialize(
        join_salted_summary(members, groups, ["group"]).select(
            "group", "id", "component", "size", is_active
        )
    )


def has_multiple_components() -> Column:
    """Return an aggregate, aliased ``divided``, that is true when the rows span more than one ``component``."""
    return (F.min("component") < F.max("component")).alias("divided")


def _count_shingles(batch: pa.Table, num_shards: int, width: int) -> pa.Table:
    """Compute each shingle's document frequency within a batch, keyed by the shingle's shard."""
    shingles, frequencies = np.unique(
        np.concatenate(_shingle_sets(batch, width)), return_counts=True
    )
    return _group_by_receiver(
        batch["batch"][0], shingles % num_shards, shingles, frequencies
    )


def _sum_shingle_counts(shard: pa.Table) -> pa.Table:
    """Sum a shard's partial counts and route each total to the batches whose local count is lower."""
    frequencies = _flatten(shard["frequencies"])
    shingles = _flatten(shard["shingles"])
    senders = np.repeat(
        shard["sender"].to_numpy(), pc.list_value_length(shard["shingles"]).to_numpy()
    )
    _, inverse_indices = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse_indices, frequencies).astype(np.int64)[inverse_indices]
    needs_update = totals > frequencies
    return _group_by_receiver(
        shard["receiver"][0],
        senders[needs_update],
        shingles[needs_update],
        totals[needs_update],
    )


def _batch_prefixes(
    batch: pa.Table, totals: pa.Table, *, width: int, percent: int
) -> pa.Table:
    shingle_sets = _shingle_sets(batch, width)
    shingles, frequencies = np.unique(np.concatenate(shingle_sets), return_counts=True)
    frequencies[shingles.searchsorted(_flatten(totals["shingles"]))] = _flatten(
        totals["frequencies"]
    )

    rows = []
    for doc_id, component, doc_shingles in zip(
        batch["id"].to_pylist(), batch["component"].to_pylist(), shingle_sets
    ):
        doc_frequencies = frequencies[shingles.searchsorted(doc_shingles)]
        shared_by_freq_desc = doc_shingles[
            np.lexsort([doc_shingles, -doc_frequencies])
        ][: np.count_nonzero(doc_frequencies > 1)]
        max_overlap = np.arange(1, len(shared_by_freq_desc) + 1)
        max_match_size = max_overlap * (100 + percent) // percent - len(doc_shingles)
        columns = np.broadcast_arrays(
            doc_id, component, len(doc_shingles), shared_by_freq_desc, max_match_size
        )
        rows.append(
            np.stack(columns)[:, 100 * max_match_size >= percent * len(doc_shingles)]
        )
    return pa.table(list(np.ascontiguousarray(np.hstack(rows))), _PREFIX_SCHEMA)


def _shingle_sets(batch: pa.Table, width: int) -> list[np.ndarray]:
    return [
        doc_shingles.view(np.int64)
        for doc_shingles in hashed_shingles(batch["text"].combine_chunks(), width)
    ]


def _group_by_receiver(
    sender: pa.Scalar,
    receivers: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
) -> pa.Table:
    """Return one row per receiver, with its shingles and their frequencies as list columns."""
    order = receivers.argsort()
    unique_receivers, starts = np.unique(receivers[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_columns = (
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (shingles, frequencies)
    )
    return pa.table(
        [pa.repeat(sender, len(unique_receivers)), unique_receivers, *list_columns],
        _COUNTS_SCHEMA,
    )


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
