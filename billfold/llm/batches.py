"""Helpers for iterating over Arrow batches within a task using bounded memory."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CONVERSION_CHUNK_ROWS = 256
_ROWS_PER_BATCH = 10_000


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``max_size`` by at most the size of its last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split an array of non-null strings into consecutive slices of about ``max_bytes`` bytes."""
    return (
        texts[row_slice]
        for row_slice in slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def concatenated_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all batches as Python tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_CHUNK_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _CONVERSION_CHUNK_ROWS).columns
                )
            )


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert Python tuples to Arrow record batches."""
    for chunk in itertools.batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per value of the struct column ``key``. The partition must already be sorted by ``key``."""
    for _, group_runs in itertools.groupby(
        _runs(batches, key), lambda run: run[key][0].as_py()
    ):
        yield pa.Table.from_batches(list(group_runs))


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(field[1:], field[:-1]).to_numpy(False)
            for field in batch[key].flatten()
        ]
        boundaries = [
            0,
            *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist(),
            len(batch),
        ]
        yield from (batch[start:stop] for start, stop in itertools.pairwise(boundaries))
