"""Word shingles and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017).

Texts are split on ASCII whitespace, and A-Z is lowercased. A text's shingles are its n-grams of ``width`` words.
A shorter text yields a single shingle, and a text without words yields none.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from billfold.llm.batches import concatenated_ranges
from billfold.llm.hashing import GOLDEN_RATIO_64, mix64, row_hashes

# A sketch value is its round number followed by this many random bits; the remaining hash bits select the bin.
_FRACTION_BITS = 40
_EMPTY = np.iinfo(np.uint64).max


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes that are stable across tasks."""

    def hash_words(words: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
            np.uint64,
        )

    return _shingle_sets(texts, width, hash_words, row_hashes)


def numbered_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free integer ids, comparable only within this call."""

    def assign_shingle_ids(shingles: np.ndarray) -> np.ndarray:
        packed = pa.Array.from_buffers(
            pa.binary(4 * width),
            len(shingles),
            [None, pa.py_buffer(shingles.tobytes())],
        )
        return packed.dictionary_encode().indices.to_numpy()

    return _shingle_sets(
        texts,
        width,
        lambda words: np.arange(1, len(words) + 1, dtype=np.int32),
        assign_shingle_ids,
    )


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set of hashes.

    The probability that two sketches agree in a coordinate equals the Jaccard similarity of their sets.

    In each of the first ``size`` rounds, every element is hashed to a random bin with a value larger than any from an
    earlier round, and each bin keeps its minimum. Round ``size + i`` assigns all elements to bin ``i``, so no bin
    stays empty. Once all bins are filled, later rounds cannot change the sketch and are skipped.
    """
    sketch = np.full(size, _EMPTY)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(elements))
    for first_round in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            first_round, min(first_round + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_RATIO_64)
        bins = np.where(
            rounds < size,
            (hashes >> _FRACTION_BITS) * size >> (64 - _FRACTION_BITS),
            rounds % size,
        )
        values = rounds << _FRACTION_BITS | hashes & ((1 << _FRACTION_BITS) - 1)
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() < _EMPTY:
            break
    return sketch


def _shingle_sets(
    texts: pa.Array,
    width: int,
    encode_words: Callable[[pa.Array], np.ndarray],
    encode_shingles: Callable[[np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
        minlength=len(texts),
    )

    # Zero-pad after each text so that one with fewer than ``width`` words still forms a full shingle.
    starts = np.cumsum(word_counts + width) - (word_counts + width)
    word_codes = encode_words(words.dictionary)
    padded = np.zeros((word_counts + width).sum(), word_codes.dtype)
    padded[concatenated_ranges(starts, word_counts)] = word_codes[
        words.indices.to_numpy()
    ]
    shingles = encode_shingles(sliding_window_view(padded, width))
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [_distinct(shingles[start:stop]) for start, stop in zip(starts, stops)]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
