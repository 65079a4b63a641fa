"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The suffixes sampled by the cover are ranked up front. The rest are sorted one bucket at a time by their first
``PERIOD`` bytes. For any two positions, some shift smaller than the period moves both to sampled positions, so
remaining ties are broken by comparing two ranks. Apart from the text, only the ranks and one bucket are in memory.
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 57
# A perfect difference set: every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])

_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_IS_SAMPLED[:, None] & _IS_SAMPLED[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts the suffixes of a text that does not contain the byte 0xFF, such as any slice of valid UTF-8.

    That byte is the end-of-text sentinel, so a suffix sorts after any longer suffix that it is a prefix of.
    """

    def __init__(self, text: bytes):
        self._size = len(text)
        self._text = text + b"\xff" * (3 * PERIOD)
        self._heads = self.prefixes(PERIOD)
        self._ranks = self._sample_ranks()

    def prefixes(self, length: int) -> np.ndarray:
        """Return a zero-copy view of the ``length`` bytes starting at each position."""
        return np.ndarray(
            len(self._text) - length + 1, f"S{length}", self._text, strides=1
        )

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of about ``bucket_size``."""
        splitters = self._sort(positions[bucket_size::bucket_size])
        chunks = np.array_split(positions, len(splitters) + 1)
        bucket_ids = np.concatenate(
            [self._bucket_of(chunk, splitters) for chunk in chunks]
        )
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(positions[bucket_ids == bucket_id])

    def _sample_ranks(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Samples with the same residue are one period apart."""
        positions = np.add.outer(
            np.arange(0, self._size + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order = self._heads[positions].argsort()
        keys = self._heads[positions[order]]
        indices = np.arange(len(order))
        ranks = np.empty_like(order)
        stride = len(DIFFERENCE_COVER)
        while True:
            run_starts, is_tied = _find_ties(keys)
            ranks[order] = indices[run_starts]
            order, indices = order[is_tied], indices[is_tied]
            if not len(order):
                return ranks
            shifted = order + stride
            keys = ranks[order] << 32 | np.where(
                shifted < len(ranks), ranks.take(shifted, mode="clip"), shifted
            )
            permutation = keys.argsort()
            order = order[permutation]
            keys = keys[permutation]
            stride = 2 * stride

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each."""
        shift = _SHIFTS[left % PERIOD, right % PERIOD]
        return np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))

    def _rank_at(self, sampled_positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(sampled_positions, PERIOD)
        return self._ranks[periods * len(DIFFERENCE_COVER) + _COVER_INDEX[residues]]

    def _bucket_of(self, positions: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket index: the number of splitters that sort before it."""
        prefixes = self._heads[positions]
        low, high = (
            np.searchsorted(self._heads[splitters], prefixes, side)
            for side in ("left", "right")
        )
        while len(tied := np.flatnonzero(low < high)):
            mid = (low[tied] + high[tied]) // 2
            is_greater = self._compare_tied(positions[tied], splitters[mid]) > 0
            low[tied], high[tied] = np.where(is_greater, mid + 1, low[tied]), np.where(
                is_greater, high[tied], mid
            )
        return low.astype(np.min_scalar_type(len(splitters)))

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first ``PERIOD`` bytes, then break ties by vectorized quicksort on the sample ranks."""
        positions = positions[self._heads[positions].argsort()]
        keys = self._heads[positions]
        indices = np.arange(len(positions))
        while True:
            run_starts, is_tied = _find_ties(keys)
            if not is_tied.any():
                return positions
            midpoints = run_starts + np.bincount(run_starts)[run_starts] // 2
            pivots = positions[indices[midpoints[is_tied]]]
            indices = indices[is_tied]
            keys = 3 * run_starts[is_tied] + self._compare_tied(
                positions[indices], pivots
            )
            permutation = keys.argsort(kind="stable")
            positions[indices], keys = (
                positions[indices[permutation]],
                keys[permutation],
            )


def _find_ties(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted keys, return the index of its first occurrence and whether it is duplicated."""
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.arange(len(keys)) * is_run_start[:-1]), ~(
        is_run_start[:-1] & is_run_start[1:]
    )
