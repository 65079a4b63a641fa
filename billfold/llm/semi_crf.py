"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into entity segments and single outside (O) tokens. Its score is the sum, over all
entities, of the span's feature weights and the transition weight from the previous label. Outside tokens score zero.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18

Segment = tuple[int, int, int]
"""An entity's start token (inclusive), stop token (exclusive) and entity type."""


class Candidates(NamedTuple):
    """Candidate entity spans, each with a row of feature indices."""

    starts: np.ndarray
    stops: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """A short training sequence. All of its gold ``segments`` must be among the ``candidates``."""

    tokens: int
    candidates: Candidates
    segments: list[Segment]


class _Path(NamedTuple):
    score: float
    last: Segment | None = None
    before: "_Path | None" = None


class SemiCrf(NamedTuple):
    """Model parameters: ``weights[feature, type]`` and ``transitions[previous label, type]``. The last label is O."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Iterable[Example], num_types: int, learning_rate: float = 0.5
    ) -> "SemiCrf":
        """Maximize the conditional likelihood with one epoch of AdaGrad."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, num_types), np.float32),
            np.zeros((num_types + 1, num_types)),
        )
        accumulators = [np.full_like(params, 0.1) for params in model]
        for example in examples:
            span_grad, transition_grad = model.gradients(example)
            feature_ids, inverse = np.unique(
                example.candidates.features, return_inverse=True
            )
            feature_grad = np.zeros((len(feature_ids), num_types))
            np.add.at(feature_grad, inverse, span_grad[:, None])
            for params, acc, rows, grad in zip(
                model, accumulators, (feature_ids, ...), (feature_grad, transition_grad)
            ):
                acc[rows] += grad**2
                params[rows] += learning_rate * grad / np.sqrt(acc[rows])
        return model

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return the score of each candidate for each entity type."""
        return (
            self.weights.take(candidates.features.T, axis=0)
            .sum(axis=0)
            .astype(np.float64)
        )

    def gradients(self, example: Example) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts per (candidate, type) and per transition, using forward-backward."""
        num_tokens, (starts, stops, _), num_labels = (
            example.tokens,
            example.candidates,
            len(self.transitions),
        )
        potentials = np.zeros((num_tokens + 1, num_tokens + 1, num_labels - 1))
        exp_transitions = np.exp(self.transitions)
        potentials[starts, stops] = np.exp(self.scores(example.candidates))

        forward, backward = np.zeros((2, num_tokens + 1, num_labels))
        forward[0, -1], backward[num_tokens] = 1, 1
        incoming, outgoing = np.zeros((2, num_tokens + 1, num_labels - 1))
        for i in range(num_tokens):
            incoming[i] = forward[i] @ exp_transitions
            forward[i + 1, :-1], forward[i + 1, -1] = (
                incoming * potentials[:, i + 1]
            ).sum(0), forward[i].sum()
        for i in reversed(range(num_tokens)):
            outgoing[i] = (potentials[i] * backward[:, :-1]).sum(0)
            backward[i] = backward[i + 1, -1] + exp_transitions @ outgoing[i]

        normalizer = forward[num_tokens].sum()
        span_grad = (
            -incoming[starts]
            * potentials[starts, stops]
            * backward[stops, :-1]
            / normalizer
        )
        transition_grad = -(forward.T @ outgoing) * exp_transitions / normalizer
        type_by_stop = {stop: entity_type for _, stop, entity_type in example.segments}
        for start, stop, entity_type in example.segments:
            span_grad[(starts == start) & (stops == stop), entity_type] += 1
            transition_grad[type_by_stop.get(start, -1), entity_type] += 1
        return span_grad, transition_grad

    def decode(self, candidate_batches: Iterable[Candidates]) -> list[Segment]:
        """Return the entities of the highest-scoring labelling, choosing boundaries and types jointly.

        Candidates must arrive in ascending order of stop position.
        """
        from_outside = self.transitions[-1]
        # Prune segments that score no better than outside tokens even with the best possible transitions on both sides.
        max_gain = self.transitions.max(axis=0) + np.maximum(
            0, (self.transitions[:-1] - from_outside).max(axis=1)
        )
        best_stops = [-1]
        best_paths = [_Path(0.0)]
        paths_by_stop = defaultdict(list)
        for candidates in candidate_batches:
            scores = self.scores(candidates)
            for index, label in np.argwhere(scores + max_gain > 0).tolist():
                start, stop = int(candidates.starts[index]), int(
                    candidates.stops[index]
                )
                best_nonadjacent = best_paths[bisect_left(best_stops, start) - 1]
                options = [
                    (best_nonadjacent.score + from_outside[label], best_nonadjacent)
                ]
                options += [
                    (path.score + self.transitions[path.last[2], label], path)
                    for path in paths_by_stop[start]
                ]
                prefix_score, prefix = max(options, key=lambda option: option[0])
                paths_by_stop[stop].append(
                    path := _Path(
                        prefix_score + scores[index, label],
                        (start, stop, label),
                        prefix,
                    )
                )
                if path.score > best_paths[-1].score:
                    best_stops.append(stop)
                    best_paths.append(path)

        segments, path = [], best_paths[-1]
        while path.last:
            segments.append(path.last)
            path = path.before
        return segments[::-1]
