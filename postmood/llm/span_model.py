"""A semi-Markov conditional random field: it scores whole spans, not single tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Most tokens in one entity.
LONGEST = 16
_NEVER = -1e30


@dataclass(frozen=True)
class Passage:
    """Tokens 0 to ``size`` - 1 and the spans that may be entities.

    A span is its first token, its number of tokens and its features.
    ``labels`` has each span's true label, or -1 if it is no entity."""

    size: int
    spans: list[tuple[int, int, tuple[bool, ...]]]
    labels: list[int] | None = None


class SpanModel:
    """Weights of each feature for each label, and of an entity directly after
    another.  Tokens outside of entities weigh nothing."""

    def __init__(self, weights: np.ndarray, following: float):
        self.weights, self.following = weights, following
        self.told: dict[tuple[bool, ...], tuple[int, float]] = {}

    def _label(self, features: tuple[bool, ...]) -> tuple[int, float]:
        """The likeliest label of a span and its score."""
        scores = np.array(features, dtype=float) @ self.weights
        self.told[features] = told = (int(scores.argmax()), float(scores.max()))
        return told

    def best(self, passage: Passage) -> list[tuple[int, int, int]]:
        """The likeliest entities (first token, tokens, label), none overlapping.

        Dynamic programming over token places; each entity has a bounded length,
        so the time grows with the passage's length."""
        if not passage.spans:
            return []
        ending: list[list[tuple[int, int, float]]] = [[] for _ in range(passage.size + 1)]
        for at, length, features in passage.spans:
            label, score = self.told.get(features) or self._label(features)
            if score + 2 * max(0.0, self.following) > 0:
                ending[at + length].append((at, label, score))
        # Best totals up to each place: the last token in no entity, or an entity's end.
        free, taken = [0.0], [_NEVER]
        chosen: list[tuple[int, int] | None] = [None]
        for place in range(1, passage.size + 1):
            free.append(max(free[-1], taken[-1]))
            most, pick = _NEVER, None
            for at, label, score in ending[place]:
                total = score + max(free[at], taken[at] + self.following)
                if total > most:
                    most, pick = total, (at, label)
            taken.append(most)
            chosen.append(pick)
        found, place, inside = [], passage.size, taken[-1] > free[-1]
        while place > 0:
            if inside:
                at, label = chosen[place]
                found.append((at, place - at, label))
                inside, place = taken[at] + self.following > free[at], at
            else:
                inside, place = taken[place - 1] > free[place - 1], place - 1
        return found[::-1]


def learn_spans(passages: list[Passage], labels: int, steps: int = 150, rate: float = 0.2, decay: float = 0.02) -> SpanModel:
    """Fit a model to labelled passages by maximum likelihood.

    The likelihood of the true segmentation is taken among all segmentations,
    which a forward and a backward pass add up for all passages at once."""
    spans = [(k, at, length - 1, x, y) for k, p in enumerate(passages) for (at, length, x), y in zip(p.spans, p.labels)]
    row, at, last = (np.array([s[i] for s in spans]) for i in range(3))
    x = np.array([s[3] for s in spans], dtype=float)
    truth = np.array([[y == k for k in range(labels)] for *_, y in spans], dtype=float)
    ends = {(k, a + n + 1) for k, a, n, _, y in spans if y >= 0}
    touching = sum((k, a) in ends for k, a, _, _, y in spans if y >= 0)
    n, size = len(passages), max(p.size for p in passages)
    weights = np.zeros(x.shape[1] * labels + 1)
    speed, power = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        following = weights[-1]
        scores = x @ weights[:-1].reshape(-1, labels)
        total = np.logaddexp.reduce(scores, axis=1)
        table = np.full((n, size, LONGEST), _NEVER)
        table[row, at, last] = total
        free, taken, begun = (np.full((n, size + 1), _NEVER) for _ in range(3))
        free[:, 0] = 0
        for j in range(size + 1):
            if j:
                first = np.arange(max(0, j - LONGEST), j)
                taken[:, j] = np.logaddexp.reduce(begun[:, first] + table[:, first, j - 1 - first], axis=1)
                free[:, j] = np.logaddexp(free[:, j - 1], taken[:, j - 1])
            begun[:, j] = np.logaddexp(free[:, j], taken[:, j] + following)
        all_ways = np.logaddexp(free[:, size], taken[:, size])
        after_free, after_taken = np.zeros((n, size + 1)), np.zeros((n, size + 1))
        for j in range(size - 1, -1, -1):
            width = min(LONGEST, size - j)
            ahead = np.logaddexp.reduce(table[:, j, :width] + after_taken[:, j + 1 : j + 1 + width], axis=1)
            after_free[:, j] = np.logaddexp(after_free[:, j + 1], ahead)
            after_taken[:, j] = np.logaddexp(after_free[:, j + 1], following + ahead)
        rest = total + after_taken[row, at + last + 1] - all_ways[row]
        expected = np.exp(begun[row, at] + rest)[:, None] * np.exp(scores - total[:, None])
        pull = np.append((x.T @ (expected - truth)).ravel(), np.exp(taken[row, at] + following + rest).sum() - touching) + decay * weights
        speed, power = 0.9 * speed + 0.1 * pull, 0.99 * power + 0.01 * pull**2
        weights = weights - rate * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return SpanModel(weights[:-1].reshape(-1, labels), float(weights[-1]))
