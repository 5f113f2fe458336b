"""A linear-chain conditional random field with two labels.

Fitting maximises the likelihood of labelled sequences (forward-backward
gradients, Adam steps). A sequence is labelled as a whole by the Viterbi
algorithm, or item by item with the probabilities of the forward-backward one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Crf:
    """Label scores: ``weight`` (features x 2), ``bias`` (2) and ``step`` (from x to)."""

    weight: np.ndarray
    bias: np.ndarray
    step: np.ndarray

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest labels of one sequence (items x features); a tie takes label 1."""
        if not len(features):
            return []
        scores = (features @ self.weight + self.bias).tolist()
        (s00, s01), (s10, s11) = self.step.tolist()
        a, b = scores[0]
        back = []
        for x, y in scores[1:]:
            to0, to1 = b + s10 >= a + s00, b + s11 >= a + s01
            back.append((to0, to1))
            a, b = x + (b + s10 if to0 else a + s00), y + (b + s11 if to1 else a + s01)
        labels = [int(b >= a)]
        for came in reversed(back):
            labels.append(int(came[labels[-1]]))
        return labels[::-1]

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each item of one sequence (items x features)."""
        if not len(features):
            return np.zeros(0)
        scores = features @ self.weight + self.bias
        odds = np.exp(np.clip(scores[:, 1] - scores[:, 0], -500, 500)).tolist()  # of label 1, by the item alone
        (s00, s01), (s10, s11) = np.exp(self.step - self.step.max()).tolist()
        ahead, before = [], 1.0
        for i, odd in enumerate(odds):
            if i:
                before = (s01 + before * s11) / (s00 + before * s10)
            before = min(max(before * odd, 1e-200), 1e200)
            ahead.append(before)
        out, after = [0.0] * len(odds), 1.0
        for i in range(len(odds) - 1, -1, -1):
            both = min(ahead[i] * after, 1e300)
            out[i] = both / (1 + both)
            after = min(max(after * odds[i], 1e-200), 1e200)
            after = min(max((s10 + after * s11) / (s00 + after * s01), 1e-90), 1e90)
        return np.array(out)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(x.take(0, axis), x.take(1, axis))


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, penalty: float = 1e-3, length: int = 50) -> Crf:
    """Fit to (features, labels) pairs; sequences over ``length`` items are cut into pieces."""
    pieces = [(x[i : i + length], y[i : i + length]) for x, y in sequences for i in range(0, len(x), length)]
    if not pieces:
        return Crf(np.zeros((0, 2)), np.zeros(2), np.zeros((2, 2)))
    pieces.sort(key=lambda p: -len(p[0]))
    n, width, most = len(pieces), pieces[0][0].shape[1], len(pieces[0][0])
    x, y = np.zeros((n, most, width + 1)), np.zeros((n, most), int)
    sizes = np.array([len(p[0]) for p in pieces])
    for i, (a, b) in enumerate(pieces):
        x[i, : len(a), :-1], x[i, : len(a), -1], y[i, : len(b)] = a, 1, b
    inside = np.arange(most) < sizes[:, None]
    live = inside.sum(axis=0)  # pieces that reach each place; they are sorted by length
    gold = np.einsum("ntf,ntk->fk", x, np.eye(2)[y] * inside[..., None])
    both = inside[:, 1:]
    gold_step = np.zeros((2, 2))
    np.add.at(gold_step, (y[:, :-1][both], y[:, 1:][both]), 1)

    w, step = np.zeros((width + 1, 2)), np.zeros((2, 2))
    moments = [np.zeros_like(v) for v in (w, w, step, step)]
    items = inside.sum()
    for t in range(1, steps + 1):
        scores = x @ w
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for k in range(1, most):
            m = live[k]
            ahead[:m, k] += _log_sum(ahead[:m, k - 1, :, None] + step, 1)
        for k in range(most - 2, -1, -1):
            m = live[k + 1]
            behind[:m, k] = _log_sum(step + (scores[:m, k + 1] + behind[:m, k + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, 0] + behind[:, 0], 1)
        each = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
        pair = np.exp(
            ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        )[both].sum(axis=0)
        grads = (
            (gold - np.einsum("ntf,ntk->fk", x, each)) / items - penalty * w,
            (gold_step - pair) / items - penalty * step,
        )
        for i, (value, grad) in enumerate(zip((w, step), grads, strict=True)):
            first, second = moments[2 * i], moments[2 * i + 1]
            first += 0.1 * (grad - first)
            second += 0.001 * (grad**2 - second)
            value += 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return Crf(w[:-1], w[-1], step)
