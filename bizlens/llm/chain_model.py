"""A linear-chain conditional random field with two labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """``weights`` favour label 1 for each feature; ``steps[a][b]`` scores label b after label a, ``start`` the first label."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]
    start: tuple[float, float]

    def decode(self, chain: list[list[str]]) -> list[int]:
        """The most probable labels of a sequence, each element given by its features (Viterbi)."""
        weight, ((s00, s01), (s10, s11)) = self.weights.get, self.steps
        back: list[tuple[int, int]] = []
        zero, one = self.start
        for at, features in enumerate(chain):
            gain = sum(weight(f, 0.0) for f in features)
            if at:
                to_zero, to_one = zero + s00 < one + s10, zero + s01 < one + s11
                back.append((int(to_zero), int(to_one)))
                zero, one = max(zero + s00, one + s10), max(zero + s01, one + s11)
            one += gain
        labels = [int(one > zero)] if chain else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit_chain(chains: list[list[list[str]]], labels: list[list[int]], rounds: int = 300, decay: float = 1e-4) -> ChainModel:
    """Fits weights by the likelihood of whole sequences, by gradient steps of adaptive size."""
    names = sorted({f for chain in chains for features in chain for f in features})
    number = {f: i for i, f in enumerate(names)}
    longest = max(map(len, chains), default=0)
    # Few sets of features are different, so sums run over those.
    kinds: dict[tuple[int, ...], int] = {}
    kind = np.zeros((len(chains), longest), np.int64)
    real = np.zeros((len(chains), longest))
    truth = np.zeros((len(chains), longest), np.int64)
    for i, chain in enumerate(chains):
        real[i, : len(chain)] = 1
        truth[i, : len(chain)] = labels[i]
        for at, features in enumerate(chain):
            kind[i, at] = kinds.setdefault(tuple(sorted({number[f] for f in features})), len(kinds))
    seen = np.zeros((len(kinds), len(names)))
    for numbers, row in kinds.items():
        seen[row, numbers] = 1
    both = real[:, 1:] * real[:, :-1]
    pairs = np.array([[(both * (truth[:, :-1] == a) * (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    first = np.array([(truth[:, 0] == a).sum() for a in (0, 1)]) if longest else np.zeros(2)

    params = np.zeros(len(names) + 6)
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        weights, steps, start = params[:-6], params[-6:-2].reshape(2, 2), params[-2:]
        ones, expected, begun = _marginals((seen @ weights)[kind], real, np.exp(steps), np.exp(start))
        missed = np.bincount(kind.ravel(), ((truth - ones) * real).ravel(), len(kinds))
        gradient = np.concatenate((missed @ seen, (pairs - expected).ravel(), first - begun))
        gradient = gradient / max(len(chains), 1) - decay * params
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        params = params + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    steps = params[-6:-2].reshape(2, 2).tolist()
    return ChainModel(dict(zip(names, params[:-6].tolist())), (tuple(steps[0]), tuple(steps[1])), tuple(params[-2:].tolist()))


def _marginals(gains: np.ndarray, real: np.ndarray, steps: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of label 1, expected numbers of label pairs and of first labels, given the current weights."""
    count, longest = gains.shape
    top = np.maximum(gains, 0)
    emit = np.stack((np.exp(-top), np.exp(gains - top)), axis=2)
    ahead = np.zeros((longest, count, 2))
    behind = np.ones((longest, count, 2))
    for at in range(longest):
        now = emit[:, at] * (start if not at else ahead[at - 1] @ steps)
        ahead[at] = now / now.sum(1, keepdims=True)
    for at in range(longest - 2, -1, -1):
        now = (emit[:, at + 1] * behind[at + 1]) @ steps.T
        # Behind a sequence's end nothing is known.
        behind[at] = np.where(real[:, at + 1, None] > 0, now / now.sum(1, keepdims=True), 1)
    each = ahead * behind
    each /= each.sum(2, keepdims=True)
    expected = np.zeros((2, 2))
    for at in range(longest - 1):
        pair = ahead[at][:, :, None] * steps * (emit[:, at + 1] * behind[at + 1])[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True) * real[:, at + 1, None, None]).sum(0)
    return each[:, :, 1].T, expected, each[0].sum(0) if longest else np.zeros(2)
