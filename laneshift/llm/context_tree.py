"""Score texts with a byte model that mixes contexts of all lengths.

Context-tree weighting: a byte is eight binary decisions, and each decision has
a tree of contexts, the preceding bytes. Every context estimates the decision
from its own counts (Krichevsky-Trofimov), and the weight of a context against
its refinements follows from how well either explains the training texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Preceding bytes that a context has at most.
DEPTH = 5
BITS = np.arange(8)


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log Gamma(n + 1/2) for whole n >= 0."""
    small = np.append(0, np.cumsum(np.log(np.arange(64) + 0.5))) + 0.5 * np.log(np.pi)
    x = np.maximum(n, 64) + 0.5
    large = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n < 64, small[np.minimum(n, 63).astype(int)], large)


def _log_gamma(n: np.ndarray) -> np.ndarray:
    """log Gamma(n) for whole n >= 1."""
    small = np.append(0, np.cumsum(np.log(np.arange(1, 64))))
    x = np.maximum(n, 64).astype(float)
    large = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n < 64, small[np.minimum(n, 63).astype(int) - 1], large)


def pack_contexts(data: np.ndarray, depth: int) -> np.ndarray:
    """For each byte one number: the byte lowest, then those before it, nearest first.

    ``data`` starts with ``depth`` bytes that only serve as context."""
    n = len(data) - depth
    packed = np.zeros(n, np.uint64)
    for d in range(depth, -1, -1):
        packed = (packed << np.uint64(8)) | data[depth - d : depth - d + n]
    return packed


class Level(NamedTuple):
    """What the contexts of one depth say about the eight decisions of each row."""

    seen: np.ndarray  # whether training texts made the decision there
    estimate: np.ndarray  # probability of the row's own bit, from that context alone
    weight: np.ndarray  # of this estimate against those of longer contexts


def weigh(
    keys: np.ndarray, times: np.ndarray, depths: range, refined: np.ndarray | None = None
) -> tuple[list[Level], np.ndarray]:
    """Weigh the contexts of each depth in ``depths`` against their refinements.

    ``keys`` are distinct packed contexts with the byte that follows (see
    :func:`pack_contexts`), all those of each context of the first depth, and
    ``times`` tells how often training texts have them. Contexts of the last
    depth have no refinements, unless ``refined`` gives the log likelihood of
    theirs for each row and decision. Also returns that of the first depth's.
    """
    byte = (keys & np.uint64(255)).astype(np.int64)[:, None]
    decision = (1 << BITS) - 1 + (byte >> (8 - BITS))
    one = (byte >> (7 - BITS)) & 1
    levels: list[Level] = []
    below = None  # node of each decision one depth further, and the nodes' log likelihoods
    for depth in reversed(depths):
        context = (keys >> np.uint64(8)) & np.uint64((1 << (8 * depth)) - 1)
        row = np.unique(context, return_inverse=True)[1].reshape(-1, 1)
        nodes, node = np.unique(row * 256 + decision, return_inverse=True)
        node = node.reshape(decision.shape)
        total = np.bincount(node.ravel(), np.repeat(times, 8), len(nodes))
        ones = np.bincount(node.ravel(), (times[:, None] * one).ravel(), len(nodes))
        likely = _log_gamma_half(total - ones) + _log_gamma_half(ones) - _log_gamma(total + 1) - np.log(np.pi)
        weight = np.ones(len(nodes))
        if below or refined is not None:
            finer = np.zeros(len(nodes))
            if below:
                parent = np.zeros(len(below[1]), np.int64)
                parent[below[0]] = node
                finer = np.bincount(parent, below[1], len(nodes))
            else:
                finer[node] = refined
            weight = 1 / (1 + np.exp(np.clip(finer - likely, -80, 80)))
            likely = np.logaddexp(likely, finer) - np.log(2)
            first = finer[node]
        else:
            first = np.zeros(node.shape)
        below = node, likely
        own = np.where(one, ones[node], (total - ones)[node])
        levels.append(Level(total[node] > 0, (own + 0.5) / (total[node] + 1), weight[node]))
    return levels[::-1], first


def mix(levels: list[Level], mixed: np.ndarray | float = 0.0, share: np.ndarray | float = 1.0, last: np.ndarray | float = 0.5):
    """Add up the estimates from short contexts to long ones.

    Takes and returns the probability so far, the share left to longer
    contexts and the last estimate, which stands in for contexts that training
    texts don't have.
    """
    for level in levels:
        last = np.where(level.seen, level.estimate, last)
        mixed = mixed + share * level.weight * last
        share = share * (1 - level.weight)
    return mixed, share, last
