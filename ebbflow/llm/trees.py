"""Small decision trees and forests over numeric features, for labelled tables
that fit one machine. The fitted trees are plain arrays, cheap to send to tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Nodes by number: rows at most ``cut`` in ``feature`` go left, others
    right; a leaf has feature -1. ``share`` is the share of label 1."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray


def _best_cut(x: np.ndarray, y: np.ndarray, least: int) -> tuple[float, float]:
    """Lowest Gini impurity that a cut of one feature leaves, and the cut."""
    order = np.argsort(x, kind="stable")
    x, ones = x[order], np.cumsum(y[order])
    n, size = np.arange(1, len(x)), len(x)
    impure = (ones[:-1] * (1 - ones[:-1] / n)
              + (ones[-1] - ones[:-1]) * (1 - (ones[-1] - ones[:-1]) / (size - n)))
    impure[(x[1:] == x[:-1]) | (n < least) | (size - n < least)] = np.inf
    at = int(np.argmin(impure)) if len(impure) else 0
    return (float(impure[at]), (x[at] + x[at + 1]) / 2) if len(impure) else (np.inf, 0.0)


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 8, least: int = 2,
             tried: int | None = None, random: np.random.Generator | None = None) -> Tree:
    """Grow a tree; with ``tried``, each node looks at so many random features."""
    nodes: list[list[float]] = []

    def grow(rows: np.ndarray, level: int) -> int:
        here, labels = len(nodes), y[rows]
        nodes.append([-1, 0.0, 0, 0, float(labels.mean())])
        if level == depth or labels.min() == labels.max():
            return here
        columns = (range(x.shape[1]) if tried is None
                   else random.choice(x.shape[1], tried, replace=False))
        (impure, cut), column = min(
            ((_best_cut(x[rows, c], labels, least), int(c)) for c in columns))
        if impure < np.inf:
            low = x[rows, column] <= cut
            nodes[here][:2] = column, cut
            nodes[here][2] = grow(rows[low], level + 1)
            nodes[here][3] = grow(rows[~low], level + 1)
        return here

    grow(np.arange(len(y)), 0)
    kinds = (int, float, int, int, float)
    return Tree(*(np.array(c, k) for c, k in zip(zip(*nodes), kinds)))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 10,
               seed: int = 7) -> list[Tree]:
    """Trees on rows drawn with replacement, with random features at each node."""
    random = np.random.default_rng(seed)
    tried = max(1, round(x.shape[1] ** 0.5))
    draws = (random.integers(0, len(y), len(y)) for _ in range(trees))
    return [fit_tree(x[d], y[d], depth, 1, tried, random) for d in draws]


def score(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Mean share of label 1 in the leaves that each row reaches."""
    total = np.zeros(len(x))
    for tree in trees:
        at = np.zeros(len(x), int)
        while (inner := tree.feature[at] >= 0).any():
            low = x[np.arange(len(x)), tree.feature[at]] <= tree.cut[at]
            at = np.where(inner, np.where(low, tree.left[at], tree.right[at]), at)
        total += tree.share[at]
    return total / max(1, len(trees))
