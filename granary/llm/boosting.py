"""Gradient boosting over counted value combinations, applied as Spark columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Cell:
    """``yes`` and ``no`` rows that share these whole-number features."""
    features: tuple[int, ...]
    yes: float
    no: float


@dataclass(frozen=True)
class Tree:
    """Goes right where ``feature`` exceeds ``limit``; a leaf has a ``value`` only."""
    value: float
    feature: int = -1
    limit: int = 0
    left: Tree | None = None
    right: Tree | None = None

    def score(self, features: Sequence[int]) -> float:
        if self.left is None or self.right is None:
            return self.value
        return (self.right if features[self.feature] > self.limit else self.left).score(features)

    def column(self, feature: Callable[[int], Column]) -> Column:
        if self.left is None or self.right is None:
            return F.lit(self.value)
        return (F.when(feature(self.feature) > self.limit, self.right.column(feature))
                .otherwise(self.left.column(feature)))


def _tree(rows: list[tuple[Cell, float, float]], depth: int) -> Tree:
    """Fit the gradients of ``rows`` (cell, gradient, curvature)."""
    g, h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    leaf, best = Tree(g / (h + 1)), (1e-6, -1, 0)
    for feature in range(len(rows[0][0].features)) if depth else ():
        sums: dict[int, list[float]] = {}
        for cell, a, b in rows:
            at = sums.setdefault(cell.features[feature], [0.0, 0.0])
            at[0] += a
            at[1] += b
        left_g = left_h = 0.0
        for value in sorted(sums)[:-1]:
            left_g, left_h = left_g + sums[value][0], left_h + sums[value][1]
            gain = (left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g * g / (h + 1))
            best = max(best, (gain, feature, value))
    if best[1] < 0:
        return leaf
    _, feature, limit = best
    sides = [[r for r in rows if (r[0].features[feature] > limit) == right] for right in (False, True)]
    return Tree(leaf.value, feature, limit, _tree(sides[0], depth - 1), _tree(sides[1], depth - 1))


def boost(cells: list[Cell], rounds: int = 20, depth: int = 3, rate: float = 0.3) -> list[Tree]:
    """Trees whose sum is the log-odds of ``yes``; the first holds the overall odds."""
    yes, no = sum(c.yes for c in cells), sum(c.no for c in cells)
    trees = [Tree(log((yes + 1) / (no + 1)))]
    scores = [trees[0].value] * len(cells)
    for _ in range(rounds if cells else 0):
        rows = []
        for cell, score in zip(cells, scores):
            p, n = 1 / (1 + exp(-score)), cell.yes + cell.no
            rows.append((cell, cell.yes - n * p, n * p * (1 - p)))
        tree = _scaled(_tree(rows, depth), rate)
        scores = [s + tree.score(c.features) for s, c in zip(scores, cells)]
        trees.append(tree)
    return trees


def _scaled(tree: Tree, rate: float) -> Tree:
    left, right = (x and _scaled(x, rate) for x in (tree.left, tree.right))
    return Tree(tree.value * rate, tree.feature, tree.limit, left, right)


def _by_score(trees: list[Tree], cells: list[Cell]) -> list[tuple[float, float, float]]:
    """(score, yes, total) from the highest score down, counts running."""
    by_score: dict[float, list[float]] = {}
    for cell in cells:
        at = by_score.setdefault(sum(t.score(cell.features) for t in trees), [0.0, 0.0])
        at[0] += cell.yes
        at[1] += cell.yes + cell.no
    out, yes, total = [], 0.0, 0.0
    for score in sorted(by_score, reverse=True):
        yes, total = yes + by_score[score][0], total + by_score[score][1]
        out.append((score, yes, total))
    return out


def threshold(trees: list[Tree], cells: list[Cell], precision: float) -> float:
    """The lowest score from which at least ``precision`` of ``cells`` are ``yes``."""
    fitting = [score for score, yes, total in _by_score(trees, cells) if yes >= precision * total]
    return min(fitting, default=float("inf")) - 1e-9


def confirmed_share(trees: list[Tree], cells: list[Cell], part: float) -> float:
    """The share of ``yes`` among the best scores that hold at least ``part`` of all ``yes``.

    Where ``no`` means unlabelled, this estimates how many of the true ones are labelled.
    """
    running = _by_score(trees, cells)
    return max((yes / total for _, yes, total in running if yes and yes >= part * running[-1][1]), default=0.0)
