"""Deals documents to parts of equal size so that related ones meet.

A document becomes a short vector: the sum of a random direction for each of
its terms, weighted by the term's rarity in the corpus. A tree learned from a
sample splits the vectors along their main direction, in proportion to the
tokens on both sides, until each leaf is one part. The tree costs a few
kilobytes for each part, so it fits on the driver and is sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DIRECTIONS = 64
#: Weight of a document's own random number beside its content; it splits groups of equal texts that outgrow a part.
OWN = 1e-3


class Vectors:
    """Vectors of tokenised documents, given how many of `total` documents hold each term."""

    def __init__(self, holders: np.ndarray, total: int):
        rarity = np.log((total + 1) / (holders + 0.5)).clip(0)
        # A term that a single sampled document holds brings nothing together.
        rarity[holders < 2] = 0
        self.table = np.random.default_rng(1).standard_normal((len(holders), DIRECTIONS), np.float32) * rarity[:, None].astype(np.float32)

    def of(self, ids: np.ndarray, own: int) -> np.ndarray:
        """The vector of one document; `own` is a 32-bit hash that tells it from documents with the same text."""
        terms, times = np.unique(ids, return_counts=True)
        out = np.zeros(DIRECTIONS + 1, np.float32)
        inside = terms < len(self.table)
        out[:-1] = (times / (times + 1.2)).astype(np.float32)[inside] @ self.table[terms[inside]]
        out /= max(float(np.linalg.norm(out)), 1e-9)
        out[-1] = OWN * own / 2**32
        return out


@dataclass
class ContentTree:
    """Inner nodes have a direction, a limit and two children; a child below 0 is the part -child - 1."""

    directions: list[np.ndarray] = field(default_factory=list)
    limits: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    @classmethod
    def learn(cls, vectors: np.ndarray, tokens: np.ndarray, parts: int) -> ContentTree:
        tree = cls()
        waiting = [(np.arange(len(vectors)), 0, parts, None)]
        while waiting:
            rows, first, count, above = waiting.pop()
            if count > 1:
                direction, limit, left = _split(vectors[rows], tokens[rows], count)
                node = len(tree.limits)
                tree.directions.append(direction)
                tree.limits.append(limit)
                tree.children.append([0, 0])
                low = vectors[rows] @ direction < limit
                waiting += [(rows[low], first, left, (node, 0)), (rows[~low], first + left, count - left, (node, 1))]
            else:
                node = -first - 1
            if above:
                tree.children[above[0]][above[1]] = node
        return tree

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """The part of each vector."""
        at = np.full(len(vectors), 0 if self.limits else -1)
        directions, limits, children = map(np.array, (self.directions, self.limits, self.children))
        while len(inner := np.flatnonzero(at >= 0)):
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], directions[node]) >= limits[node]
            at[inner] = children[node, side.astype(int)]
        return -at - 1


def _split(vectors: np.ndarray, tokens: np.ndarray, parts: int) -> tuple[np.ndarray, float, int]:
    """A direction, the limit on it, and how many of the parts lie below the limit."""
    direction = np.zeros(DIRECTIONS + 1, np.float32)
    direction[-1] = 1
    if len(vectors) < 2:
        return direction, OWN / 2, parts // 2
    centred = vectors[:, :-1] - vectors[:, :-1].mean(0)
    spread, axes = np.linalg.eigh(centred.T @ centred)
    if spread[-1] > 1e-6 * len(vectors):
        direction[:-1] = axes[:, -1]
    at = vectors @ direction
    order = np.argsort(at, kind="stable")
    at, share = at[order], np.cumsum(tokens[order]) / tokens.sum()
    # Of the even cuts near the middle, the one where the fewest documents are.
    near = max(1, len(at) // 50)
    best = (-1.0, 0.0, 0)
    for left in range(max(1, parts // 3), max(1, parts // 3, parts - parts // 3 - 1) + 1):
        i = min(max(int(np.searchsorted(share, left / parts)) + 1, 1), len(at) - 1)
        gap = float(at[min(i + near, len(at)) - 1] - at[max(i - near, 0)])
        best = max(best, (gap, float(at[i - 1] + at[i]) / 2, left))
    return direction, best[1], best[2]
