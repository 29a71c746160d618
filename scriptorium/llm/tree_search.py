"""Exact top-k search by inner product with two cover trees.

Queries and vectors are both indexed by a tree whose nodes cover their points
within a radius. The search walks pairs of nodes. No point of a pair can score
above the centres' product plus what the two radii allow, so a pair is pruned
when that bound is below the worst kth score of the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.vector_blocks import best_of_rows, search_blocks, usable_vectors


@dataclass
class CoverNode:
    """A centre, the radius that covers the node's points, and children unless it is a leaf."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[CoverNode] = field(default_factory=list)

    def __post_init__(self):
        self.length = float(np.linalg.norm(self.centre))


def cover_tree(x: np.ndarray, points: np.ndarray, leaf: int, most: int = 32) -> CoverNode:
    """Tree over the rows ``points`` of ``x`` with up to ``leaf`` points in a leaf.

    Children cover their points within half the radius. Where more than
    ``most`` children would be needed, the points lie too far apart to cover:
    the rest is split by distance from the centre.
    """
    centre = x[points].mean(axis=0)
    away = np.linalg.norm(x[points] - centre, axis=1)
    node = CoverNode(centre, float(away.max()), points)
    if len(points) <= leaf or node.radius == 0:
        return node
    order = np.argsort(away, kind="stable")
    rest = points[order]
    parts = []
    while len(rest) and len(parts) < most:
        near = np.linalg.norm(x[rest] - x[rest[0]], axis=1) <= node.radius / 2
        if near.sum() < len(points) / (4 * most):
            break
        parts.append(rest[near])
        rest = rest[~near]
    if len(rest):
        parts += np.array_split(rest, -(-len(rest) // leaf)) if len(rest) < len(points) or len(points) > leaf else [rest]
    node.children = [cover_tree(x, p, leaf, most) for p in parts]
    return node


def dual_tree_search(asked, asked_ids, vectors, ids, k):
    """Search of one block for ``search_blocks``: the exact ``k`` best of each query."""
    n = len(asked)
    top_score, top_at = np.full((n, k), -np.inf), np.zeros((n, k), int)
    trees = cover_tree(asked, np.arange(n), 256), cover_tree(vectors, np.arange(len(vectors)), 512)

    def bound(q: CoverNode, v: CoverNode) -> float:
        return float(q.centre @ v.centre) + q.radius * v.length + v.radius * q.length + q.radius * v.radius

    waiting = [(bound(*trees), *trees)]
    while waiting:
        limit, q, v = waiting.pop()
        # A small allowance for rounding in the bound; equal scores must be seen for their ids.
        if limit + 1e-6 * abs(limit) + 1e-6 < top_score[q.points, -1].min():
            continue
        if q.children or v.children:
            split_query = bool(q.children) and (not v.children or q.radius > v.radius)
            pairs = [(c, v) for c in q.children] if split_query else [(q, c) for c in v.children]
            waiting += sorted(((bound(*p), *p) for p in pairs), key=lambda p: p[0])
            continue
        score = asked[q.points] @ vectors[v.points].T
        score[asked_ids[q.points][:, None] == ids[v.points]] = -np.inf
        least = top_score[q.points, -1]
        if score.shape[1] > k:
            least = np.maximum(least, np.partition(score, -k, axis=1)[:, -k])
        row, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
        held, place = np.nonzero(top_score[q.points] > -np.inf)
        rows = np.r_[row, held]
        at = np.r_[v.points[column], top_at[q.points[held], place]]
        value = np.r_[score[row, column], top_score[q.points[held], place]]
        best = best_of_rows(rows, at, value, ids, k)
        rows, at, value = rows[best], at[best], value[best]
        starts = np.searchsorted(rows, rows)
        place = np.arange(len(rows)) - starts
        top_score[q.points[rows], place], top_at[q.points[rows], place] = value, at
    row, place = np.nonzero(top_score > -np.inf)
    return row, top_at[row, place], top_score[row, place].astype(np.int64)


def top_products(embeddings: DataFrame, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` highest integer inner products.

    Components become ``floor(scale * x)``. Takes ``vec_id`` and
    ``embedding``; other columns are ignored. Queries are the rows whose
    ``vec_id`` is divisible by ``every``. All other rows are candidates, a
    query's own never. Null vectors and those with null or non-finite
    components take no part. Ties go to the smaller ``vec_id``, and rows that
    repeat an id count once. Products are exact up to 2**53.
    """
    whole = usable_vectors(embeddings).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")
    )
    return search_blocks(whole, dual_tree_search, k, "long", every)
