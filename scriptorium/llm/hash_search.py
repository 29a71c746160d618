"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their coordinates after learned
rotations. Codes are split into substrings of eight bits, each with its own
index. A code within a Hamming radius of the query must be within its share of
that radius in at least one substring, so probing the indexes misses no code
in the radius. Candidates are ranked again by inner products of the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.vector_blocks import best_of_rows, search_blocks, usable_vectors

BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class BinaryCodes:
    """Rotations that turn vectors into codes, and the radius that holds most neighbours."""

    rotations: np.ndarray
    radius: int

    def encode(self, x: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes."""
        return np.packbits(x @ self.rotations > 0, axis=1)


def learn_codes(sample: np.ndarray, bits: int = 256, k: int = 20, recall: float = 0.97, rounds: int = 15) -> BinaryCodes:
    """Learns rotations that lose little when only signs are kept.

    Each rotation starts at random and alternates between signs and the
    rotation that fits them best. ``radius`` is the Hamming distance within
    which the sample's own ``k`` nearest neighbours fall with rate ``recall``.
    A larger table has nearer neighbours, so the rate holds there too.
    """
    rng = np.random.default_rng(0)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    width = unit.shape[1]
    rotations = []
    for _ in range(-(-bits // width)):
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(unit.T @ np.sign(unit @ turn))
            turn = u @ v
        rotations.append(turn)
    codes = BinaryCodes(np.concatenate(rotations, axis=1)[:, :bits], bits)
    asked = unit[:500]
    scores = asked @ unit.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    k = min(k, len(unit) - 1)
    if k > 0:
        nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        coded = codes.encode(unit)
        apart = np.bitwise_count(coded[: len(asked), None] ^ coded[nearest]).sum(axis=2)
        codes.radius = int(np.quantile(apart, recall))
    return codes


class SubstringIndex:
    """For each substring and value, a bitmap of the codes within the substring's share of the radius."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        share = radius // codes.shape[1]
        near = BITS <= share
        self.reached = [np.packbits(near[:, column], axis=1) for column in codes.T]

    def within(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, code) whose Hamming distance is at most the radius."""
        bitmap = np.zeros((len(asked), self.reached[0].shape[1]), np.uint8)
        for column, reached in zip(asked.T, self.reached, strict=True):
            bitmap |= reached[column]
        q, v = np.nonzero(np.unpackbits(bitmap, axis=1, count=len(self.codes)))
        close = np.zeros(len(q), bool)
        wide = [np.ascontiguousarray(_words(c)) for c in (asked, self.codes)]
        for at in range(0, len(q), 1_000_000):
            part = slice(at, at + 1_000_000)
            close[part] = np.bitwise_count(wide[0][q[part]] ^ wide[1][v[part]]).sum(axis=1, dtype=np.uint16) <= self.radius
        return q[close], v[close]


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as 64-bit words, padded with zeros."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def hash_search(codes: BinaryCodes, batch: int = 256):
    """Search of one block for ``search_blocks``.

    Vectors are indexed by classes of similar length, in which a large inner
    product means a small angle. The radius of a query with fewer than ``k``
    finds in a class grows until it has them.
    """

    def search(asked, asked_ids, vectors, ids, k):
        length = np.floor(4 * np.log2(np.linalg.norm(vectors, axis=1)))
        coded = codes.encode(asked)
        found = []
        for one in np.unique(length):
            members = np.flatnonzero(length == one)
            index = SubstringIndex(codes.encode(vectors[members]), codes.radius)
            for start in range(0, len(asked), batch):
                left = np.arange(start, min(start + batch, len(asked)))
                while len(left):
                    q, v = index.within(coded[left])
                    enough = np.bincount(q, minlength=len(left)) > min(k, len(members) - 1)
                    taken = enough[q]
                    q, v = left[q[taken]], members[v[taken]]
                    other = asked_ids[q] != ids[v]
                    q, v = q[other], v[other]
                    score = np.einsum("ij,ij->i", asked[q], vectors[v])
                    best = best_of_rows(q, v, score, ids, k)
                    found.append((q[best], v[best], score[best]))
                    left = left[~enough]
                    if len(left):
                        index = SubstringIndex(index.codes, index.radius + 8)
                if index.radius != codes.radius:
                    index = SubstringIndex(index.codes, codes.radius)
        q, v, score = (np.concatenate(x) for x in zip(*found, strict=True))
        best = best_of_rows(q, v, score, ids, k)
        return q[best], v[best], score[best]

    return search


def nearest_neighbours(embeddings: DataFrame, k: int = 20, every: int = 20, sample: int = 4_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors of largest inner product found.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Queries are
    the rows whose ``vec_id`` is divisible by ``every``. All other rows are
    candidates, a query's own never. Null and zero vectors and those with null
    or non-finite components take no part. Ties go to the smaller ``vec_id``,
    and rows that repeat an id count once. The rotations are learned from up
    to ``sample`` vectors; every vector is indexed.
    """
    vectors = usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    codes = learn_codes(np.array([r.vector for r in rows])) if rows else BinaryCodes(np.zeros((1, 8)), 8)
    return search_blocks(vectors, hash_search(codes), k, "double", every)
