"""Vector operators against brute force on small vectors made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from retailstar.llm import clustering


def vectors(width, n=400, centres=6):
    """Vectors around a few centres, with copies, and unusable ones."""
    r = np.random.default_rng(3)
    near = r.normal(size=(centres, width))
    rows = [(i, (near[i % centres] + r.normal(size=width) / 4).tolist(), i % 4) for i in range(n)]
    rows += [(n + i, rows[5][1], i % 4) for i in range(40)]  # a large group of copies
    odd = [None, [], [1.0] * (width - 1) + [None], [float("nan")] * width, [float("inf")] * width]
    return rows, [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1)]


SCHEMA = "vec_id long, embedding array<double>, label long"


def result(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_tournament_finds_the_nearest_centroid():
    r = np.random.default_rng(1)
    points, centroids = r.integers(-3, 4, (500, 2)), r.integers(-3, 4, (9, 2))
    gaps = ((points[:, None] - centroids[None]) ** 2).sum(2)
    assert (clustering.nearest(points, centroids) == gaps.argmin(1)).all()  # ties and equal centroids occur


def test_clusters(spark):
    usable, odd = vectors(5)
    k, rounds = 4, 6
    rows = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v, _ in [*usable, odd[-1]]]
    first = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)[:k]
    centroids = [v for _, v in first]

    def assign():
        gaps = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in rows]
        return [(g.index(min(g)), min(g)) for g in gaps]

    for _ in range(rounds):
        placed = assign()
        for c in range(k):
            mine = [v for (_, v), (own, _) in zip(rows, placed, strict=True) if own == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    placed = assign()
    sums = [sum(d for own, d in placed if own == c) for c in range(k)]
    want = sorted(((i, own, d, sums[own], sum(sums), centroids[own]) for (i, _), (own, d) in zip(rows, placed, strict=True)), key=repr)
    found = clustering.cluster_vectors(spark.createDataFrame(usable + odd, SCHEMA), k=k, rounds=rounds, width=5)
    assert sorted(map(tuple, found.collect()), key=repr) == want
