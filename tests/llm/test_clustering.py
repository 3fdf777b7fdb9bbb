"""Centroid clustering against a plain version in unlimited integers."""

import hashlib
import math

import numpy as np
import pytest

from cairn.llm import clustering


def plain(rows, clusters=16, rounds=3):
    points = [(i, [min(max(math.floor(64 * x), -2**27), 2**27) for x in v]) for i, v in rows
              if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centroids = [p for _, p in sorted(points, key=lambda r: (digest(r[0]), r[1]))[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids)) for _, p in points]

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for (_, p), (_, k) in zip(points, assign()):
            own[k].append(p)
        centroids = [[sum(x) // len(ps) for x in zip(*ps)] if ps else c for c, ps in zip(centroids, own)]
    found, sums = assign(), [0] * len(centroids)
    for distance, k in found:
        sums[k] += distance
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, min(sums[k], 2**63 - 1), min(sum(sums), 2**63 - 1), shas[k]) for (i, _), (d, k) in zip(points, found)), key=str)


def vectors(kind):
    dice = np.random.default_rng(8)
    groups = dice.normal(size=(12, 64))
    near = groups[dice.integers(12, size=400)] + 0.3 * dice.normal(size=(400, 64))
    if kind == "copies":  # a third of all rows are one vector, so several first centroids may be equal
        near[::3] = near[0]
    if kind == "few values":  # many exact ties
        near = dice.integers(0, 2, size=(400, 64)) * np.r_[1, 1, np.zeros(62)]
    if kind == "huge":
        near[:40] *= 1e30
    if kind == "few rows":
        near = near[:5]
    return near.astype(np.float32).astype(float).tolist()


@pytest.mark.parametrize("kind", ["groups", "copies", "few values", "huge", "few rows"])
def test_equals_plain_clustering(spark, kind):
    rows = list(enumerate(vectors(kind)))
    rows += [(2, rows[2][1]), (None, rows[1][1]), (900, None), (901, []), (902, [1.0] * 63), (903, [float("nan")] * 64), (904, [None] * 64),
             (905, [float("-inf")] + [0.0] * 63)]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, point string").repartition(5)
    assert sorted(map(tuple, clustering.cluster(table).collect()), key=str) == plain(rows)


def test_empty_table(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<double>")
    assert clustering.cluster(table).count() == 0


def test_bounds_rule_centroids_out_but_never_the_nearest():
    dice = np.random.default_rng(2)
    groups = dice.normal(size=(16, 64)) * 64
    points = np.floor(groups[dice.integers(16, size=3000)] + 10 * dice.normal(size=(3000, 64))).astype(np.int64)
    simplex = clustering.Simplex(points[:16], 8)
    apexes = simplex.apexes(points)
    gaps = np.sqrt(((points[:500, None] - points[None, 500:700]) ** 2).sum(axis=2))
    flat = ((apexes[:500, None, :-1] - apexes[None, 500:700, :-1]) ** 2).sum(axis=2)
    tops, others = apexes[:500, -1:], apexes[500:700, -1]
    assert (np.sqrt(flat + (tops - others) ** 2) <= gaps + 1e-3).all() and (np.sqrt(flat + (tops + others) ** 2) >= gaps - 1e-3).all()
    assert (flat + (tops - others) ** 2 > 0.5 * gaps ** 2).mean() > 0.5
