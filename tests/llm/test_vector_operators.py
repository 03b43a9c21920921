"""Clustering and whitening against plain versions, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from postmood.llm import clusters, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, x string, n string"


def made_up_vectors() -> list[tuple]:
    """Random vectors with copies, ties, holes and odd values."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = [(centres[i % 4] + draw.normal(size=6) / 4).astype(np.float32).tolist() for i in range(150)]
    rows += [rows[7]] * 40 + [[0.0] * 6, [1.0] * 5, [], None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] * 6]
    return [(i * 3 if i != 20 else None, v, None, "odd", None, "7") for i, v in enumerate(rows)] + [(9, rows[3], 1, "odd", None, "7")] * 2


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(), SCHEMA)


def whole_numbers(offset=0):
    kept = [(r[0], r[1]) for r in made_up_vectors() if r[1] and len(r[1]) == 6 and all(c is not None and abs(c) < 1e9 for c in r[1])]
    return [i for i, _ in kept], np.array([[math.floor(64 * float(np.float32(c))) + offset for c in v] for _, v in kept])


def test_tree_finds_the_nearest_point_and_the_smaller_number_on_ties():
    draw = np.random.default_rng(5)
    for k in (1, 3, 40):
        points = draw.integers(-3, 4, size=(k, 3))
        rows = draw.integers(-4, 5, size=(500, 3))
        squares = ((rows[:, None] - points) ** 2).sum(axis=2)
        found, best = clusters.VantageTree(points).nearest(rows)
        assert (found == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def test_clusters_equal_a_plain_version(vectors):
    ids, x = whole_numbers()
    named = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), row.tolist()) for i, row in zip(ids, x) if i is not None)
    centroids = np.array([row for _, row in named[:5]])
    assign = lambda: ((x[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(3):
        found = assign().argmin(axis=1)
        centroids = np.array([x[found == k].sum(axis=0) // (found == k).sum() if (found == k).any() else c for k, c in enumerate(centroids)])
    found, distance = assign().argmin(axis=1), assign().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(i, k, d, distance[found == k].sum(), distance.sum(), digest[k]) for i, k, d in zip(ids, found, distance)]
    got = clusters.cluster_vectors(vectors, size=6, clusters=5).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((tuple(w) for w in want), key=repr)


def test_fewer_vectors_than_clusters_and_none(spark, vectors):
    few = clusters.cluster_vectors(vectors.where("vec_id in (0, 3)"), size=6).collect()
    assert [r["distance"] for r in few] == [0, 0] and len({r["cluster"] for r in few}) == 2
    assert clusters.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whitening_equals_the_dense_solution(vectors):
    ids, x = whole_numbers(whitening.OFFSET)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want = (x * n - sums) / n @ axes / np.sqrt(values)
    got = whitening.whiten_vectors(vectors, components=4).collect()
    assert len(got) == 4 * len(ids) and {r["n"] for r in got} == {n}
    assert max(r["identity_error"] for r in got) < 1e-12
    share = values / np.trace(centred.T @ centred / n)
    assert all(abs(r["explained"] / share[r["component"] - 1] - 1) < 1e-10 for r in got)
    assert sorted({(r["vec_id"] or -1, r["deviation"]) for r in got}) == sorted({(i or -1, int(d)) for i, d in zip(ids, ((x * n - sums) ** 2).sum(axis=1))})
    for k in range(4):
        rows = sorted((r["vec_id"] or -1, r["whitened"]) for r in got if r["component"] == k + 1)
        plain = sorted((i or -1, w) for i, w in zip(ids, want[:, k]))
        turned = sorted((i or -1, -w) for i, w in zip(ids, want[:, k]))
        assert any(np.allclose([w for _, w in rows], [w for _, w in side], atol=1e-9) for side in (plain, turned))


def test_vectors_without_variance_have_no_components(spark, vectors):
    assert whitening.whiten_vectors(vectors.where("vec_id = 9")).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
