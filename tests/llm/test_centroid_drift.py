"""Clustering with bounds against plain k-means, and the bound itself against points of the sphere."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from tripmart.llm import centroid_drift


def plainly(rows, k, rounds, dims):
    """Plain k-means over every distance: ``{(key, cluster, squared distance)}`` and the centroids."""
    usable = lambda v: v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if usable(v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    vectors, centroids = np.array([v for _, v in kept]), [v for _, v in kept[:k]]
    for turn in range(rounds + 1):
        squares = np.stack([((vectors - np.array(c)) ** 2).sum(1) for c in centroids], 1)
        cluster = squares.argmin(1)
        if turn < rounds:
            own = [vectors[cluster == c] for c in range(len(centroids))]
            centroids = [(v.sum(0) // len(v)).tolist() if len(v) else c for v, c in zip(own, centroids)]
    return sorted((str(i), int(c), int(d)) for (i, _), c, d in zip(kept, cluster, squares.min(1))), centroids


@pytest.mark.parametrize(("k", "n"), [(5, 900), (8, 5), (1, 40)])
def test_clusters_equal_plain_k_means(spark, k, n):
    """Made-up vectors around a few points, some equal, some unusable; more centroids than vectors in one case."""
    r = np.random.default_rng(k)
    points = r.normal(size=(n, 4)) + 3 * r.integers(0, 3, (n, 1))
    rows = [(i, v) for i, v in enumerate(points.tolist())] + [(n + i, points[0].tolist()) for i in range(n // 4)]
    rows += [(-1, None), (-2, []), (-3, [1.0]), (-4, [1.0, None, 2.0, 3.0]), (-5, [1.0, math.nan, 2.0, 3.0]), (-6, [math.inf] * 4)]
    rows += [(None, [0.5] * 4), (3, [0.25] * 4)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found, centroids = centroid_drift.cluster_vectors(table, k=k, dims=4)
    expected, means = plainly(rows, k, 10, 4)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == expected
    assert centroids.tolist() == means
    described = centroid_drift.described_clusters(found, centroids).collect()
    assert {r.inertia for r in described} == {sum(d for _, _, d in expected)}


def test_no_vectors_have_no_clusters(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroid_drift.described_clusters(*centroid_drift.cluster_vectors(none)).count() == 0


def test_bound_holds_for_every_point_and_is_less_than_the_drift():
    r = np.random.default_rng(5)
    less = 0
    for _ in range(300):
        centre, old = r.normal(size=(2, 6)) * 10
        new, radius = old + r.normal(size=6), r.uniform(0.1, 12)
        inside = r.normal(size=(500, 6))
        inside *= radius * r.uniform(0, 1, (500, 1)) ** 0.1 / np.linalg.norm(inside, axis=1, keepdims=True)
        gains = np.linalg.norm(centre + inside - old, axis=1) - np.linalg.norm(centre + inside - new, axis=1)
        bound = centroid_drift.approach(centre, radius, old, new)
        assert gains.max() <= bound + 1e-9
        less += bound < 0.9 * np.linalg.norm(new - old)
    assert less > 150


def test_most_vectors_keep_their_cluster_without_a_comparison(spark, monkeypatch):
    """Made-up vectors in three clear groups: after the first round only bounds are looked at."""
    r = np.random.default_rng(8)
    vectors = np.repeat([[0, 0], [400, 0], [0, 400]], 300, 0) + r.integers(-9, 9, (900, 2))
    centroids = np.array([[5, 5], [390, 0], [0, 410]])
    compared = []
    whole = centroid_drift.nearest
    monkeypatch.setattr(centroid_drift, "nearest", lambda v, c: compared.append(len(v)) or whole(v, c))
    start = pa.RecordBatch.from_pydict(
        {
            "key": pa.array(range(900)),
            "vector": pa.array([v.astype("<i4").tobytes() for v in vectors], pa.binary()),
            "cluster": pa.array([-1] * 900, pa.int32()),
            "upper": pa.array([0.0] * 900),
            "lower": pa.array([0.0] * 900),
        }
    )
    still = np.zeros(3)
    first = next(centroid_drift._assign(centroids, still, still)(iter([start])))
    next(centroid_drift._assign(centroids - 3, still + 5, still + 5)(iter([first])))
    assert compared == [900]
