"""Exact k-means on integer vectors that skips most distances by bounding how far centroids drift.

Every vector carries an upper bound of the distance to its own centroid and a
lower bound of the distance to all others.  As long as the upper one is
smaller, the vector stays where it is and nothing is computed.  When centroids
move, the upper bound grows by the move of its own centroid.  The lower bound
need not shrink by the whole move of the others: all vectors of a cluster lie
in a sphere, and seen from there a centroid that moves sideways or away comes
hardly nearer.  In the plane through the sphere's centre and the move this is
a matter of one angle (``approach``).  Vectors whose bounds overlap are
compared with all centroids in whole numbers, so the result is that of plain
k-means.

A round is one pass over a stored table, spread over all tasks.  Each batch of
vectors is followed by a row with what it adds to the sums of the clusters;
only these sums, fixed in size, reach Spark's driver.
"""

from __future__ import annotations

import hashlib
import math
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import Rewritten, stored

# Whole components must be smaller, so that squared distances of up to 1024 dimensions fit into 63 bits.
LARGEST = 2**25
# Bounds are kept apart by this share, far above the error of their arithmetic.
SLACK = 1e-6

STATE = "key long, vector binary, cluster int, upper double, lower double, sums array<long>"


def whole_vectors(rows: DataFrame, key: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``(key, vector)`` of rows with ``dims`` finite components, each as ``floor(scale * x)``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    kept = rows.where((F.size(vector) == dims) & finite)
    return kept.select(F.col(key).cast("long").alias("key"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the ``k`` smallest hashes, in the order of the hashes."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in vectors.orderBy(hashed, "vector").limit(k).collect()], np.int64)


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer a centroid that moves from ``old`` to ``new`` can come to any point of a sphere.

    Seen from the middle of the move, a point gains at most the length of the
    move times the cosine of the angle between its own direction and that of
    the move.  The smallest angle in the sphere is that of its centre less
    half the angle that the sphere fills.
    """
    move, sight = new - old, centre - (new + old) / 2
    length, away = math.sqrt(move @ move), math.sqrt(sight @ sight)
    if length == 0 or away <= radius:
        return length
    cosine = float(move @ sight) / (length * away)
    angle = math.acos(max(-1.0, min(1.0, cosine))) - math.asin(radius / away)
    return length * min(1.0, max(0.0, math.cos(max(0.0, angle))) + SLACK)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equal ones, and the distances to it and to the next."""
    squares = np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)
    cluster = squares.argmin(1)
    least = squares.min(1)
    squares[np.arange(len(vectors)), cluster] = np.iinfo(np.int64).max
    return cluster, np.sqrt(least), np.sqrt(squares.min(1))


def _packed(batches):
    """Vectors as 32-bit numbers in one value each, in no cluster yet."""
    for batch in batches:
        lists = batch.column("vector")
        flat = np.asarray(lists.flatten())
        if len(flat) and np.abs(flat).max() >= LARGEST:
            raise ValueError(f"scaled vector components must be below {LARGEST}")
        rows = flat.astype("<i4").reshape(len(lists), -1)
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([r.tobytes() for r in rows], pa.binary())], ["key", "vector"])


def _unpacked(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dims).astype(np.int64)


def _assign(centroids: np.ndarray, moved: np.ndarray, nearer: np.ndarray) -> Callable:
    """One round over stored vectors; each batch is followed by a row with its changes to the clusters' sums.

    ``moved`` is how far each centroid went, ``nearer`` how much nearer others
    can have come to a cluster's vectors.  The sums of a cluster are those of
    the components, the number of vectors and the radius of its sphere.
    """
    k, dims = centroids.shape

    def run(batches):
        for batch in batches:
            vectors = _unpacked(batch.column("vector"), dims)
            was = np.asarray(batch.column("cluster"))
            cluster = was.copy()
            upper = np.asarray(batch.column("upper")) + moved[was]
            lower = np.asarray(batch.column("lower")) - nearer[was]
            unsure = np.flatnonzero((was < 0) | (upper * (1 + SLACK) >= lower))
            if len(unsure):
                cluster[unsure], upper[unsure], lower[unsure] = nearest(vectors[unsure], centroids)
            sums = np.zeros((k, dims + 2), np.int64)
            for c in range(k):
                came, left = (cluster == c) & (was != c), (was == c) & (cluster != c)
                sums[c, :dims] = vectors[came].sum(0) - vectors[left].sum(0)
                sums[c, dims] = np.count_nonzero(came) - np.count_nonzero(left)
                sums[c, dims + 1] = np.ceil(upper[cluster == c].max(initial=0)) + 1
            state = [batch.column("key"), batch.column("vector"), *map(pa.array, (cluster, upper, lower))]
            names = ["key", "vector", "cluster", "upper", "lower", "sums"]
            no_sums = pa.nulls(len(was), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*state, no_sums], names)
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, a.type) for a in state), pa.array([sums.ravel()])], names)

    return run


def _changes(state: DataFrame, k: int) -> tuple[list[list[int]], np.ndarray]:
    """What a round added to each cluster's sums and count, and the radii of the clusters."""
    each = state.where("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "n"))
    added = each.groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("sum"), F.max("n").alias("most"))
    rows = sorted(added.collect())
    width = len(rows) // k
    clusters = [rows[c * width : (c + 1) * width] for c in range(k)]
    return [[int(r.sum) for r in c[:-1]] for c in clusters], np.array([c[-1].most for c in clusters], float)


def cluster_vectors(
    rows: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
    key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``(key, cluster, distance)`` of every usable vector after ``rounds`` of k-means, and the centroids.

    Vectors of another length or with a null or non-finite component are left
    out.  Components become whole numbers, ``floor(scale * x)``, and centroids
    the floor of their vectors' mean, so results are exact.  The first
    centroids are chosen by hashes of the keys; there are fewer than ``k`` with
    fewer vectors.  Ties go to the smaller cluster, empty clusters keep their
    centroid, repeated keys count each time.  ``distance`` is squared.  Scaled
    components of 2**25 or more are an error.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, key, vector, dims, scale)
    centroids = first_centroids(vectors, k, seed)
    k = len(centroids)
    if k == 0:
        return spark.createDataFrame([], f"`{key}` long, cluster int, distance long"), centroids

    table = Rewritten(spark, "clustered-vectors")
    state = vectors.mapInArrow(_packed, "key long, vector binary")
    state = state.select("*", F.lit(-1).alias("cluster"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower"))
    totals = [[0] * (dims + 1) for _ in range(k)]
    moved, nearer = np.zeros(k), np.zeros(k)
    for turn in range(rounds + 1):
        state = table.store(state.where("vector IS NOT NULL").mapInArrow(_assign(centroids, moved, nearer), STATE))
        if turn == rounds:
            break
        changes, radii = _changes(state, k)
        totals = [[a + b for a, b in zip(t, c)] for t, c in zip(totals, changes)]
        means = [[s // t[-1] for s in t[:-1]] if t[-1] else old.tolist() for t, old in zip(totals, centroids)]
        old, centroids = centroids, np.array(means, np.int64)
        if np.array_equal(old, centroids):
            break
        moved = np.sqrt(((centroids - old) ** 2).sum(1))
        drift = [[approach(old[i], radii[i], old[j], centroids[j]) for j in range(k) if j != i] for i in range(k)]
        nearer = np.array([max(d, default=0.0) for d in drift])

    def distances(batches):
        for batch in batches:
            cluster = batch.column("cluster")
            apart = _unpacked(batch.column("vector"), dims) - centroids[np.asarray(cluster)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), cluster, pa.array((apart**2).sum(1))], [key, "cluster", "distance"])

    found = state.where("vector IS NOT NULL").mapInArrow(distances, f"`{key}` long, cluster int, distance long")
    return stored(found, "vector-clusters"), centroids


def described_clusters(clustered: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``clustered`` with the summed distances of each vector's cluster and of all, and a digest of its centroid."""
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    spark = clustered.sparkSession
    sums = {r.cluster: r.inertia for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, sums.get(c, 0), sum(sums.values()), d) for c, d in enumerate(digests)]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(described), "cluster").select(*clustered.columns, *described.columns[1:])
