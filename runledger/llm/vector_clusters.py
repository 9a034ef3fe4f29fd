"""Clusters of vectors by exact k-means that skips most distance computations.

Every vector keeps its cluster and a lower bound on its distance to all other
centroids.  When centroids move, the bound has to be loosened.  Instead of by
the full drift, it is loosened by what planar geometry allows: all vectors of a
cluster lie in a sphere, and a centroid that moves past or away from that
sphere comes closer to its vectors by less than it moved.  A vector that is
nearer to its own centroid than its bound stays; all others are compared with
every centroid.  The result equals that of the plain method.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.llm.columns import id_and
from runledger.session import saved

LARGEST = 1 << 26  # of a component, so that squared distances fit 64 bits
EXACT_FLOAT = 1 << 22  # components below it give exact distances in floating point
SLACK = 1e-6  # covers the rounding of bounds
STEPS = 8  # pieces of a centroid's path that are bounded apart

STATE = "vector binary, cluster int, distance long, bound double, members long, sums array<long>"


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, how much nearer any other centroid can have come to its vectors.

    The vectors of cluster i lie within ``radius[i]`` of ``old[i]``; centroids move from ``old`` to ``new``.
    Seen from a point on a centroid's path, the sphere fills a cone.  The path shortens the distance to a
    vector at most by the cosine between the path and the nearest side of that cone.
    """
    nearer = np.full((len(old), len(old)), -np.inf)
    for j, (start, end) in enumerate(zip(old, new)):
        drift = np.linalg.norm(end - start)
        ahead = (end - start) / (drift or 1.0)
        nearer[:, j] = SLACK * (1 + drift)
        for step in range(STEPS if drift else 0):
            to_centre = old - (start + (end - start) * step / STEPS)
            along = to_centre @ ahead
            aside = np.sqrt(np.maximum((to_centre**2).sum(1) - along**2, 0))
            closest = np.hypot(aside, along - np.clip(along, 0, drift / STEPS))
            outside = closest > radius
            half_cone = np.where(outside, np.arcsin(np.divide(radius, closest, out=np.ones(len(old)), where=outside)), np.pi)
            nearer[:, j] += drift / STEPS * np.cos(np.maximum(np.arctan2(aside, along) - half_cone, 0))
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(1)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``vectors`` to all ``centroids``, both of whole numbers."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max())
    a, b = (x.astype(np.float64 if largest < EXACT_FLOAT else np.int64) for x in (vectors, centroids))
    return ((a**2).sum(1)[:, None] - 2 * (a @ b.T) + (b**2).sum(1)).astype(np.int64)


def whole_numbers(values: np.ndarray, scale: float) -> np.ndarray:
    scaled = np.floor(scale * values.astype(np.float64))
    if np.abs(scaled).max(initial=0) >= LARGEST:
        raise ValueError(f"components have to stay below {LARGEST / scale:g} for exact distances")
    return scaled.astype(np.int32)


def _read(batch: pa.RecordBatch, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, clusters and bounds of ``batch``; rows that come from the source have neither cluster nor bound yet."""
    column = batch.column("vector")
    if not pa.types.is_binary(column.type):
        vectors = whole_numbers(column.flatten().to_numpy(zero_copy_only=False), scale).reshape(-1, dims)
        return vectors, np.zeros(len(vectors), np.int32), np.full(len(vectors), -np.inf)
    vectors = np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dims)
    return vectors, batch.column("cluster").to_numpy(), batch.column("bound").to_numpy()


def assign(centroids: np.ndarray, loosened: np.ndarray, scale: float):
    """Task code: each vector's nearest centroid; at the end one row per cluster with what its vectors add up to.

    Those rows have neither id nor vector.  ``distance`` is the greatest of the
    cluster's squared distances, and ``sums`` ends with the sum of them all.
    """
    k, dims = centroids.shape

    def run(batches):
        members, farthest, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, dims + 1), np.int64)
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            vectors, cluster, bound = _read(batch, dims, scale)
            distance = ((vectors.astype(np.int64) - centroids[cluster]) ** 2).sum(1)
            bound = bound - loosened[cluster]
            unsure = np.flatnonzero(~(np.sqrt(distance) * (1 + SLACK) < bound))
            if len(unsure):
                cluster = cluster.copy()
                all_distances = squared_distances(vectors[unsure], centroids)
                nearest = all_distances.argmin(1)  # the smaller number on ties
                rows = np.arange(len(unsure))
                cluster[unsure], distance[unsure] = nearest, all_distances[rows, nearest]
                all_distances[rows, nearest] = np.iinfo(np.int64).max
                bound[unsure] = np.sqrt(all_distances.min(1))
            members += np.bincount(cluster, minlength=k)
            np.maximum.at(farthest, cluster, distance)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(np.column_stack([vectors, distance]).astype(np.int64)[order], starts)
            yield _rows(batch.column("id"), [v.tobytes() for v in vectors], cluster, distance, bound, None, None)
        if id_type is not None:
            yield _rows(pa.nulls(k, id_type), None, np.arange(k), farthest, None, members, list(sums))

    return run


def _rows(ids, vectors, cluster, distance, bound, members, sums) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.list_(pa.int64())]
    columns = [pa.nulls(len(ids), t) if c is None else pa.array(c, t) for c, t in zip((vectors, cluster, distance, bound, members, sums), kinds)]
    return pa.RecordBatch.from_arrays([ids, *columns], ["id", "vector", "cluster", "distance", "bound", "members", "sums"])


def cluster_totals(state: DataFrame, k: int, dims: int) -> tuple[list[int], np.ndarray, list[list[int]]]:
    """Members, radius and exact component sums of every cluster; the sum of squared distances is the last component."""
    parts = state.filter("sums IS NOT NULL")
    members, radius, sums = [0] * k, np.zeros(k), [[0] * (dims + 1) for _ in range(k)]
    for r in parts.groupBy("cluster").agg(F.sum("members").alias("n"), F.max("distance").alias("far")).collect():
        members[r["cluster"]], radius[r["cluster"]] = r["n"], r["far"] ** 0.5
    cells = parts.select("cluster", F.posexplode("sums").alias("at", "value")).groupBy("cluster", "at").agg(F.sum("value").alias("value"))
    for r in cells.collect():
        sums[r["cluster"]][r["at"]] = r["value"]
    return members, radius, sums


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: float = 256.0, seed: str = "2",
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """One row per usable vector: id, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    Usable are vectors with exactly ``dims`` components, all finite; others are
    left out.  Components become whole numbers, floor(scale * x), so that
    distances and means are exact and reruns agree.  Clusters start as the
    vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``; rows without
    an id start none unless nothing else is left.  With fewer usable vectors
    than ``clusters`` there are as many clusters as vectors, and without any the
    result is empty.  An equally near centroid with a smaller number wins.
    Repeated rows count as often as they occur.  Other columns are not read.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(
        (F.size("vector") == dims)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    )
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], id_and(usable, "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")).withColumnRenamed("id", id_col)
    centroids = np.stack([whole_numbers(np.array(r["vector"]), scale) for r in first]).astype(np.int64)
    loosened = np.zeros(len(centroids))

    state, schema = usable, id_and(usable, STATE)
    for last in [False] * rounds + [True]:
        state = saved(state.mapInArrow(assign(centroids, loosened, scale), schema), "vector-clusters")
        members, radius, sums = cluster_totals(state, len(centroids), dims)
        state = state.filter("sums IS NULL").select("id", "vector", "cluster", "distance", "bound")
        if not last:
            moved = [[s // n for s in total[:dims]] if n else list(c) for n, total, c in zip(members, sums, centroids)]
            moved = np.array(moved, np.int64)
            loosened, centroids = loosening(centroids.astype(float), moved.astype(float), radius), moved

    inertia = [total[dims] for total in sums]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = vectors.sparkSession.createDataFrame(
        [(i, inertia[i], sum(inertia), digests[i]) for i in range(len(centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return (  # ``facts`` has one row per cluster
        state.select("id", "cluster", "distance").join(F.broadcast(facts), "cluster")
        .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    )


ship_to_workers(sys.modules[__name__])
