"""Clusters around centroids, with heaps of bounds that tell which vectors may have to move.

Each vector has a gap: how much nearer its own centroid is than the next one. A round that moves
centroids can shrink the gaps of a cluster by no more than the way of its own centroid plus the
longest way of another, its drift. So a vector needs no look until the drift summed up since its
last exact comparison has used up its gap. Each cluster keeps its vectors in a heap by the drift at
which that happens, and a round pops and compares only those whose gap has expired.

The heaps are tables: every round writes the vectors that it compared, ordered by cluster and
expiry, and a later round reads from each only what has expired since the round before. As drift
never falls, what is popped is always the head of a heap, and nothing is written to remove it. No
vector is ever shuffled: sums of the vectors that changed clusters, a row for each cluster, are all
that the tasks exchange.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.llm.storage import stored
from proofbox.llm.vectors import matrix, products, whole_vectors

#: Share by which distances are widened so that rounding never hides an expired gap.
SLACK = 1e-9


def _compared(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Replace ``cluster`` by the nearest centroid; ``was`` has the one before, ``expires`` the
    drift of the new cluster at which the vector has to be compared again."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), centroids.shape[1])
            squared = (x * x).sum(1)[:, None] - 2 * products(x, centroids) + (centroids * centroids).sum(1)
            cluster = squared.argmin(1)
            own = np.sqrt(squared[np.arange(len(x)), cluster])
            squared[np.arange(len(x)), cluster] = np.iinfo(np.int64).max
            gap = np.sqrt(squared.min(1)) * (1 - SLACK) - own * (1 + SLACK)
            expires = np.maximum(drift[cluster] + gap, np.nextafter(drift[cluster], np.inf))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), batch.column("cluster"), pa.array(cluster, pa.int32()), pa.array(expires)],
                names=["vec_id", "vector", "was", "cluster", "expires"])

    compared = rows.mapInArrow(run, "vec_id long, vector array<int>, was int, cluster int, expires double")
    return stored(compared.sortWithinPartitions("cluster", "expires"), "cluster-heaps")


def _expired(after: np.ndarray, until: np.ndarray) -> Column:
    """Whose gap is used up by the drift of their cluster ``until`` now, but was not ``after`` the last
    round. The highest drift goes to the file reader, which skips what lies deeper in the heaps."""
    low, high = (F.get(F.lit(drift), F.col("cluster")) for drift in (after, until))
    return (F.col("expires") <= float(until.max())) & (F.col("expires") <= high) & (F.col("expires") > low)


def _changes(compared: DataFrame, k: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """What the vectors that changed clusters add to the size and the sum of each cluster."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 1, length + 1), np.int64)  # the last row is for vectors that had no cluster
        for batch in batches:
            x = np.c_[np.ones(batch.num_rows, np.int64), matrix(batch.column("vector"), length)]
            np.add.at(sums, batch.column("cluster").to_numpy(), x)
            np.subtract.at(sums, batch.column("was").to_numpy(), x)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(list(sums[:k]), pa.list_(pa.int64()))], names=["at", "sums"])

    moved = compared.where("cluster <> was").select("cluster", "was", "vector").mapInArrow(run, "at int, sums array<long>")
    out = np.zeros((k, length + 1), np.int64)
    for at, place, total in moved.select("at", F.posexplode("sums")).groupBy("at", "pos").agg(F.sum("col")).collect():
        out[at, place] = total  # one row for each component of each centroid
    return out[:, 0], out[:, 1:]


def _start(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The k vectors whose ids have the lowest digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.vector for r in vectors.where("vec_id is not null").orderBy(digest, "vector").limit(k).collect()]


def cluster_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 16, rounds: int = 3,
                    length: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for each usable vector, and the centroids.

    ``distance`` is the squared distance to the centroid. Vectors are taken as ``whole_vectors``
    gives them, with ``length`` components; others are left out. Centroids start as ``k`` of the
    vectors, or all if there are fewer, drawn by ``seed``. Each round assigns the vectors and moves
    every centroid to the mean of its cluster, rounded down; an empty cluster's centroid stays. In
    the end the vectors are assigned once more. Ties go to the lower cluster number. Rows without
    an id are assigned too, but are never a first centroid. Repeated rows count each time.
    """
    vectors = whole_vectors(df, vec_id, vector, length)
    centroids = np.array(_start(vectors, k, seed), np.int64).reshape(-1, length)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), centroids
    k = len(centroids)
    drift = np.zeros(k)
    heaps = [_compared(vectors.withColumn("cluster", F.lit(-1)), centroids, drift)]
    sizes, totals = _changes(heaps[0], k, length)
    for _ in range(rounds):
        moved = np.where(sizes[:, None] > 0, totals // np.maximum(sizes, 1)[:, None], centroids)
        way = np.sqrt(((moved - centroids) ** 2).sum(1)) * (1 + SLACK)
        others = np.array([np.delete(way, c).max(initial=0) for c in range(k)])
        before, drift, centroids = drift, drift + way + others, moved
        popped = heaps[0].where(_expired(before, drift))
        for heap in heaps[1:]:
            popped = popped.union(heap.where(_expired(before, drift)))
        heaps.append(_compared(popped.select("vec_id", "vector", "cluster"), centroids, drift))
        more, added = _changes(heaps[-1], k, length)
        sizes, totals = sizes + more, totals + added
    left = _expired(np.full(k, -np.inf), drift)
    members = heaps[0].where(~left)
    for heap in heaps[1:]:
        members = members.union(heap.where(~left))
    return _distances(members, centroids), centroids


def _distances(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = matrix(batch.column("vector"), centroids.shape[1]) - centroids[batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array((away * away).sum(1))],
                                             names=["vec_id", "cluster", "distance"])

    return stored(members.select("vec_id", "cluster", "vector").mapInArrow(run, "vec_id long, cluster int, distance long"), "clusters")
