"""Clusters around centroids, with Orchard's search for the nearest one.

For each centroid all others are listed by their distance from it. The search for a vector's nearest centroid
starts at any centroid and walks its list. When a closer one turns up, the search goes on in that one's list,
passing over centroids it has met. It stops at the first entry strictly beyond twice the current distance: by
the triangle inequality nothing from there on can be as near. Most centroids are never measured.

Vectors are scaled to whole numbers, so that distances and sums are exact and the result does not depend on how
rows are dealt to tasks. All vectors of a batch walk their lists in step. Tasks send only the sums of each
cluster, so one that holds most vectors is no single task's work.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import stored


def largest_component(size: int) -> int:
    """What components of either sign may reach so that every squared distance fits a long."""
    return math.isqrt((2**63 - 1) // (4 * size))


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid the others by distance from it, equally distant ones in order, and the squared distances."""
    apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the smaller number."""
    order, apart = lists
    count = len(vectors)
    best = np.zeros(count, dtype=np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    met = np.zeros((count, len(centroids)), dtype=bool)
    met[:, 0] = True
    at = np.zeros(count, dtype=np.int64)
    searching = np.arange(count)
    while len(searching):
        # Lengths are squared: twice the distance is four times its square.
        searching = searching[at[searching] < len(centroids)]
        searching = searching[-(-apart[best[searching], at[searching]] // 4) <= distance[searching]]
        other = order[best[searching], at[searching]]
        at[searching] += 1
        new = ~met[searching, other]
        rows, other = searching[new], other[new]
        met[rows, other] = True
        far = ((vectors[rows] - centroids[other]) ** 2).sum(axis=1)
        closer = (far < distance[rows]) | ((far == distance[rows]) & (other < best[rows]))
        rows, other = rows[closer], other[closer]
        best[rows], distance[rows], at[rows] = other, far[closer], 0
    return best, distance


def whole_numbers(vector: Column, size: int, scale: float) -> Column:
    """``vector`` times ``scale``, rounded down; null unless it has ``size`` components, all finite and in range."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fit = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest_component(size)))
    return F.when((F.size(vector) == size) & fit, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids come first by their SHA-256 with the seed."""
    place = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(place, "vector").limit(k).select("vector").collect()
    return np.array([r[0] for r in rows], dtype=np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    lists = neighbour_lists(centroids)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(centroids.shape, dtype=np.int64)
        count = np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            if len(batch):
                block = np.stack(batch["vector"].to_numpy()).astype(np.int64)
                best, _ = nearest_centroids(block, centroids, lists)
                np.add.at(total, best, block)
                count += np.bincount(best, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pd.DataFrame({"cluster": used, "n": count[used], "total": list(total[used])})

    parts = vectors.select("vector").mapInPandas(sums, "cluster long, n long, total array<long>")
    place = F.posexplode("total").alias("i", "part")
    total = F.sum(F.col("part").cast("decimal(38,0)"))
    each = parts.select("cluster", "n", place).groupBy("cluster", "i").agg(total.alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in each.collect():
        moved[row["cluster"], row["i"]] = int(row["total"]) // row["n"]
    return moved


def clustered(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", size: int, scale: float, k: int = 16, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` after ``rounds`` rounds of k-means, and their centroids.

    Returns ``id``, ``cluster`` and ``distance`` (squared, between whole numbers) for every vector that has ``size``
    finite components that stay within :func:`largest_component` once multiplied by ``scale``; others, and null
    ones, are left out. The driver holds the ``k`` centroids. Fewer vectors than ``k`` give as many clusters, and none an empty result. Repeated
    ids and equal vectors each keep their own row.
    """
    grid = whole_numbers(vectors[f"`{vector}`"], size, scale)
    kept = stored(vectors.select(vectors[f"`{key}`"].alias("id"), grid.alias("vector")).where("vector is not null"), "vectors")
    centroids = first_centroids(kept, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(kept, centroids)
    lists = neighbour_lists(centroids) if len(centroids) else None

    @F.pandas_udf("cluster long, distance long")
    def assigned(block: pd.Series) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame({"cluster": [], "distance": []}, dtype="int64")
        best, distance = nearest_centroids(np.stack(block.to_numpy()).astype(np.int64), centroids, lists)
        return pd.DataFrame({"cluster": best, "distance": distance})

    return kept.select("id", assigned("vector").alias("to")).select("id", "to.cluster", "to.distance"), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components, written as whole numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
