"""Approximate nearest neighbours by a forest of hash prefixes.

In each tree every vector has a long string of bits, one for each side of a random plane it lies on, and
the strings are kept in sorted order. Vectors that share a prefix with the query lie together in that
order. A query descends to its longest match in every tree, then all trees ascend together, one bit at a
time, until the ranges hold enough candidates besides the query itself and its exact copies; these are
compared by exact cosine. Prefixes get as long
as the data around the query are dense, so no bucket width has to suit all of them.

Vectors are dealt into blocks of bounded size. Each block has its own forest, and every query searches
every block; a task holds one block and one batch of queries.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.frames import frozen

BITS = 16
BLOCK_ROWS = 8192
BATCH_QUERIES = 4096


def hash_strings(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """One row of bits per tree for each vector, as integers with the first plane in the highest bit."""
    planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * BITS))
    sides = (vectors @ planes > 0).reshape(len(vectors), trees, BITS)
    return (sides * (1 << np.arange(BITS - 1, -1, -1))).sum(axis=2)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, trees: int, share: float, seed: int) -> pd.DataFrame:
    """The best ``k`` of the candidates that one block's forest finds for each query."""
    strings, wanted = hash_strings(vectors, trees, seed), hash_strings(queries, trees, seed)
    order = np.argsort(strings, axis=0, kind="stable")
    ordered = np.take_along_axis(strings, order, axis=0)
    enough = share * len(ids)
    rows_of, copies_of = Counter(ids.tolist()), Counter(v.tobytes() for v in vectors)
    own = np.array([rows_of[name] for name in query_ids.tolist()])
    copies = np.array([copies_of[query.tobytes()] for query in queries])  # in the range of every tree
    low, high = np.zeros((len(queries), trees), dtype=np.int64), np.full((len(queries), trees), len(ids))
    open_ = np.ones(len(queries), dtype=bool)
    for length in range(BITS, 0, -1):  # ascend, all trees at once
        first = wanted >> (BITS - length) << (BITS - length)
        at = np.flatnonzero(open_)
        for t in range(trees):
            low[at, t] = np.searchsorted(ordered[:, t], first[at, t], side="left")
            high[at, t] = np.searchsorted(ordered[:, t], first[at, t] + (1 << (BITS - length)), side="left")
        sizes = high[at] - low[at]
        few = sizes.sum(axis=1) - trees * copies[at] < enough
        open_[at] = (sizes.max(axis=1) - own[at] < k) | (few & (copies[at] - own[at] < k))
    low[open_], high[open_] = 0, len(ids)
    norms, found = np.sqrt((vectors * vectors).sum(axis=1)), []
    for q, (name, query) in enumerate(zip(query_ids, queries)):
        near = np.zeros(len(ids), dtype=bool)
        for t in range(trees):
            near[order[low[q, t] : high[q, t], t]] = True
        near &= ids != name
        at = np.flatnonzero(near)
        scores = (vectors[at] * query).sum(axis=1) / (norms[at] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[at], -scores))[:k]
        found.append(pd.DataFrame({"query_id": name, "id": ids[at][best], "score": scores[best]}))
    return pd.concat(found)


def nearest(
    vectors: DataFrame, queries: DataFrame, *, k: int = 5, trees: int = 48, share: float = 1.0, seed: int = 11
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found for each query by cosine, best first.

    Both tables have the columns (id, vector). A query's own id is no candidate, and ties go to the
    smaller id. ``share`` is how many candidates, counted over all trees, a query gathers for each vector
    of a block; with more trees and a larger share fewer neighbours are missed. A query gets fewer than
    ``k`` neighbours only if there are no more.

    Rows with a null id, and vectors that are null, empty, zero or hold null or non-finite components, take
    no part. Vectors are compared with those of the same length only. Repeated rows count once.
    """

    def sound(rows: DataFrame) -> DataFrame:
        v = F.col("vector")
        numbers = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
        named = rows.toDF("id", "vector").select(F.col("id").cast("long").alias("id"), v.cast("array<double>").alias("vector"))
        return named.where(F.col("id").isNotNull() & F.coalesce(numbers, F.lit(False))).distinct()

    table, asked = frozen(sound(vectors)), frozen(sound(queries))
    blocks, batches = (math.ceil(df.count() / size) or 1 for df, size in ((table, BLOCK_ROWS), (asked, BATCH_QUERIES)))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return rows.select("id", "vector", F.size("vector").alias("length"), part.alias(own), every.alias(other))

    def search(rows: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or batch.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return search_block(
            rows["id"].to_numpy(), np.stack(rows["vector"]), batch["id"].to_numpy(), np.stack(batch["vector"]), k, trees, share, seed
        )

    keys = ("length", "block", "batch")
    left = dealt(table, "block", blocks, "batch", batches).groupBy(*keys)
    right = dealt(asked, "batch", batches, "block", blocks).groupBy(*keys)
    found = left.cogroup(right).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
