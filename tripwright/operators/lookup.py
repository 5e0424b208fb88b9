"""Joins to small dimensions.

A dimension is broadcast only after its row count is checked against a bound; above the bound the
join is left to the planner (sort-merge or shuffled hash join, with AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim`` unchanged."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_or_unknown(
    df: DataFrame,
    dim: DataFrame,
    df_key: str,
    dim_key: str,
    out: str,
    unknown: int = -1,
    size_checked: bool = False,
) -> DataFrame:
    """Replace ``df_key`` by the dimension key when listed, else by the unknown member.

    A left join, so no row is lost; null and unlisted codes both map to ``unknown``. Pass
    ``size_checked`` when ``dim`` comes from a DataFrame already passed through
    ``bounded_broadcast``: the broadcast hint carries through its filters and projections.
    """
    keys = dim.select(F.col(dim_key).alias("__dim_key")).distinct()
    if not size_checked:
        keys = bounded_broadcast(keys)
    joined = df.join(keys, F.col(df_key) == F.col("__dim_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__dim_key"), F.lit(unknown).cast("bigint"))).drop("__dim_key")
