"""Keep one row per key.

``keep_first`` ranks rows per key with ``row_number`` and keeps rank 1. Spark plans this filter as
a window group limit that also runs *before* the shuffle, so every map task forwards at most one row
per key: a key that holds a third of all rows costs no more than any other key after the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_rank"


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (which should end in a unique tie-break)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def earliest_per_position(rows: DataFrame, position: list[str], time_column: str) -> DataFrame:
    """One row per physical position, from its earliest delivery.

    Rows equal in position and time are exact copies, so a grouped minimum of
    ``struct(time, payload...)`` picks the earliest copy. The aggregate sorts, and has a map-side
    partial step, so repeats are collapsed before the shuffle.
    """
    payload = [c for c in rows.columns if c not in position and c != time_column]
    first = F.min(F.struct(F.col(time_column), *[F.col(c) for c in payload])).alias("__first")
    return rows.groupBy(*position).agg(first).select(
        *position, F.col(f"__first.{time_column}").alias(time_column), *[F.col(f"__first.{c}").alias(c) for c in payload]
    )
