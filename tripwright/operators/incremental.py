"""Incremental loading: new-row detection, high-water marks and keyed merges on Parquet.

A merge writes only the months that it changes. Where the key decides the month, as it does for trips (a
valid trip's pickup lies in its month, a rejected row's file too), it also reads no other month, so a load takes
as long as its own months need, however long the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.config import EMPTY_MARK
from tripwright.sources.tables import PARTITION_COLUMN, append_partitioned, computed_once, overwrite_partitions


def anti_join_new_rows(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not yet in ``target`` (position, not content, decides)."""
    return batch.join(target.select(*keys), on=keys, how="left_anti")


def high_water_mark(target: DataFrame, column: str = "loaded_at") -> DataFrame:
    """One-row DataFrame with the greatest load time, or 1900-01-01 for an empty table."""
    return target.agg(
        F.coalesce(F.max(column), F.lit(EMPTY_MARK).cast("timestamp_ntz")).alias("mark")
    )


def mark_value(target: DataFrame, column: str = "loaded_at"):
    """The high-water mark as a Python value, evaluated once (a single-row aggregate)."""
    return high_water_mark(target, column).first()["mark"]


def incremental_filter(batch: DataFrame, mark, column: str = "loaded_at") -> DataFrame:
    """Rows loaded at or after the mark; the last load is re-read on purpose."""
    return batch.where(F.col(column) >= F.lit(mark))


def without_stored(batch: DataFrame, target: DataFrame, mark, keys: list[str], column: str = "loaded_at") -> DataFrame:
    """``batch`` less the rows of the load at ``mark`` that ``target`` holds already, told by ``keys``.

    Only that load is compared; later rows pass through without a join.
    """
    last = F.col(column) == F.lit(mark)
    left = anti_join_new_rows(batch.where(last), target.where(last), keys).select(*batch.columns)
    return batch.where(F.col(column) > F.lit(mark)).unionByName(left)


def merge_rows(target: DataFrame, batch: DataFrame, key: str, when_matched: str = "update") -> DataFrame:
    """Result of merging ``batch`` into ``target`` by ``key``, as a DataFrame (no write).

    ``update``: batch rows replace matched rows. ``ignore``: matched rows keep the stored version.
    Nothing is ever deleted.
    """
    if when_matched not in ("update", "ignore"):
        raise ValueError(f"when_matched must be 'update' or 'ignore', not {when_matched!r}")
    batch = batch.select(*target.columns)
    if when_matched == "update":
        kept = target.join(batch.select(key), on=key, how="left_anti")
        return kept.unionByName(batch)
    return target.unionByName(batch.join(target.select(key), on=key, how="left_anti"))


def batch_profile(batch: DataFrame, key: str, partition_column: str = PARTITION_COLUMN) -> list[str]:
    """Validate a merge batch and return its partitions, in one aggregate job.

    Fails when a key is null or repeated: the exact distinct count of keys must equal the row count.
    """
    row = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.collect_set(F.col(partition_column)).alias("parts"),
    ).first()
    if row["null_keys"] or row["keys"] != row["rows"]:
        raise ValueError(
            f"merge batch has null or repeated {key}: {row['rows']} rows, {row['keys']} distinct keys, "
            f"{row['null_keys']} null keys"
        )
    return sorted(row["parts"])


def merge_into_table(
    target: DataFrame,
    batch: DataFrame,
    path: str,
    key: str,
    when_matched: str = "update",
    partition_column: str = PARTITION_COLUMN,
    target_exists: bool = True,
    layout: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    key_decides_partition: bool = False,
) -> list[str]:
    """Merge ``batch`` into the partitioned table at ``path``; returns the months written.

    The batch is computed once (validation, the month list and the write then read it, not its lineage). It must have unique, non-null keys. Under ``ignore``
    only new keys are appended; under ``update`` the touched months are rebuilt from stored rows
    minus matched keys plus the batch, and written with dynamic partition overwrite. ``layout``
    arranges the merged rows just before they are written, since the joins by key scatter them. With
    ``key_decides_partition`` a key is looked for in the batch's months only; else in the whole table.
    """
    if when_matched not in ("update", "ignore"):
        raise ValueError(f"when_matched must be 'update' or 'ignore', not {when_matched!r}")
    frozen = computed_once(batch.select(*target.columns))
    months = batch_profile(frozen, key, partition_column)
    if not months:
        return []
    if not target_exists:
        append_partitioned(layout(frozen), path, partition_column)
        return months
    if key_decides_partition:
        target = target.where(F.col(partition_column).isin(months))
    if when_matched == "ignore":
        # Only keys are shuffled to find the stored ones, which are few as a rule.
        held = computed_once(frozen.select(key).join(target.select(key), on=key, how="left_semi"))
        new = frozen.join(held, on=key, how="left_anti")
        append_partitioned(layout(new), path, partition_column)
    else:
        if not key_decides_partition:
            # A key may be stored under another month than the batch gives it.
            held = target.select(key, partition_column).join(frozen.select(key), on=key, how="left_semi")
            months = sorted({*months, *(r[0] for r in held.select(partition_column).distinct().collect())})
        scope = target.where(F.col(partition_column).isin(months))
        overwrite_partitions(merge_rows(scope, frozen, key, "update"), path, partition_column, layout)
    return months
