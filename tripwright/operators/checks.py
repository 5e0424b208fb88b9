"""Declarative data tests. Each returns its violations; a test passes when it returns no rows.

Counting versions for a whole suite scan each table once: all not-null counts of a table come
from one aggregate, and all foreign keys of a table from one grouped pass over a stacked column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.lookup import bounded_broadcast


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their count (partial aggregation first)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null child keys with no parent row."""
    parent_keys = bounded_broadcast(parent.select(F.col(field).alias("__parent_key")).distinct())
    return child.where(F.col(column).isNotNull()).join(
        parent_keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Non-null values outside ``values`` (exact comparison), with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column with the number of nulls, from a single aggregate over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, failures)").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("failures").cast("bigint")
    )


def duplicate_keys(df: DataFrame, table_name: str, column: str, within: list[str] | None = None) -> DataFrame:
    """Repeated non-null key values (as text) with their counts, optionally within a group."""
    group = (within or []) + [column]
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            F.col("occurrences").cast("bigint"),
        )
    )


def orphan_keys(child: DataFrame, relations: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Orphan foreign-key values of several columns of ``child`` in one pass.

    ``relations`` holds (child column, parent DataFrame, parent column). The child is scanned once:
    its key columns are stacked into (fk_column, key_value) and counted with partial aggregation, so
    the shuffle carries one row per distinct key value rather than one per child row.
    """
    stacked = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c, _, _ in relations)
    counts = (
        child.selectExpr(f"stack({len(relations)}, {stacked}) as (fk_column, key_value)")
        .where(F.col("key_value").isNotNull())
        .groupBy("fk_column", "key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = None
    for c, parent, field in relations:
        keys = parent.select(F.lit(c).alias("fk_column"), F.col(field).cast("bigint").alias("key_value"))
        parents = keys if parents is None else parents.unionByName(keys)
    parents = bounded_broadcast(parents.distinct())
    return counts.join(parents, ["fk_column", "key_value"], "left_anti").select(
        "fk_column", "key_value", F.col("rows").cast("bigint")
    )
