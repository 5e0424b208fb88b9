"""Data tests pass on clean tables and catch planted faults of each kind."""

from tripwright.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_relationship,
    check_unique,
    duplicate_keys,
    null_counts,
    orphan_keys,
)


def test_not_null_and_counts(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "k bigint, v string")
    assert check_not_null(df, "k").count() == 1
    counts = {r.column_name: r.failures for r in null_counts(df, "t", ["k", "v"]).collect()}
    assert counts == {"k": 1, "v": 1}


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert [(r.k, r.occurrences) for r in check_unique(df, "k").collect()] == [(1, 2)]
    dup = duplicate_keys(df, "t", "k").collect()
    assert [(r.key_value, r.occurrences) for r in dup] == [("1", 2)]


def test_unique_within_group(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("a", 1)], "s string, k bigint")
    dup = duplicate_keys(df, "t", "k", within=["s"]).collect()
    assert [(r.key_value, r.occurrences) for r in dup] == [("1", 2)]


def test_relationships(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "fk bigint")
    parent = spark.createDataFrame([(1,)], "pk bigint")
    assert check_relationship(child, "fk", parent, "pk").count() == 2
    orphans = orphan_keys(child, [("fk", parent, "pk")]).collect()
    assert [(r.fk_column, r.key_value, r.rows) for r in orphans] == [("fk", 2, 2)]


def test_accepted_values(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), (None,)], "v string")
    got = {r.v: r.rows for r in check_accepted_values(df, "v", ["a"]).collect()}
    assert got == {"A": 1, "a ": 1}
