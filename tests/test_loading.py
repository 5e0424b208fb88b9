"""Bronze loading is re-runnable, restartable and position-based; merges never delete."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import record
from tripwright.operators.incremental import merge_into_table, merge_rows
from tripwright.plans import bronze as bronze_plan
from tripwright.sources.landing import month_range, scan_month_range
from tripwright.sources.tables import computed_once, new_workspace

JAN = "2025-01/yellow_tripdata_2025-01-c000.parquet"
FEB = "2025-02/yellow_tripdata_2025-02-c000.parquet"
D1, D2, D3 = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 21)


def landed(spark):
    rows = [
        (JAN, 1, D1, record()),
        (JAN, 2, D1, record(tip_amount=1)),
        (JAN, 2, D1, record(tip_amount=1)),  # an exact repeat of the landed row
        (FEB, 1, D2, record(tpep_pickup_datetime="2025-02-03 10:00:00", tpep_dropoff_datetime="2025-02-03 10:20:00")),
        (JAN, 1, D3, record(tip_amount=9)),  # a second delivery edits a known position
        (JAN, 3, D3, record(tip_amount=3)),  # and appends a new one
    ]
    return spark.createDataFrame(
        rows, "source_file string, file_row_number bigint, delivered_at timestamp_ntz, record string"
    )


def test_month_range_validation():
    assert month_range("2025-11-15", "2026-02") == ["2025-11", "2025-12", "2026-01", "2026-02"]
    with pytest.raises(ValueError):
        month_range("2025-03", "2025-01")
    with pytest.raises(ValueError):
        month_range("2025-13", "2026-01")


def test_scan_month_range_keeps_every_delivery(spark):
    rows = scan_month_range(landed(spark), "2025-01", "2025-01").collect()
    assert len(rows) == 5 and {r.source_month for r in rows} == {"2025-01"}


def test_bronze_load_is_position_based_and_rerunnable(spark):
    path = new_workspace(spark, "test-bronze") + "/bronze"
    first = bronze_plan.load_bronze(spark, landed(spark), path, "2025-01", "2025-02").collect()
    again = bronze_plan.load_bronze(spark, landed(spark), path, "2025-01", "2025-02").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    by_pos = {(r.source_file, r.file_row_number): r for r in first}
    assert len(by_pos) == len(first) == 4
    assert by_pos[(JAN, 1)].loaded_at == D1 and '"tip_amount": 2.3' in by_pos[(JAN, 1)].raw_record
    assert by_pos[(JAN, 3)].loaded_at == D3


def test_deliveries_in_order_equal_one_shot_load(spark):
    one = new_workspace(spark, "test-oneshot") + "/bronze"
    step = new_workspace(spark, "test-steps") + "/bronze"
    bronze_plan.load_bronze(spark, landed(spark), one, "2025-01", "2025-02")
    seen = []
    bronze_plan.load_deliveries_in_order(spark, landed(spark), step, seen.append)
    assert seen == [D1, D2, D3]
    a = bronze_plan.read_bronze(spark, one).collect()
    b = bronze_plan.read_bronze(spark, step).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_each_delivery_is_read_from_its_own_files(spark):
    apart = bronze_plan.deliveries_apart(landed(spark))
    assert apart.count() == 6
    files = apart.groupBy("_metadata.file_path").agg(F.count_distinct("delivered_at", "month").alias("n"))
    assert {r.n for r in files.collect()} == {1}


def test_computed_rows_are_kept_in_files_read_by_column(spark):
    kept = computed_once(landed(spark))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, landed(spark).collect()))
    assert kept.inputFiles() and all(f.endswith(".parquet") for f in kept.inputFiles())


def test_restart_after_partial_month(spark):
    full = new_workspace(spark, "test-full") + "/bronze"
    bronze_plan.load_bronze(spark, landed(spark), full)
    partial = new_workspace(spark, "test-partial") + "/bronze"
    rows = bronze_plan.landed_rows(landed(spark), "2025-01", "2025-02")
    # A stop midway leaves some rows of January written.
    bronze_plan.append_new_positions(spark, rows.where(F.col("file_row_number") == 1), partial, ["2025-01"])
    bronze_plan.load_bronze(spark, landed(spark), partial)
    a = bronze_plan.read_bronze(spark, full).collect()
    b = bronze_plan.read_bronze(spark, partial).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_reissued_positions(spark):
    rows = bronze_plan.reissued_positions(landed(spark)).collect()
    assert [(r.source_file, r.file_row_number, r.loaded_at) for r in rows] == [(JAN, 3, D3)]


def test_corrected_month_takes_latest_delivery(spark):
    rows = {r.file_row_number: r for r in bronze_plan.corrected_month(landed(spark), "2025-01").collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].loaded_at == D3 and '"tip_amount": 9' in rows[1].raw_record


KV = "k string, v bigint, source_month string"


def test_merge_rows_update_and_ignore(spark):
    target = spark.createDataFrame([("a", 1, "m1"), ("b", 1, "m1")], KV)
    batch = spark.createDataFrame([("b", 2, "m1"), ("c", 2, "m1")], KV)
    upd = {r.k: r.v for r in merge_rows(target, batch, "k", "update").collect()}
    ign = {r.k: r.v for r in merge_rows(target, batch, "k", "ignore").collect()}
    assert upd == {"a": 1, "b": 2, "c": 2}
    assert ign == {"a": 1, "b": 1, "c": 2}


def test_merge_into_table_rewrites_only_touched_months(spark):
    path = new_workspace(spark, "test-merge") + "/t"
    start = spark.createDataFrame([("a", 1, "m1"), ("b", 1, "m2")], KV)
    merge_into_table(start.limit(0), start, path, "k", target_exists=False)
    target = spark.read.parquet(path)
    batch = spark.createDataFrame([("a", 5, "m1"), ("c", 5, "m1")], KV)
    assert merge_into_table(target.select("k", "v", "source_month"), batch, path, "k", "update") == ["m1"]
    got = {r.k: (r.v, r.source_month) for r in spark.read.parquet(path).collect()}
    assert got == {"a": (5, "m1"), "b": (1, "m2"), "c": (5, "m1")}
    again = merge_into_table(spark.read.parquet(path).select("k", "v", "source_month"), batch, path, "k", "update")
    assert again == ["m1"]
    assert {r.k: r.v for r in spark.read.parquet(path).collect()} == {"a": 5, "b": 1, "c": 5}


@pytest.mark.parametrize("bad", [[("x", 1, "m1"), ("x", 2, "m1")], [(None, 1, "m1")]])
def test_merge_rejects_null_or_repeated_keys(spark, bad):
    path = new_workspace(spark, "test-bad-merge") + "/t"
    batch = spark.createDataFrame(bad, KV)
    with pytest.raises(ValueError):
        merge_into_table(batch.limit(0), batch, path, "k", target_exists=False)


def test_rows_of_the_last_load_that_are_stored_are_not_taken_again(spark):
    from tripwright.operators.incremental import without_stored

    first, last, later = (dt.datetime(2025, m, 1) for m in (3, 4, 5))
    schema = "source_file string, file_row_number bigint, loaded_at timestamp_ntz, record string"
    target = spark.createDataFrame([("a", 1, first, "x"), ("a", 2, last, "x")], schema)
    batch = spark.createDataFrame([("a", 2, last, "x"), ("a", 3, last, "y"), (None, None, last, "n"), ("a", 2, later, "z")], schema)
    left = without_stored(batch, target, last, ["source_file", "file_row_number"])
    assert left.columns == batch.columns
    assert sorted(r.record for r in left.collect()) == ["n", "y", "z"]

