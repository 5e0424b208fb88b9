"""The physical plans keep the properties that make the jobs scale.

Filters reach the Parquet scan, each raw record is parsed once, deduplication trims each key to one
row before the shuffle, and dimensions are broadcast rather than shuffled against the fact.
"""

from pyspark.sql import functions as F

from tripwright.plans import bronze as bronze_plan
from tripwright.plans.reports import revenue_by_borough_period_payment
from tripwright.plans.silver import read_pickup_dates
from tripwright.plans.warehouse import TripWarehouse, WarehouseStore
from tripwright.sources.landing import scan_month_range
from tripwright.sources.tables import new_workspace


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_month_range_is_pushed_to_the_scan(spark, tiny_dir):
    landed = spark.read.parquet(f"{tiny_dir}/trip_files.parquet")
    plan = _executed(scan_month_range(landed, "2025-03", "2025-04"))
    assert "GreaterThanOrEqual(source_file,2025-03)" in plan
    assert "LessThan(source_file,2025-05)" in plan


def test_month_counts_read_no_record_text(spark, tiny_dir):
    w = TripWarehouse.from_tables(spark, tiny_dir)
    scans = [line for line in _executed(bronze_plan.rows_per_month(w.bronze)).split("\n") if "FileScan parquet" in line]
    assert scans and all("record" not in s for s in scans)


def test_staging_parses_each_record_once(spark, tiny_dir):
    w = TripWarehouse.from_tables(spark, tiny_dir)
    plan = _optimized(w.staged.where(F.col("dq_issue").isNull()))
    assert plan.count("from_json") == 1


def test_dedup_limits_each_key_before_the_shuffle(spark, tiny_dir):
    w = TripWarehouse.from_tables(spark, tiny_dir)
    lines = _executed(w.silver).split("\n")
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(trip_id" in line)
    below = [line for line in lines[exchange + 1 :] if "WindowGroupLimit [trip_id" in line]
    assert below and "Partial" in below[0]


def test_reports_broadcast_dimensions(spark, tiny_dir):
    w = TripWarehouse.from_tables(spark, tiny_dir)
    plan = _executed(revenue_by_borough_period_payment(w.fact, w.dim_zone, w.dim_time, w.dim_payment_type))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_reads_prune_months_and_push_the_range(spark, tiny_dir):
    store = WarehouseStore(spark, new_workspace(spark, "test-dates"))
    store.load_bronze(spark.read.parquet(f"{tiny_dir}/trip_files.parquet"))
    store.build_silver_full()
    plan = _executed(read_pickup_dates(store.silver_trips(), "2025-07-01", "2025-07-07"))
    assert "PartitionFilters: [isnotnull(source_month" in plan and "(source_month" in plan
    assert "GreaterThanOrEqual(pickup_datetime,2025-07-01T00:00)" in plan


def test_bronze_append_reads_only_key_columns_of_touched_months(spark, tiny_dir):
    path = new_workspace(spark, "test-keys") + "/bronze"
    landed = spark.read.parquet(f"{tiny_dir}/trip_files.parquet")
    bronze_plan.load_bronze(spark, landed, path, "2025-01", "2025-02")
    rows = bronze_plan.landed_rows(landed, "2025-02", "2025-03")
    existing = bronze_plan.read_bronze(spark, path).where(F.col("source_month").isin(["2025-02", "2025-03"]))
    plan = _executed(rows.join(existing.select("source_file", "file_row_number"), ["source_file", "file_row_number"], "left_anti"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "bronze" in line]
    assert scans and all("raw_record" not in s for s in scans)
    assert all("PartitionFilters: [" in s and "source_month" in s for s in scans)
