"""Job catalogue: every warehouse job and report as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the landed tables ``trip_files``, ``zone_csv_lines`` and ``trip_codes`` as
Parquet. Jobs that write tables use a fresh workspace under the session's ``spark.checkpoint.dir``
and return what they wrote, read back. Report jobs compose the layers lazily, so one Spark plan
runs from the landed rows to the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.config import BRONZE_COLUMNS, DEFAULT_END_MONTH, DEFAULT_START_MONTH, STAGED_COLUMNS
from tripwright.operators.dedup import keep_first
from tripwright.operators.incremental import merge_into_table
from tripwright.plans import bronze as bronze_plan
from tripwright.plans import analysis, meters, models, profiles, reports, silver, sketches, staging, zone_history
from tripwright.plans.silver import day_clustered, first_load_order, read_pickup_dates
from tripwright.plans.quality import BuiltTables, duplicate_key_values, fact_orphans, not_null_failures
from tripwright.plans.quality import rejection_label_violations, test_suite
from tripwright.plans.warehouse import LandedInputs, TripWarehouse, WarehouseStore
from tripwright.sources.landing import month_range, read_table, scan_month_range as scan_months
from tripwright.sources.tables import new_workspace, overwrite_partitions, replace_table


def _warehouse(spark: SparkSession, tables_dir: str, materialize: bool = False) -> TripWarehouse:
    """Lazy layers over the landed tables. Jobs that read staging from several branches ask for it
    to be materialised once (a checkpoint) instead of being recomputed per branch."""
    return TripWarehouse.from_tables(spark, tables_dir, materialize=materialize)


def _store(spark: SparkSession, name: str) -> WarehouseStore:
    return WarehouseStore(spark, new_workspace(spark, name))


def _built(w: TripWarehouse) -> BuiltTables:
    return BuiltTables(
        silver_trips=w.silver,
        rejected_trips=w.rejected,
        silver_zones=w.zones,
        fact_trips=w.fact,
        dim_date=w.dim_date,
        dim_time=w.dim_time,
        dim_zone=w.dim_zone,
        dim_vendor=w.dim_vendor,
        dim_payment_type=w.dim_payment_type,
        dim_rate_code=w.dim_rate_code,
        codes=w.codes,
    )


# ---- Bronze ------------------------------------------------------------------------------------


def scan_month_range(
    spark: SparkSession, tables_dir: str, start_month: str = DEFAULT_START_MONTH, end_month: str = DEFAULT_END_MONTH
) -> DataFrame:
    """Every landed row of the files of an inclusive month range, tagged with the file month."""
    return scan_months(read_table(spark, tables_dir, "trip_files"), start_month, end_month)


def bronze_trip_load(
    spark: SparkSession, tables_dir: str, start_month: str = DEFAULT_START_MONTH, end_month: str = DEFAULT_END_MONTH
) -> DataFrame:
    """Load a month range into a Bronze table (partitioned by month); returns the table."""
    inputs = LandedInputs.read(spark, tables_dir)
    store = _store(spark, "bronze-load")
    return store.load_bronze(inputs.trip_files, start_month, end_month)


def monthly_file_load(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Load monthly trip files with typed columns (``yyyy-MM/*.parquet``) into Bronze; returns its rows with
    their trip_id.
    """
    loaded = bronze_plan.load_monthly_files(spark, landing_folder, _store(spark, "monthly-files").path("bronze/trips"))
    ids = staging.trip_identity(loaded).drop("source_record_id")
    return loaded.join(ids, ["source_file", "file_row_number"]).select(*BRONZE_COLUMNS, "trip_id")


def reissued_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each reissued file changes against its first delivery, to decide whether to correct its month."""
    return profiles.reissued_file_changes(read_table(spark, tables_dir, "trip_files"))


def rows_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per source month, in month order, after loading the full range."""
    return bronze_plan.rows_per_month(bronze_trip_load(spark, tables_dir))


def bronze_source_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: month, Bronze rows, row-number range, first load, last delivery and delivery count;
    audits loads and restarts.
    """
    w = _warehouse(spark, tables_dir)
    return bronze_plan.source_inventory(w.inputs.trip_files, w.bronze)


def bronze_reissued_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every file's first delivery, then the later deliveries; returns what they appended."""
    landed = read_table(spark, tables_dir, "trip_files")
    store = _store(spark, "bronze-reissue")
    path = store.path("bronze/trips")
    first = landed.groupBy("source_file").agg(F.min("delivered_at").alias("__first"))
    tagged = landed.join(first, "source_file")
    initial = tagged.where(F.col("delivered_at") == F.col("__first")).drop("__first")
    later = tagged.where(F.col("delivered_at") > F.col("__first")).drop("__first")
    bronze_plan.append_new_positions(spark, bronze_plan.positions_of(initial), path, _months(initial))
    before = store.bronze().select("source_file", "file_row_number")
    bronze_plan.append_new_positions(spark, bronze_plan.positions_of(later), path, _months(later))
    return store.bronze().join(before, ["source_file", "file_row_number"], "left_anti").select(*BRONZE_COLUMNS)


def _months(landed: DataFrame) -> list[str]:
    return sorted(r[0] for r in landed.select(F.substring("source_file", 1, 7)).distinct().collect())


def bronze_month_correction(spark: SparkSession, tables_dir: str, month: str = "2025-03") -> DataFrame:
    """Replace one Bronze month from its files' latest delivery, then fully refresh the layers."""
    inputs = LandedInputs.read(spark, tables_dir)
    store = _store(spark, "bronze-correction")
    store.load_bronze(inputs.trip_files)
    store.load_code_lists(inputs.trip_codes)
    corrected = bronze_plan.corrected_month(inputs.trip_files, month)
    overwrite_partitions(corrected, store.path("bronze/trips"))
    store.full_refresh()
    return store.bronze().where(F.col("source_month") == month)


def bronze_zone_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest copy of the zone lookup CSV into the Bronze zone table (four text fields), replacing
    it whole.
    """
    store = _store(spark, "bronze-zones")
    return store.load_bronze_zones(read_table(spark, tables_dir, "zone_csv_lines")).select(
        "location_id", "borough", "zone", "service_zone", "source_file", "loaded_at"
    )


def code_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and load the vendor, payment type and rate code lists as typed tables; a malformed or
    repeated code fails the job.
    """
    store = _store(spark, "code-lists")
    return store.load_code_lists(read_table(spark, tables_dir, "trip_codes"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source month, each top-level key of the raw records and how many Bronze rows carry it, to spot
    renamed or new fields.
    """
    return profiles.schema_drift_report(_warehouse(spark, tables_dir).bronze)


def timestamp_encoding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source month and role (pickup, dropoff), how many raw timestamps are absent, null, epochs of each
    unit, text or unparsable.
    """
    return profiles.timestamp_encoding_profile(_warehouse(spark, tables_dir).bronze)


# ---- staging ------------------------------------------------------------------------------------


def trip_field_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eighteen non-time fields of every Bronze row typed, renamed and defaulted, with the malformed-
    field flag.
    """
    return staging.typed_fields(_warehouse(spark, tables_dir).bronze)


def trip_timestamp_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff of every Bronze row as wall-clock timestamps, and the duration in minutes."""
    return staging.parsed_timestamps(_warehouse(spark, tables_dir).bronze)


def trip_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content identity (trip_id) and physical identity (source_record_id) of every Bronze row."""
    return staging.trip_identity(_warehouse(spark, tables_dir).bronze)


def trip_quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first of the ten ordered quality rules each Bronze row breaks, or null when it is valid."""
    return staging.trip_quality_labels(_warehouse(spark, tables_dir).bronze)


def staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, identified and labelled 29-column view of every Bronze row."""
    return _warehouse(spark, tables_dir).staged


def invalid_numeric_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source month and raw numeric key, Bronze rows whose value is present but does not convert."""
    return profiles.invalid_numeric_field_profile(_warehouse(spark, tables_dir).bronze)


def late_arriving_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup lies outside their file month, counted by file month and pickup month with the
    pickup range.
    """
    return profiles.late_arriving_trips(_warehouse(spark, tables_dir).staged)


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips found in more than one Bronze row: copies, the copy Silver keeps, and first and last load
    times.
    """
    w = _warehouse(spark, tables_dir, materialize=True)
    return profiles.duplicate_trip_report(w.staged, w.silver)


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per source month and rule, with their share of the month's Bronze rows."""
    w = _warehouse(spark, tables_dir, materialize=True)
    return profiles.rejection_summary(w.rejected, w.bronze)


# ---- Silver -------------------------------------------------------------------------------------


def _built_store(spark: SparkSession, tables_dir: str, name: str) -> WarehouseStore:
    inputs = LandedInputs.read(spark, tables_dir)
    store = _store(spark, name)
    store.load_bronze(inputs.trip_files)
    return store


def silver_trips_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver trips from all of Bronze (valid rows, first load of each trip), partitioned by month and
    clustered by day.
    """
    store = _built_store(spark, tables_dir, "silver-full")
    store.build_silver_full()
    return store.silver_trips()


def rejected_trips_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the rejected-trips audit table from all of Bronze: every invalid row with its rule, partitioned
    by month.
    """
    store = _built_store(spark, tables_dir, "rejected-full")
    store.build_rejected_full()
    return store.rejected_trips()


def silver_zones_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the current zone lookup into one row per numeric zone id with normalised labels, replacing the
    table.
    """
    store = _store(spark, "silver-zones")
    store.load_bronze_zones(read_table(spark, tables_dir, "zone_csv_lines"))
    return store.build_silver_zones()


def zone_lookup_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every data line of the current zone lookup: kept, invalid_id or duplicate_id, with
    placeholder counts.
    """
    return silver.zone_lookup_quality(_warehouse(spark, tables_dir).bronze_zones)


def trips_for_pickup_dates(
    spark: SparkSession, tables_dir: str, first_date: str = "2025-07-01", last_date: str = "2025-07-07"
) -> DataFrame:
    """Silver trips picked up in a date range, read from the month-partitioned, day-clustered table."""
    store = _built_store(spark, tables_dir, "silver-dates")
    store.build_silver_full()
    return read_pickup_dates(store.silver_trips(), first_date, last_date)


# ---- Gold ---------------------------------------------------------------------------------------


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One dimension, built from the one table it comes from."""
    store = _store(spark, name.replace("_", "-"))
    if name == "dim_zone":
        store.load_bronze_zones(read_table(spark, tables_dir, "zone_csv_lines"))
        store.build_silver_zones()
    elif name not in ("dim_date", "dim_time"):
        store.load_code_lists(read_table(spark, tables_dir, "trip_codes"))
    store.build_dimensions(name)
    return store.dim(name)


def dim_zone_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the zone dimension: Silver zones without lineage, plus an airport flag."""
    return _dimension(spark, tables_dir, "dim_zone")


def dim_vendor_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the vendor dimension from its code list, including the -1 member."""
    return _dimension(spark, tables_dir, "dim_vendor")


def dim_payment_type_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the payment type dimension from its code list, including the -1 member."""
    return _dimension(spark, tables_dir, "dim_payment_type")


def dim_rate_code_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the rate code dimension from its code list, including the -1 member."""
    return _dimension(spark, tables_dir, "dim_rate_code")


def dim_date_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the calendar dimension for the default date range."""
    return _dimension(spark, tables_dir, "dim_date")


def dim_time_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the minute-of-day dimension."""
    return _dimension(spark, tables_dir, "dim_time")


def fact_trips_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trip fact from Silver: date, time, zone and code keys, measures and lineage, partitioned by
    month.
    """
    store = _built_store(spark, tables_dir, "fact-full")
    store.load_code_lists(read_table(spark, tables_dir, "trip_codes"))
    store.build_silver_full()
    store.build_fact_full()
    return store.fact_trips()


def star_join_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with its nine keys resolved to role-prefixed dimension attributes; no row lost or
    repeated.
    """
    return _warehouse(spark, tables_dir).star()


# ---- data tests ---------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 34 not-null data tests, with the number of null rows each finds."""
    return not_null_failures(_built(_warehouse(spark, tables_dir, materialize=True)))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key value repeated in a column that must be unique (13 tests), with its count."""
    return duplicate_key_values(_built(_warehouse(spark, tables_dir, materialize=True)))


def check_fact_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null fact keys with no row in their dimension (9 tests), with the fact rows carrying them."""
    return fact_orphans(_built(_warehouse(spark, tables_dir, materialize=True)))


def check_rejection_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection labels outside the ten rule names, with counts (the accepted-values test)."""
    return rejection_label_violations(_warehouse(spark, tables_dir).rejected)


def data_test_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 57 data tests over the built layers, one row per test with its failure count."""
    return test_suite(_built(_warehouse(spark, tables_dir, materialize=True)))


def row_conservation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, Bronze rows reconciled with Silver, rejected, dropped duplicates and fact rows."""
    w = _warehouse(spark, tables_dir, materialize=True)
    return profiles.row_conservation_check(w.bronze, w.staged, w.silver, w.rejected, w.fact)


def load_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-water mark (greatest loaded_at) of Silver trips, rejected trips and the fact."""
    w = _warehouse(spark, tables_dir, materialize=True)
    return profiles.load_watermarks({"silver_trips": w.silver, "rejected_trips": w.rejected, "fact_trips": w.fact})


def unknown_code_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows mapped to the -1 member, by month, code role and the Silver code behind them."""
    w = _warehouse(spark, tables_dir, materialize=True)
    return reports.unknown_code_members(w.fact, w.silver)


# ---- whole-warehouse flows ----------------------------------------------------------------------


def warehouse_build_from_scratch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files to Bronze, Silver and Gold in a new warehouse, then all 57 data tests."""
    store = _store(spark, "warehouse")
    return store.build_from_scratch(LandedInputs.read(spark, tables_dir))


def warehouse_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild Silver trips, rejected trips and the fact from all of Bronze; report sizes and marks."""
    inputs = LandedInputs.read(spark, tables_dir)
    store = _store(spark, "full-refresh")
    store.load_bronze(inputs.trip_files)
    store.load_code_lists(inputs.trip_codes)
    store.full_refresh()
    return _target_sizes(store)


def late_trip_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips rejected only because a later month's file brought them, now booked in the month of their pickup."""
    inputs = LandedInputs.read(spark, tables_dir)
    store = _store(spark, "late-trips")
    store.load_bronze(inputs.trip_files)
    store.load_code_lists(inputs.trip_codes)
    store.full_refresh()
    return store.recover_late_trips().select(
        "trip_id", "source_month", "file_month", "source_file", "file_row_number", "loaded_at", "pickup_datetime", "dropoff_datetime",
        "pickup_location_id", "dropoff_location_id", "fare_amount", "total_amount",
    )


def _target_sizes(store: WarehouseStore) -> DataFrame:
    parts = []
    for name, df in [
        ("silver_trips", store.silver_trips()),
        ("rejected_trips", store.rejected_trips()),
        ("fact_trips", store.fact_trips()),
    ]:
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("loaded_at").alias("mark")).select(
                F.lit(name).alias("target"), "rows", "mark"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _replay_by_delivery(spark: SparkSession, tables_dir: str, name: str, builds: list[str]) -> WarehouseStore:
    """Load Bronze one delivery at a time and run the named incremental builds after each."""
    inputs = LandedInputs.read(spark, tables_dir)
    store = _store(spark, name)
    if "fact" in builds:
        store.load_code_lists(inputs.trip_codes)

    def after_each(_):
        for b in builds:
            getattr(store, f"incremental_{b}")()

    bronze_plan.load_deliveries_in_order(spark, inputs.trip_files, store.path("bronze/trips"), after_each)
    return store


def silver_trips_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay deliveries in order, building Silver incrementally after each; returns the final Silver table.
    """
    return _replay_by_delivery(spark, tables_dir, "silver-incremental", ["silver"]).silver_trips()


def silver_trips_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay deliveries in order, then rewrite the Silver table they left in many small files; returns the table."""
    store = _replay_by_delivery(spark, tables_dir, "silver-compaction", ["silver"])
    store.compact_silver()
    return store.silver_trips()


def rejected_trips_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay deliveries in order, merging rejected rows incrementally after each; returns the final table."""
    return _replay_by_delivery(spark, tables_dir, "rejected-incremental", ["rejected"]).rejected_trips()


def fact_trips_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay deliveries in order, building Silver then the fact incrementally after each; returns the final
    fact.
    """
    return _replay_by_delivery(spark, tables_dir, "fact-incremental", ["silver", "fact"]).fact_trips()


def incremental_fact_after_code_change(
    spark: SparkSession, tables_dir: str, code_set: str = "vendor", code: int = 2, changed_at: str = "2026-03-01"
) -> DataFrame:
    """Replay deliveries while a code joins its list at ``changed_at``; returns the final fact.

    Rows merged before keep the member -1. The first run after the change reads the last load again, so
    that load gets the code too; a full refresh would give it to all rows.
    """
    inputs = LandedInputs.read(spark, tables_dir)
    store = _store(spark, "code-change")
    added = F.col("code_set").eqNullSafe(code_set) & F.col("code").eqNullSafe(code)
    pending = [(datetime.min, inputs.trip_codes.where(~added)), (datetime.fromisoformat(changed_at), inputs.trip_codes)]

    def after_each(delivered_at: datetime) -> None:
        while pending and delivered_at >= pending[0][0]:
            store.load_code_lists(pending.pop(0)[1])
        store.incremental_silver()
        store.incremental_fact()

    bronze_plan.load_deliveries_in_order(spark, inputs.trip_files, store.path("bronze/trips"), after_each)
    return store.fact_trips()


def month_by_month_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one month at a time (all its deliveries, in order), run the incremental builds, count."""
    inputs = LandedInputs.read(spark, tables_dir)
    store = _store(spark, "replay")
    store.load_code_lists(inputs.trip_codes)
    months = month_range(DEFAULT_START_MONTH, DEFAULT_END_MONTH)
    apart = bronze_plan.deliveries_apart(scan_months(inputs.trip_files, months[0], months[-1]))
    rows = []
    for month in months:
        bronze_plan.load_apart(spark, apart.where(F.col("month") == month), store.path("bronze/trips"))
        store.incremental_silver()
        store.incremental_rejected()
        store.incremental_fact()
        rows.append((month, *_table_counts(store)))
    return spark.createDataFrame(
        rows, "step_month string, bronze_rows bigint, silver_rows bigint, rejected_rows bigint, fact_rows bigint"
    )


def _table_counts(store: WarehouseStore) -> list[int]:
    """Row counts of Bronze, Silver, rejected trips and the fact, in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        for i, df in enumerate([store.bronze(), store.silver_trips(), store.rejected_trips(), store.fact_trips()])
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["i"]: r["n"] for r in union.collect()}
    return [counts[i] for i in range(4)]


def keyed_upsert(spark: SparkSession, tables_dir: str, mode: str = "ignore", split_at: str = "2025-09-01") -> DataFrame:
    """Merge the trips loaded from ``split_at`` on into the Silver table built from earlier loads."""
    store = _built_store(spark, tables_dir, "upsert")
    split = F.lit(split_at).cast("timestamp_ntz")
    bronze = store.bronze()
    target_rows = silver.silver_trips(staging.staged_trips(bronze.where(F.col("loaded_at") < split)))
    target_rows.write.mode("overwrite").partitionBy("source_month").parquet(store.path("silver/trips"))
    later = staging.staged_trips(bronze.where(F.col("loaded_at") >= split)).where(F.col("dq_issue").isNull())
    batch = keep_first(later, ["trip_id"], first_load_order()).select(*STAGED_COLUMNS)
    merge_into_table(store.silver_trips(), batch, store.path("silver/trips"), "trip_id", mode, layout=day_clustered, key_decides_partition=True)
    return store.silver_trips()


# ---- reports ------------------------------------------------------------------------------------


def revenue_by_borough_period_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue by pickup borough, day period and payment type: the flagship report."""
    w = _warehouse(spark, tables_dir)
    return reports.revenue_by_borough_period_payment(w.fact, w.dim_zone, w.dim_time, w.dim_payment_type)


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day: trips, passengers, distance, revenue and mean duration."""
    return reports.daily_trip_summary(_warehouse(spark, tables_dir).fact)


def hourly_demand_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean fare by ISO weekday and pickup hour."""
    w = _warehouse(spark, tables_dir)
    return reports.hourly_demand_by_weekday(w.fact, w.dim_date)


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix: trips, revenue and mean distance per ordered zone pair."""
    return reports.zone_pair_flows(_warehouse(spark, tables_dir).fact)


def top_pickup_zones_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each source month."""
    w = _warehouse(spark, tables_dir)
    return reports.top_pickup_zones_per_month(w.fact, w.dim_zone)


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport against other pickups per month: trips, mean fare, airport fees and tolls."""
    w = _warehouse(spark, tables_dir)
    return reports.airport_trip_summary(w.fact, w.dim_zone)


def tip_rate_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips, fares and tip rate per payment type."""
    return reports.tip_rate_by_payment_type(_warehouse(spark, tables_dir).fact)


def rush_hour_speed_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed (distance over time) by pickup borough, rush hour against other hours."""
    w = _warehouse(spark, tables_dir)
    return reports.rush_hour_speed_by_borough(w.fact, w.dim_zone, w.dim_time)


def vendor_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per vendor and month, and each vendor's share of the month."""
    return reports.vendor_monthly_share(_warehouse(spark, tables_dir).fact)


def rate_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per rate code and month."""
    return reports.rate_code_mix(_warehouse(spark, tables_dir).fact)


def congestion_fees_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion, CBD and airport fee totals by month and pickup borough."""
    w = _warehouse(spark, tables_dir)
    return reports.congestion_fees_by_month(w.fact, w.dim_zone)


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per passenger count, unknown counts as their own group."""
    return reports.passenger_count_distribution(_warehouse(spark, tables_dir).fact)


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean distance per five-minute duration bucket."""
    return reports.trip_duration_histogram(_warehouse(spark, tables_dir).fact)


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per month with the change from the previous month."""
    return reports.month_over_month_growth(_warehouse(spark, tables_dir).fact)


def running_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per pickup day with its running total within the month."""
    return reports.running_daily_revenue(_warehouse(spark, tables_dir).fact)


def daily_zone_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones ranked by trips within each day (dense rank)."""
    return reports.daily_zone_rank(_warehouse(spark, tables_dir).fact)


def cross_borough_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's trips that end in another borough than they start."""
    w = _warehouse(spark, tables_dir)
    return reports.cross_borough_share(w.fact, w.dim_zone)


def store_and_forward_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, trips sent with store-and-forward, without it, and with the flag unknown."""
    return reports.store_and_forward_rate_by_vendor(_warehouse(spark, tables_dir).fact)


def weekend_vs_weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, weekend against weekday trips: counts and mean fare, distance and duration."""
    w = _warehouse(spark, tables_dir)
    return reports.weekend_vs_weekday_summary(w.fact, w.dim_date)


def charge_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and vendor, trips whose charges do not add up to their total, and the money unexplained."""
    return reports.charge_reconciliation(_warehouse(spark, tables_dir).fact)


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at one moment of each day, and when, to size the fleet."""
    return reports.peak_trips_under_way(_warehouse(spark, tables_dir).silver)


def trips_with_zones_at_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver trip with the zone names in force when it began, so that renamed zones leave past reports alone."""
    w = _warehouse(spark, tables_dir)
    path = f"{_store(spark, 'zone-history').root}/silver/zone_history"
    replace_table(zone_history.zone_history(w.inputs.zone_csv_lines), path)
    return zone_history.with_zones_at_pickup(w.silver, spark.read.parquet(path))


def revenue_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by month, borough and pickup zone with all subtotals and the grand total, in one table."""
    w = _warehouse(spark, tables_dir)
    return analysis.revenue_subtotals(w.fact, w.dim_zone)


def month_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether distances, durations, fares, tips or totals are distributed differently than in the month before."""
    return analysis.month_drift(_warehouse(spark, tables_dir).fact)


def zone_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each zone is in the network of trips, to place stands and chargers."""
    w = _warehouse(spark, tables_dir)
    return analysis.zone_importance(w.silver, w.dim_zone)


def zone_demand_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a pickup zone's daily demand moved to a new level."""
    return analysis.zone_demand_breaks(_warehouse(spark, tables_dir).silver)


# ---- sketches and models ------------------------------------------------------------------------


def approx_distinct_trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid trips per month from a HyperLogLog sketch."""
    return sketches.approx_distinct_trips_per_month(_warehouse(spark, tables_dir).staged)


def approx_fare_quantiles_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup borough."""
    w = _warehouse(spark, tables_dir)
    return sketches.approx_fare_quantiles_by_borough(w.fact, w.dim_zone)


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heaviest pickup-to-dropoff zone pairs with their trip counts."""
    return sketches.approx_top_routes(_warehouse(spark, tables_dir).fact)


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a fare model on trips before 2026 and predict the fare of every later trip."""
    w = _warehouse(spark, tables_dir)
    return models.fare_estimate(w.fact)


def hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected trips per borough and hour of January to August 2026, learned from 2025, to plan shifts."""
    w = _warehouse(spark, tables_dir)
    return models.hourly_demand(w.fact, w.dim_zone)


def trip_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip against the fare and the duration that its distance leads one to expect, flagging outliers."""
    return meters.trip_anomalies(_warehouse(spark, tables_dir, materialize=True).fact)


def trip_anomaly_model_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which inspected trips the anomaly model flags, beside what the inspectors found."""
    fact = _warehouse(spark, tables_dir).fact
    return meters.judged_inspections(fact, read_table(spark, tables_dir, "meter_inspections"))
