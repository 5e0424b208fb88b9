"""The whole trip warehouse: lazy layer plans, and the write flows that materialise them.

``TripWarehouse`` gives every layer as a lazy DataFrame computed from the landed inputs, which is
what reports and tests compose. ``WarehouseStore`` writes the layers as Parquet tables under one
root folder and runs the incremental builds against them:

    <root>/bronze/trips        partitioned by source_month
    <root>/bronze/zones
    <root>/silver/trips        partitioned by source_month, clustered by pickup day
    <root>/silver/rejected     partitioned by source_month
    <root>/silver/zones
    <root>/silver/codes/<set>
    <root>/gold/dim_*          six dimensions
    <root>/gold/fact_trips     partitioned by source_month, clustered by pickup day
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwright.config import (
    DEFAULT_CALENDAR_END,
    DEFAULT_CALENDAR_START,
    DEFAULT_END_MONTH,
    DEFAULT_START_MONTH,
    FACT_COLUMNS,
    STAGED_COLUMNS,
)
from tripwright.plans import bronze as bronze_plan
from tripwright.plans import gold, late_trips, silver
from tripwright.plans.compaction import compact, finish_compaction
from tripwright.plans.staging import staged_trips
from tripwright.operators.incremental import incremental_filter, mark_value, merge_into_table, without_stored
from tripwright.plans.quality import BuiltTables, test_suite
from tripwright.sources.landing import TRIP_CODES, TRIP_FILES, ZONE_CSV_LINES, read_table
from tripwright.sources.tables import computed_once, read_or_empty, remove_rows, replace_table, table_exists


@dataclass
class LandedInputs:
    """The three landed tables: trip file rows, zone CSV lines and code lists."""

    trip_files: DataFrame
    zone_csv_lines: DataFrame
    trip_codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "LandedInputs":
        return cls(
            read_table(spark, tables_dir, TRIP_FILES),
            read_table(spark, tables_dir, ZONE_CSV_LINES),
            read_table(spark, tables_dir, TRIP_CODES),
        )


class TripWarehouse:
    """Every layer as a lazy DataFrame over the landed inputs; nothing is written."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: LandedInputs,
        start_month: str = DEFAULT_START_MONTH,
        end_month: str = DEFAULT_END_MONTH,
        calendar_start: str = DEFAULT_CALENDAR_START,
        calendar_end: str = DEFAULT_CALENDAR_END,
        materialize: bool = False,
    ):
        self.spark = spark
        self.inputs = inputs
        self.materialize = materialize
        self.start_month, self.end_month = start_month, end_month
        self.calendar_start, self.calendar_end = calendar_start, calendar_end

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kwargs) -> "TripWarehouse":
        return cls(spark, LandedInputs.read(spark, tables_dir), **kwargs)

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_plan.landed_rows(self.inputs.trip_files, self.start_month, self.end_month)

    @cached_property
    def staged(self) -> DataFrame:
        """Staged rows; with ``materialize`` they are checkpointed once for their many consumers."""
        staged = staged_trips(self.bronze)
        return computed_once(staged) if self.materialize else staged

    @cached_property
    def silver(self) -> DataFrame:
        """Silver trips; with ``materialize`` they are deduplicated once for their many consumers."""
        trips = silver.silver_trips(self.staged)
        return computed_once(trips) if self.materialize else trips

    @cached_property
    def rejected(self) -> DataFrame:
        return silver.rejected_trips(self.staged)

    @cached_property
    def bronze_zones(self) -> DataFrame:
        return silver.bronze_zones(self.inputs.zone_csv_lines)

    @cached_property
    def zones(self) -> DataFrame:
        return silver.silver_zones(self.bronze_zones)

    @property
    def codes(self) -> DataFrame:
        return self.inputs.trip_codes

    @cached_property
    def dim_zone(self) -> DataFrame:
        return gold.dim_zone(self.zones)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_time(self) -> DataFrame:
        return gold.dim_time(self.spark)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return gold.dim_vendor(self.codes)

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return gold.dim_payment_type(self.codes)

    @cached_property
    def dim_rate_code(self) -> DataFrame:
        return gold.dim_rate_code(self.codes)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_trips(self.silver, self.codes)

    def star(self) -> DataFrame:
        return gold.star_join(
            self.fact,
            self.dim_date,
            self.dim_time,
            self.dim_zone,
            self.dim_vendor,
            self.dim_payment_type,
            self.dim_rate_code,
        )




STAGED_DDL = (
    "trip_id string, source_record_id string, vendor_id bigint, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance_miles decimal(12,2), "
    "rate_code_id bigint, is_store_and_forward boolean, pickup_location_id bigint, "
    "dropoff_location_id bigint, payment_type_id bigint, fare_amount decimal(12,2), "
    "extra_amount decimal(12,2), mta_tax_amount decimal(12,2), tip_amount decimal(12,2), "
    "tolls_amount decimal(12,2), improvement_surcharge_amount decimal(12,2), total_amount decimal(12,2), "
    "congestion_surcharge_amount decimal(12,2), airport_fee_amount decimal(12,2), "
    "cbd_congestion_fee_amount decimal(12,2), trip_duration_minutes decimal(18,6), "
    "has_invalid_numeric boolean, source_month string, source_file string, file_row_number bigint, "
    "loaded_at timestamp_ntz, dq_issue string"
)

FACT_DDL = (
    "trip_id string, pickup_date_key int, pickup_time_key int, dropoff_date_key int, dropoff_time_key int, "
    "pickup_location_id bigint, dropoff_location_id bigint, vendor_id bigint, payment_type_id bigint, "
    "rate_code_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "is_store_and_forward boolean, passenger_count bigint, trip_distance_miles decimal(12,2), "
    "trip_duration_minutes decimal(18,6), fare_amount decimal(12,2), extra_amount decimal(12,2), "
    "mta_tax_amount decimal(12,2), tip_amount decimal(12,2), tolls_amount decimal(12,2), "
    "improvement_surcharge_amount decimal(12,2), congestion_surcharge_amount decimal(12,2), "
    "airport_fee_amount decimal(12,2), cbd_congestion_fee_amount decimal(12,2), total_amount decimal(12,2), "
    "source_month string, source_file string, loaded_at timestamp_ntz"
)

CODE_COLUMNS = ["code_set", "code", "name", "description"]
CODE_SETS = ("vendor", "payment_type", "rate_code")


def validate_code_lists(codes: DataFrame) -> DataFrame:
    """The code lists typed as declared; fails on an unknown set, a non-integer code or a repeated (set, code)."""
    typed = codes.select(
        F.col("code_set").cast("string").alias("code_set"),
        F.col("code").alias("__raw_code"),
        F.col("code").cast("string").try_cast("bigint").alias("code"),
        F.col("name").cast("string").alias("name"),
        F.col("description").cast("string").alias("description"),
    )
    problems = (
        typed.groupBy("code_set", "code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("code").isNull() | F.col("code_set").isNull() | ~F.col("code_set").isin(*CODE_SETS)).alias("bad"),
        )
        .where((F.col("n") > 1) | (F.col("bad") > 0))
        .limit(1)
        .collect()
    )
    if problems:
        p = problems[0]
        raise ValueError(
            f"malformed code list row: code_set={p['code_set']!r} code={p['code']!r} "
            f"(rows={p['n']}, unparsable or unknown={p['bad']})"
        )
    return typed.select("code_set", "code", "name", "description")


class WarehouseStore:
    """The warehouse written as Parquet tables under ``root``, with full and incremental builds."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar_start: str = DEFAULT_CALENDAR_START,
        calendar_end: str = DEFAULT_CALENDAR_END,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.calendar_start, self.calendar_end = calendar_start, calendar_end
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- reading ------------------------------------------------------------------------------
    def bronze(self) -> DataFrame:
        return bronze_plan.read_bronze(self.spark, self.path("bronze/trips"))

    def _read(self, name: str, ddl: str, columns: list[str]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        return read_or_empty(self.spark, self.path(name), schema).select(*columns)

    def silver_trips(self) -> DataFrame:
        return self._read("silver/trips", STAGED_DDL, STAGED_COLUMNS)

    def rejected_trips(self) -> DataFrame:
        return self._read("silver/rejected", STAGED_DDL, STAGED_COLUMNS)

    def fact_trips(self) -> DataFrame:
        return self._read("gold/fact_trips", FACT_DDL, FACT_COLUMNS)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether the table was written: known for tables this store wrote, else looked up."""
        if name in self._written:
            return True
        found = table_exists(self.spark, self.path(name))
        if found:
            self._written.add(name)
        return found

    # ---- Bronze -------------------------------------------------------------------------------
    def load_bronze(self, trip_files: DataFrame, start: str = DEFAULT_START_MONTH, end: str = DEFAULT_END_MONTH) -> DataFrame:
        return bronze_plan.load_bronze(self.spark, trip_files, self.path("bronze/trips"), start, end)

    def load_bronze_zones(self, zone_lines: DataFrame) -> DataFrame:
        rows = silver.bronze_zones(zone_lines).drop("line_number")
        replace_table(rows, self.path("bronze/zones"))
        return self.table("bronze/zones")

    def load_code_lists(self, codes: DataFrame) -> DataFrame:
        """Validate and write the vendor, payment type and rate code tables; returns all codes."""
        typed = validate_code_lists(codes)
        for code_set in CODE_SETS:
            replace_table(typed.where(F.col("code_set") == code_set), self.path(f"silver/codes/{code_set}"))
        return self.codes()

    def codes(self) -> DataFrame:
        parts = [self.table(f"silver/codes/{s}").select(*CODE_COLUMNS) for s in CODE_SETS]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    # ---- Silver -------------------------------------------------------------------------------
    def _staged_frozen(self, bronze: DataFrame) -> DataFrame:
        """Staged rows of a Bronze batch, checkpointed once so that several builds can share them."""
        return computed_once(staged_trips(bronze))

    def build_silver_full(self, staged: DataFrame | None = None) -> None:
        staged = staged if staged is not None else staged_trips(self.bronze())
        _replace_partitioned(silver.day_clustered(silver.silver_trips(staged)), self.path("silver/trips"))

    def build_rejected_full(self, staged: DataFrame | None = None) -> None:
        staged = staged if staged is not None else staged_trips(self.bronze())
        _replace_partitioned(silver.audit_clustered(silver.rejected_trips(staged)), self.path("silver/rejected"))

    def build_silver_zones(self) -> DataFrame:
        replace_table(silver.silver_zones(self.table("bronze/zones")), self.path("silver/zones"))
        return self.table("silver/zones")

    # ---- Gold ---------------------------------------------------------------------------------
    def build_dimensions(self, *names: str) -> None:
        """Build the named dimensions (default: all six), each from its own source only."""
        dims = {
            "dim_date": lambda: gold.dim_date(self.spark, self.calendar_start, self.calendar_end),
            "dim_time": lambda: gold.dim_time(self.spark),
            "dim_zone": lambda: gold.dim_zone(self.table("silver/zones")),
            "dim_vendor": lambda: gold.dim_vendor(self.codes()),
            "dim_payment_type": lambda: gold.dim_payment_type(self.codes()),
            "dim_rate_code": lambda: gold.dim_rate_code(self.codes()),
        }
        for name in names or dims:
            replace_table(dims[name]().coalesce(1), self.path(f"gold/{name}"))

    def dim(self, name: str) -> DataFrame:
        return self.table(f"gold/{name}")

    def build_fact_full(self) -> None:
        """The fact from stored Silver: a per-row projection, so Silver's day clustering carries over."""
        fact = gold.fact_trips(self.silver_trips(), self.codes())
        _replace_partitioned(fact, self.path("gold/fact_trips"))

    # ---- incremental builds -------------------------------------------------------------------
    def _incremental(self, name: str, target: DataFrame, upstream: DataFrame, derive, key: str, when_matched: str, layout):
        """Shared incremental step: read the target's mark, take upstream rows loaded at or after
        it (all rows on a first run), derive the batch and merge it by ``key``.

        Where stored rows are kept, those of the last load need not be derived again."""
        exists = self.exists(name)
        # Recovered trips may come from loads that the target has not taken in yet.
        loaded = target.where(late_trips.file_month() == F.col("source_month"))
        batch = upstream
        if exists:
            mark = mark_value(loaded)
            batch = incremental_filter(upstream, mark)
            if when_matched == "ignore":
                batch = without_stored(batch, target, mark, bronze_plan.POSITION)
        months = merge_into_table(
            target,
            derive(batch),
            self.path(name),
            key,
            when_matched,
            target_exists=exists,
            layout=layout,
            key_decides_partition=True,
        )
        if months:
            self._written.add(name)
        return months

    def incremental_silver(self) -> list[str]:
        """Merge valid Bronze rows loaded at or after Silver's mark; stored trips are kept."""
        finish_compaction(self.spark, self.path("silver/trips"))
        return self._incremental(
            "silver/trips",
            self.silver_trips(),
            self.bronze(),
            lambda b: silver.silver_trips(staged_trips(b)),
            "trip_id",
            "ignore",
            silver.day_clustered,
        )

    def compact_silver(self, tile_bytes: int = 128 << 20) -> None:
        """Rewrite the stored trips into few files per month, each a tile of pickup times and zones."""
        compact(self.spark, self.path("silver/trips"), STAGED_DDL, tile_bytes)

    def incremental_rejected(self) -> list[str]:
        """Merge invalid Bronze rows loaded at or after the mark, overwriting matched positions.

        Rows that :meth:`recover_late_trips` brought back stay out.
        """
        return self._incremental(
            "silver/rejected",
            self.rejected_trips(),
            self.bronze(),
            lambda b: self._not_recovered(silver.rejected_trips(staged_trips(b))),
            "source_record_id",
            "update",
            silver.audit_clustered,
        )

    def incremental_fact(self) -> list[str]:
        """Merge fact rows of Silver trips loaded at or after the fact's mark, overwriting matches."""
        codes = self.codes()
        return self._incremental(
            "gold/fact_trips",
            self.fact_trips(),
            self.silver_trips(),
            lambda b: gold.fact_trips(b, codes),
            "trip_id",
            "update",
            silver.day_clustered,
        )

    # ---- late trips ---------------------------------------------------------------------------
    def _recovered_from(self, late: DataFrame) -> DataFrame:
        """Silver trips that came from the given late rows; reads only the months in which these belong."""
        trips = late_trips.recovered_trips(self.silver_trips().where(F.col("source_month").isin(late_trips.pickup_months(late))))
        return trips.join(late.select("source_record_id"), "source_record_id", "left_semi")

    def _not_recovered(self, rejected: DataFrame) -> DataFrame:
        if not self.exists("silver/trips"):
            return rejected
        rejected = computed_once(rejected)
        recovered = self._recovered_from(late_trips.late_rows(rejected))
        return rejected.join(recovered.select("source_record_id"), "source_record_id", "left_anti")

    def recover_late_trips(self) -> DataFrame:
        """Book trips that were rejected only for coming in a later month's file; returns all trips recovered so far.

        They join Silver and the fact in the month of their pickup, unless Silver holds the same trip, and leave the
        rejected trips. A repeated run changes nothing, and one that stopped halfway is completed by the next. A
        full refresh starts from Bronze again, so run this after it.
        """
        finish_compaction(self.spark, self.path("silver/trips"))
        late = computed_once(late_trips.late_rows(self.rejected_trips()))
        merge = dict(layout=silver.day_clustered, key_decides_partition=True)
        merge_into_table(self.silver_trips(), late_trips.rebooked(late), self.path("silver/trips"), "trip_id", "ignore", **merge)
        recovered = computed_once(self._recovered_from(late))
        if self.exists("gold/fact_trips"):
            fact = gold.fact_trips(recovered, self.codes())
            merge_into_table(self.fact_trips(), fact, self.path("gold/fact_trips"), "trip_id", "update", **merge)
        gone = recovered.select("source_record_id", F.col("file_month").alias("source_month"))
        remove_rows(self.rejected_trips(), gone, self.path("silver/rejected"), "source_record_id", silver.audit_clustered)
        return late_trips.recovered_trips(self.silver_trips())

    # ---- tests --------------------------------------------------------------------------------
    def built_tables(self):
        return BuiltTables(
            silver_trips=self.silver_trips(),
            rejected_trips=self.rejected_trips(),
            silver_zones=self.table("silver/zones"),
            fact_trips=self.fact_trips(),
            dim_date=self.dim("dim_date"),
            dim_time=self.dim("dim_time"),
            dim_zone=self.dim("dim_zone"),
            dim_vendor=self.dim("dim_vendor"),
            dim_payment_type=self.dim("dim_payment_type"),
            dim_rate_code=self.dim("dim_rate_code"),
            codes=self.codes(),
        )

    def run_tests(self) -> DataFrame:
        return test_suite(self.built_tables())

    # ---- whole flows --------------------------------------------------------------------------
    def full_refresh(self) -> None:
        """Rebuild Silver trips, rejected trips and the fact from all of Bronze, ignoring stored rows."""
        staged = self._staged_frozen(self.bronze())
        self.build_silver_full(staged)
        self.build_rejected_full(staged)
        self.build_fact_full()

    def build_from_scratch(
        self,
        inputs: LandedInputs,
        start: str = DEFAULT_START_MONTH,
        end: str = DEFAULT_END_MONTH,
    ) -> DataFrame:
        """Landed files to Bronze, Silver and Gold, then all data tests; returns the test results."""
        self.load_bronze(inputs.trip_files, start, end)
        self.load_bronze_zones(inputs.zone_csv_lines)
        self.load_code_lists(inputs.trip_codes)
        staged = self._staged_frozen(self.bronze())
        self.build_silver_full(staged)
        self.build_rejected_full(staged)
        self.build_silver_zones()
        self.build_dimensions()
        self.build_fact_full()
        return self.run_tests()


def _replace_partitioned(df: DataFrame, path: str) -> None:
    """Replace a month-partitioned table whole."""
    df.write.mode("overwrite").partitionBy("source_month").parquet(path)
