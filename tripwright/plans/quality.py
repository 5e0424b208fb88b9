"""The 57 declared data tests of the warehouse, and the suite that runs them.

34 not-null, 13 unique, 9 relationship and 1 accepted-values test. Each table is scanned once per
test kind: all its not-null tests share one aggregate, all fact foreign keys share one grouped pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.config import QUALITY_LABELS
from tripwright.operators.checks import check_accepted_values, duplicate_keys, null_counts, orphan_keys


@dataclass
class BuiltTables:
    """The tables the data tests run over."""

    silver_trips: DataFrame
    rejected_trips: DataFrame
    silver_zones: DataFrame
    fact_trips: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame
    dim_zone: DataFrame
    dim_vendor: DataFrame
    dim_payment_type: DataFrame
    dim_rate_code: DataFrame
    codes: DataFrame


FACT_KEYS = [
    "pickup_date_key",
    "pickup_time_key",
    "dropoff_date_key",
    "dropoff_time_key",
    "pickup_location_id",
    "dropoff_location_id",
    "vendor_id",
    "payment_type_id",
    "rate_code_id",
]

# (table name, attribute of BuiltTables, not-null columns)
NOT_NULL_TESTS = [
    (
        "silver_trips",
        "silver_trips",
        [
            "trip_id",
            "pickup_datetime",
            "dropoff_datetime",
            "pickup_location_id",
            "dropoff_location_id",
            "rate_code_id",
            "total_amount",
            "source_month",
            "loaded_at",
        ],
    ),
    ("rejected_trips", "rejected_trips", ["source_record_id", "dq_issue"]),
    ("silver_zones", "silver_zones", ["location_id"]),
    ("fact_trips", "fact_trips", ["trip_id", *FACT_KEYS, "trip_distance_miles", "trip_duration_minutes", "total_amount"]),
    ("dim_date", "dim_date", ["date_key"]),
    ("dim_time", "dim_time", ["time_key"]),
    ("dim_zone", "dim_zone", ["location_id"]),
    ("dim_vendor", "dim_vendor", ["vendor_id"]),
    ("dim_payment_type", "dim_payment_type", ["payment_type_id"]),
    ("dim_rate_code", "dim_rate_code", ["rate_code_id"]),
]

# (table name, attribute, key column); code lists are unique on code within code_set.
UNIQUE_TESTS = [
    ("silver_trips", "silver_trips", "trip_id"),
    ("rejected_trips", "rejected_trips", "source_record_id"),
    ("silver_zones", "silver_zones", "location_id"),
    ("fact_trips", "fact_trips", "trip_id"),
    ("dim_date", "dim_date", "date_key"),
    ("dim_time", "dim_time", "time_key"),
    ("dim_zone", "dim_zone", "location_id"),
    ("dim_vendor", "dim_vendor", "vendor_id"),
    ("dim_payment_type", "dim_payment_type", "payment_type_id"),
    ("dim_rate_code", "dim_rate_code", "rate_code_id"),
]

CODE_SET_TABLES = {"vendor": "vendors", "payment_type": "payment_types", "rate_code": "rate_codes"}

# (fact column, dimension attribute, dimension key)
RELATIONSHIP_TESTS = [
    ("pickup_date_key", "dim_date", "date_key"),
    ("dropoff_date_key", "dim_date", "date_key"),
    ("pickup_time_key", "dim_time", "time_key"),
    ("dropoff_time_key", "dim_time", "time_key"),
    ("pickup_location_id", "dim_zone", "location_id"),
    ("dropoff_location_id", "dim_zone", "location_id"),
    ("vendor_id", "dim_vendor", "vendor_id"),
    ("payment_type_id", "dim_payment_type", "payment_type_id"),
    ("rate_code_id", "dim_rate_code", "rate_code_id"),
]


def _code_list(codes: DataFrame, code_set: str) -> DataFrame:
    return codes.where(F.col("code_set") == code_set)


def not_null_failures(t: BuiltTables) -> DataFrame:
    """One row per not-null test (34) with the number of null rows."""
    parts = [null_counts(getattr(t, attr), name, cols) for name, attr, cols in NOT_NULL_TESTS]
    for code_set, name in CODE_SET_TABLES.items():
        parts.append(null_counts(_code_list(t.codes, code_set), name, ["code"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_values(t: BuiltTables) -> DataFrame:
    """Every repeated key value of the 13 uniqueness tests, with its count."""
    parts = [duplicate_keys(getattr(t, attr), name, col) for name, attr, col in UNIQUE_TESTS]
    for code_set, name in CODE_SET_TABLES.items():
        parts.append(duplicate_keys(_code_list(t.codes, code_set), name, "code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_orphans(t: BuiltTables) -> DataFrame:
    """Non-null fact keys without a dimension row, per column and value, with row counts."""
    return orphan_keys(t.fact_trips, [(c, getattr(t, dim), key) for c, dim, key in RELATIONSHIP_TESTS])


def rejection_label_violations(rejected: DataFrame) -> DataFrame:
    """``dq_issue`` values outside the ten rule labels (exact comparison), with counts."""
    return check_accepted_values(rejected, "dq_issue", QUALITY_LABELS).select(
        "dq_issue", F.col("rows").cast("bigint")
    )


def test_suite(t: BuiltTables) -> DataFrame:
    """All 57 tests, one row each, with failure counts (0 means pass).

    Failures count violating rows for not-null, relationship and accepted-values tests, and
    repeated values for uniqueness tests.
    """
    not_null = not_null_failures(t).select(F.lit("not_null").alias("test_type"), "table_name", "column_name", "failures")

    unique_defs = [(name, col) for name, _, col in UNIQUE_TESTS] + [(n, "code") for n in CODE_SET_TABLES.values()]
    dup_counts = duplicate_key_values(t).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures")
    )
    unique_spine = t.fact_trips.sparkSession.createDataFrame(unique_defs, "table_name string, column_name string")
    unique = unique_spine.join(F.broadcast(dup_counts), ["table_name", "column_name"], "left").select(
        F.lit("unique").alias("test_type"),
        "table_name",
        "column_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )

    orphan_counts = fact_orphans(t).groupBy("fk_column").agg(F.sum("rows").cast("bigint").alias("failures"))
    rel_spine = t.fact_trips.sparkSession.createDataFrame(
        [(c,) for c, _, _ in RELATIONSHIP_TESTS], "column_name string"
    )
    relationships = rel_spine.join(
        F.broadcast(orphan_counts), rel_spine["column_name"] == orphan_counts["fk_column"], "left"
    ).select(
        F.lit("relationships").alias("test_type"),
        F.lit("fact_trips").alias("table_name"),
        "column_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )

    accepted = rejection_label_violations(t.rejected_trips).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failures")
    ).select(
        F.lit("accepted_values").alias("test_type"),
        F.lit("rejected_trips").alias("table_name"),
        F.lit("dq_issue").alias("column_name"),
        "failures",
    )
    suite = not_null.unionByName(unique).unionByName(relationships).unionByName(accepted)
    return suite.select(
        F.concat_ws(".", "test_type", "table_name", "column_name").alias("check_name"),
        "table_name",
        "column_name",
        "test_type",
        "failures",
    )
