"""Silver: valid distinct trips, rejected rows with their reason, and clean zones.

Silver trips keep one row per ``trip_id``: the first load (smallest ``loaded_at``, then
``source_file``, then ``file_row_number``). Rejected rows are kept one per Bronze row, without
content deduplication, so the audit trail is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.config import STAGED_COLUMNS, ZONE_PLACEHOLDERS, ZONE_UNKNOWN_LABEL
from tripwright.functions.parsing import normalize_label
from tripwright.operators.dedup import keep_first
from tripwright.sources.landing import csv_fields, current_zone_lines, month_range
from tripwright.sources.tables import clustered

def first_load_order() -> list[F.Column]:
    """Silver keeps the first load of a trip: smallest load time, then file, then row number."""
    return [F.col("loaded_at").asc(), F.col("source_file").asc(), F.col("file_row_number").asc()]


def valid_rows(staged: DataFrame) -> DataFrame:
    """Staged rows that break no quality rule."""
    return staged.where(F.col("dq_issue").isNull())


def invalid_rows(staged: DataFrame) -> DataFrame:
    """Staged rows labelled with a broken rule."""
    return staged.where(F.col("dq_issue").isNotNull())


def silver_trips(staged: DataFrame) -> DataFrame:
    """Valid rows, one per ``trip_id``, keeping the first load."""
    return keep_first(valid_rows(staged), ["trip_id"], first_load_order()).select(*STAGED_COLUMNS)


def rejected_trips(staged: DataFrame) -> DataFrame:
    """Invalid rows with their first broken rule, one per Bronze row."""
    return invalid_rows(staged).select(*STAGED_COLUMNS)


def day_clustered(df: DataFrame) -> DataFrame:
    """Layout for writing trips: rows of one pickup day stay together, in pickup order.

    Range partitioning on month, pickup time and key puts each day in few files and splits a
    heavy day over several tasks; Parquet min/max statistics on ``pickup_datetime`` then let a
    date-range read skip files, and the month folders skip whole months.
    """
    return clustered(
        df,
        by=["source_month", "pickup_datetime", "trip_id"],
        within=["source_month", "pickup_datetime", "trip_id"],
    )


def audit_clustered(df: DataFrame) -> DataFrame:
    """Layout for rejected rows: by month and source position."""
    return clustered(
        df,
        by=["source_month", "source_file", "file_row_number"],
        within=["source_month", "source_file", "file_row_number"],
    )


ZONE_FIELDS = ["location_id", "borough", "zone", "service_zone"]


def bronze_zones(lines: DataFrame) -> DataFrame:
    """The current copy of the zone CSV as four text fields, header skipped, nothing trimmed."""
    return zone_fields(current_zone_lines(lines).where(F.col("line_number") > 1))


def zone_fields(lines: DataFrame) -> DataFrame:
    """Lines of the zone CSV as four text fields, with the file and time they come from."""
    fields = csv_fields(F.col("line"), len(ZONE_FIELDS))
    return lines.select(
        *[f.alias(n) for f, n in zip(fields, ZONE_FIELDS)],
        "source_file",
        F.col("fetched_at").alias("loaded_at"),
        "line_number",
    )


def _zone_id(text) -> F.Column:
    return F.trim(text).try_cast("decimal(38,0)").try_cast("bigint")


def normalized_zones(bronze_zone_rows: DataFrame) -> DataFrame:
    """Zone rows with a parsed id (or null) and normalised labels."""
    def norm(c: str) -> F.Column:
        return normalize_label(F.col(c), ZONE_PLACEHOLDERS, ZONE_UNKNOWN_LABEL)

    return bronze_zone_rows.select(
        _zone_id(F.col("location_id")).alias("location_id"),
        norm("borough").alias("borough"),
        norm("zone").alias("zone_name"),
        norm("service_zone").alias("service_zone"),
        "source_file",
        "loaded_at",
        *[c for c in ["line_number"] if c in bronze_zone_rows.columns],
        F.array(*[F.trim(F.col(c)) for c in ["borough", "zone", "service_zone"]]).alias("__trimmed"),
    )


def zone_keep_order() -> list[F.Column]:
    """The most recent load first; ties broken by the normalised labels, ascending."""
    return [F.col("loaded_at").desc(), F.col("borough").asc(), F.col("zone_name").asc(), F.col("service_zone").asc()]


def silver_zones(bronze_zone_rows: DataFrame) -> DataFrame:
    """One clean row per numeric zone id; rows whose id does not parse are dropped."""
    zones = normalized_zones(bronze_zone_rows).where(F.col("location_id").isNotNull())
    return keep_first(zones, ["location_id"], zone_keep_order()).select(
        "location_id", "borough", "zone_name", "service_zone", "source_file", "loaded_at"
    )


def zone_lookup_quality(bronze_zone_rows: DataFrame) -> DataFrame:
    """Outcome of every data line: kept, invalid_id, or duplicate_id, with placeholder counts."""
    zones = normalized_zones(bronze_zone_rows)
    placeholders = sum(
        F.when(F.get(F.col("__trimmed"), i).isNull() | F.get(F.col("__trimmed"), i).isin(ZONE_PLACEHOLDERS), 1).otherwise(0)
        for i in range(3)
    )
    kept = keep_first(
        zones.where(F.col("location_id").isNotNull()), ["location_id"], zone_keep_order() + [F.col("line_number").asc()]
    ).select(F.col("line_number").alias("__kept_line"))
    return (
        zones.join(kept, F.col("line_number") == F.col("__kept_line"), "left")
        .select(
            "line_number",
            "location_id",
            F.when(F.col("location_id").isNull(), "invalid_id")
            .when(F.col("__kept_line").isNotNull(), "kept")
            .otherwise("duplicate_id")
            .alias("outcome"),
            placeholders.cast("int").alias("placeholder_labels"),
        )
    )


def read_pickup_dates(silver_table: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Silver trips whose pickup calendar date lies in [first_date, last_date].

    The month filter prunes ``source_month`` folders (a valid pickup lies in its file's month), and
    the half-open timestamp range is pushed to the Parquet scan, where the day-clustered files'
    min/max statistics let it skip row groups of other days.
    """
    first, last = dt.date.fromisoformat(first_date), dt.date.fromisoformat(last_date)
    if last < first:
        raise ValueError(f"date range ends before it starts: {first_date} > {last_date}")
    months = month_range(first.isoformat(), last.isoformat())
    upper = last + dt.timedelta(days=1)
    return silver_table.where(
        F.col("source_month").isin(months)
        & (F.col("pickup_datetime") >= F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz"))
        & (F.col("pickup_datetime") < F.lit(f"{upper.isoformat()} 00:00:00").cast("timestamp_ntz"))
    )
