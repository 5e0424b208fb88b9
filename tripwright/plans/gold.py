"""Gold: the date, time, zone and code dimensions, the trip fact and the star join.

Dimensions are small and bounded (days of a calendar, minutes of a day, a zone list, three code
lists); they are generated with ``spark.range`` or selected from their source and broadcast after a
size check. The fact is a row-by-row projection of Silver plus three broadcast lookups, so it
keeps Silver's partitioning and file layout without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.config import (
    AIRPORT_ZONE_IDS,
    DAY_NAMES,
    DAY_PERIODS,
    DEFAULT_CALENDAR_END,
    DEFAULT_CALENDAR_START,
    FACT_COLUMNS,
    MONTH_NAMES,
    RUSH_HOURS,
    UNKNOWN_MEMBER,
    WEEKEND_DAYS,
)
from tripwright.functions.keys import date_key, time_key
from tripwright.functions.parsing import year_month_of
from tripwright.operators.lookup import bounded_broadcast, lookup_or_unknown


def dim_date(spark: SparkSession, start: str = DEFAULT_CALENDAR_START, end: str = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per calendar day of [start, end], both ends included."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if last < first:
        raise ValueError(f"calendar ends before it starts: {start} > {end}")
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    iso_day = F.weekday(F.col("date_day")) + 1
    return (
        spark.range(days)
        .select(d.alias("date_day"))
        .select(
            date_key(F.col("date_day")).alias("date_key"),
            "date_day",
            F.year("date_day").alias("year"),
            F.quarter("date_day").alias("quarter"),
            F.month("date_day").alias("month"),
            F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month("date_day")).alias("month_name"),
            year_month_of(F.col("date_day")).alias("year_month"),
            F.dayofmonth("date_day").alias("day_of_month"),
            iso_day.cast("int").alias("day_of_week"),
            F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), iso_day).alias("day_name"),
            F.weekofyear("date_day").alias("week_of_year"),
            iso_day.isin(WEEKEND_DAYS).alias("is_weekend"),
        )
    )


def day_period(hour: F.Column) -> F.Column:
    """Period of the day of an hour: Madrugada, Mañana, Tarde or Noche."""
    expr = None
    for lo, hi, label in DAY_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day, keyed ``hhmm``."""
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return spark.range(24 * 60).select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0")).alias(
            "time_label"
        ),
        day_period(hour).alias("day_period"),
        hour.isin(RUSH_HOURS).alias("is_rush_hour"),
    )


def dim_zone(silver_zones: DataFrame) -> DataFrame:
    """Silver zones without lineage, with an airport flag."""
    return silver_zones.select(
        "location_id",
        "borough",
        "zone_name",
        "service_zone",
        F.col("location_id").isin(AIRPORT_ZONE_IDS).alias("is_airport"),
    )


def code_list(codes: DataFrame, code_set: str) -> DataFrame:
    """The rows of one code set."""
    return codes.where(F.col("code_set") == code_set)


def dim_vendor(codes: DataFrame) -> DataFrame:
    """Vendor dimension: id and name, including the -1 member."""
    return code_list(codes, "vendor").select(F.col("code").alias("vendor_id"), F.col("name").alias("vendor_name"))


def dim_payment_type(codes: DataFrame) -> DataFrame:
    """Payment type dimension: id, name and description, including the -1 member."""
    return code_list(codes, "payment_type").select(
        F.col("code").alias("payment_type_id"),
        F.col("name").alias("payment_type_name"),
        F.col("description").alias("payment_type_description"),
    )


def dim_rate_code(codes: DataFrame) -> DataFrame:
    """Rate code dimension: id, name and description, including 99 and the -1 member."""
    return code_list(codes, "rate_code").select(
        F.col("code").alias("rate_code_id"),
        F.col("name").alias("rate_code_name"),
        F.col("description").alias("rate_code_description"),
    )


def fact_trips(silver: DataFrame, codes: DataFrame) -> DataFrame:
    """One fact row per Silver trip.

    Date and time keys are computed, not looked up. Vendor, payment type and rate code keep
    their value when listed in their code set, else the unknown member (null included).
    """
    keyed = silver.select(
        "*",
        date_key(F.col("pickup_datetime")).alias("pickup_date_key"),
        time_key(F.col("pickup_datetime")).alias("pickup_time_key"),
        date_key(F.col("dropoff_datetime")).alias("dropoff_date_key"),
        time_key(F.col("dropoff_datetime")).alias("dropoff_time_key"),
    )
    # One size check covers the three code lists; each lookup is a broadcast hash join.
    listed = bounded_broadcast(codes.select("code_set", "code"))
    for code_set, key in (("vendor", "vendor_id"), ("payment_type", "payment_type_id"), ("rate_code", "rate_code_id")):
        keyed = lookup_or_unknown(
            keyed, code_list(listed, code_set), key, "code", key, UNKNOWN_MEMBER, size_checked=True
        )
    return keyed.select(*FACT_COLUMNS)


def star_join(
    fact: DataFrame,
    dates: DataFrame,
    times: DataFrame,
    zones: DataFrame,
    vendors: DataFrame,
    payment_types: DataFrame,
    rate_codes: DataFrame,
) -> DataFrame:
    """Resolve the nine fact keys with role-prefixed attributes; no fact row is lost or repeated.

    Every dimension is broadcast after a size check, so the fact is streamed once with no shuffle.
    """

    # (dimension, its key, fact key, attributes); the join's position tags its columns.
    joins = [
        (dates, "date_key", "pickup_date_key", ["date_day", "day_name"]),
        (times, "time_key", "pickup_time_key", ["day_period", "is_rush_hour"]),
        (zones, "location_id", "pickup_location_id", ["borough", "zone_name"]),
        (dates, "date_key", "dropoff_date_key", ["date_day"]),
        (zones, "location_id", "dropoff_location_id", ["borough", "zone_name"]),
        (vendors, "vendor_id", "vendor_id", ["vendor_name"]),
        (payment_types, "payment_type_id", "payment_type_id", ["payment_type_name"]),
        (rate_codes, "rate_code_id", "rate_code_id", ["rate_code_name"]),
    ]
    out = fact
    for i, (dim, key, fk, attrs) in enumerate(joins):
        tag = f"r{i}"
        d = bounded_broadcast(dim.select(F.col(key).alias(f"{tag}__key"), *[F.col(a).alias(f"{tag}_{a}") for a in attrs]))
        out = out.join(d, F.col(fk) == F.col(f"{tag}__key"), "left").drop(f"{tag}__key")
    return out.select(
        "trip_id",
        F.col("r0_date_day").alias("pickup_date"),
        F.col("r0_day_name").alias("pickup_day_name"),
        F.col("r1_day_period").alias("pickup_day_period"),
        F.col("r1_is_rush_hour").alias("pickup_is_rush_hour"),
        F.col("r2_borough").alias("pickup_borough"),
        F.col("r2_zone_name").alias("pickup_zone_name"),
        F.col("r3_date_day").alias("dropoff_date"),
        F.col("r4_borough").alias("dropoff_borough"),
        F.col("r4_zone_name").alias("dropoff_zone_name"),
        F.col("r5_vendor_name").alias("vendor_name"),
        F.col("r6_payment_type_name").alias("payment_type_name"),
        F.col("r7_rate_code_name").alias("rate_code_name"),
        "total_amount",
    )
