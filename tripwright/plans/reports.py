"""Analytic reports over the trip fact and its dimensions.

Every report is a grouped aggregate over the fact with the small dimensions broadcast after a size
check, so the fact is read once, the aggregation is partial on the map side, and the shuffle
carries one row per group and task. Money is summed exactly as ``decimal(22,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.config import SUM_TYPE, ZERO_DEFAULT_CHARGES
from tripwright.operators.lookup import bounded_broadcast


def _exact_sum(column: str) -> F.Column:
    return F.sum(F.col(column)).cast(SUM_TYPE)


def _trips() -> F.Column:
    return F.count(F.lit(1)).cast("bigint").alias("trips")


def with_pickup_zone(fact: DataFrame, zones: DataFrame, attrs: list[str], prefix: str = "pickup_") -> DataFrame:
    """Attach pickup-zone attributes (null when the zone has no dimension row)."""
    z = bounded_broadcast(zones.select(F.col("location_id").alias("__pz"), *[F.col(a).alias(prefix + a) for a in attrs]))
    return fact.join(z, F.col("pickup_location_id") == F.col("__pz"), "left").drop("__pz")


def with_dropoff_zone(fact: DataFrame, zones: DataFrame, attrs: list[str]) -> DataFrame:
    """Attach dropoff-zone attributes (null when the zone has no dimension row)."""
    z = bounded_broadcast(zones.select(F.col("location_id").alias("__dz"), *[F.col(a).alias("dropoff_" + a) for a in attrs]))
    return fact.join(z, F.col("dropoff_location_id") == F.col("__dz"), "left").drop("__dz")


def with_pickup_time(fact: DataFrame, times: DataFrame, attrs: list[str]) -> DataFrame:
    """Attach time-of-day attributes of the pickup minute."""
    t = bounded_broadcast(times.select(F.col("time_key").alias("__tk"), *attrs))
    return fact.join(t, F.col("pickup_time_key") == F.col("__tk"), "left").drop("__tk")


def with_pickup_date(fact: DataFrame, dates: DataFrame, attrs: list[str], how: str = "left") -> DataFrame:
    """Attach calendar attributes of the pickup day; ``how="inner"`` leaves out days outside the calendar."""
    d = bounded_broadcast(dates.select(F.col("date_key").alias("__dk"), *attrs))
    return fact.join(d, F.col("pickup_date_key") == F.col("__dk"), how).drop("__dk")


def revenue_by_borough_period_payment(
    fact: DataFrame, zones: DataFrame, times: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Trips and exact revenue by pickup borough, day period and payment type name."""
    df = with_pickup_zone(fact, zones, ["borough"])
    df = with_pickup_time(df, times, ["day_period"])
    pt = bounded_broadcast(payment_types.select(F.col("payment_type_id").alias("__pt"), "payment_type_name"))
    df = df.join(pt, F.col("payment_type_id") == F.col("__pt"), "left")
    return df.groupBy("pickup_borough", "day_period", "payment_type_name").agg(
        _trips(), _exact_sum("total_amount").alias("revenue")
    )


def daily_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips, passengers, distance, revenue and mean duration per pickup day."""
    return fact.groupBy("pickup_date_key").agg(
        _trips(),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
        _exact_sum("trip_distance_miles").alias("distance_miles"),
        _exact_sum("total_amount").alias("revenue"),
        F.avg(F.col("trip_duration_minutes").cast("double")).alias("avg_duration_minutes"),
    )


def hourly_demand_by_weekday(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips and mean fare by ISO weekday and pickup hour; days outside the calendar are left out."""
    df = with_pickup_date(fact, dates, ["day_of_week"], how="inner")
    return df.groupBy("day_of_week", (F.col("pickup_time_key") / 100).cast("int").alias("hour")).agg(
        _trips(), F.avg(F.col("fare_amount").cast("double")).alias("avg_fare")
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per ordered pickup and dropoff zone pair."""
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips(),
        _exact_sum("total_amount").alias("revenue"),
        F.avg(F.col("trip_distance_miles").cast("double")).alias("avg_distance_miles"),
    )


def top_pickup_zones_per_month(fact: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` pickup zones by trips per month (ties by smaller id), with the zone name.

    Counting first reduces the data to one row per month and zone; the ranking window then runs
    over that small result, partitioned by month.
    """
    counts = fact.groupBy("source_month", "pickup_location_id").agg(_trips())
    w = Window.partitionBy("source_month").orderBy(F.col("trips").desc(), F.col("pickup_location_id").asc())
    ranked = counts.withColumn("zone_rank", F.row_number().over(w)).where(F.col("zone_rank") <= top)
    z = bounded_broadcast(zones.select(F.col("location_id").alias("__z"), "zone_name"))
    return ranked.join(z, F.col("pickup_location_id") == F.col("__z"), "left").select(
        "source_month", F.col("zone_rank").cast("int"), "pickup_location_id", "zone_name", "trips"
    )


def airport_trip_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Airport against other pickups per month (no zone row counts as not an airport)."""
    df = with_pickup_zone(fact, zones, ["is_airport"])
    return df.groupBy(
        "source_month", F.coalesce(F.col("pickup_is_airport"), F.lit(False)).alias("is_airport_pickup")
    ).agg(
        _trips(),
        F.avg(F.col("fare_amount").cast("double")).alias("avg_fare"),
        _exact_sum("airport_fee_amount").alias("airport_fees"),
        _exact_sum("tolls_amount").alias("tolls"),
    )


def tip_rate_by_payment_type(fact: DataFrame) -> DataFrame:
    """Tips, fares and tips over fares per payment type (null rate when fares are not positive)."""
    agg = fact.groupBy("payment_type_id").agg(
        _trips(), _exact_sum("tip_amount").alias("tips"), _exact_sum("fare_amount").alias("fares")
    )
    return agg.withColumn(
        "tip_rate", F.when(F.col("fares") > 0, F.col("tips").cast("double") / F.col("fares").cast("double"))
    )


def rush_hour_speed_by_borough(fact: DataFrame, zones: DataFrame, times: DataFrame) -> DataFrame:
    """Ratio of total distance to total hours, by pickup borough and rush hour."""
    df = fact.where((F.col("trip_duration_minutes") > 0) & (F.col("trip_distance_miles") > 0))
    df = with_pickup_zone(df, zones, ["borough"])
    df = with_pickup_time(df, times, ["is_rush_hour"])
    return df.groupBy("pickup_borough", "is_rush_hour").agg(
        _trips(),
        (
            F.sum("trip_distance_miles").cast("double") / (F.sum("trip_duration_minutes").cast("double") / 60.0)
        ).alias("avg_speed_mph"),
    )


def vendor_monthly_share(fact: DataFrame) -> DataFrame:
    """Trips per vendor and month and the share of the month; the window runs over the small counts."""
    counts = fact.groupBy("source_month", "vendor_id").agg(_trips())
    month_total = F.sum("trips").over(Window.partitionBy("source_month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def rate_code_mix(fact: DataFrame) -> DataFrame:
    """Trips and revenue per month and rate code."""
    return fact.groupBy("source_month", "rate_code_id").agg(_trips(), _exact_sum("total_amount").alias("revenue"))


def congestion_fees_by_month(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Congestion, CBD and airport fee totals per month and pickup borough."""
    df = with_pickup_zone(fact, zones, ["borough"])
    return df.groupBy("source_month", "pickup_borough").agg(
        _trips(),
        _exact_sum("congestion_surcharge_amount").alias("congestion"),
        _exact_sum("cbd_congestion_fee_amount").alias("cbd"),
        _exact_sum("airport_fee_amount").alias("airport"),
    )


def passenger_count_distribution(fact: DataFrame) -> DataFrame:
    """Trips per passenger count, null as its own group."""
    return fact.groupBy("passenger_count").agg(_trips())


def trip_duration_histogram(fact: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Trips and mean distance per duration bucket of ``bucket_minutes``."""
    bucket = (F.floor(F.col("trip_duration_minutes") / bucket_minutes) * bucket_minutes).cast("int")
    return fact.groupBy(bucket.alias("bucket_start_minutes")).agg(
        _trips(), F.avg(F.col("trip_distance_miles").cast("double")).alias("avg_distance_miles")
    )


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Trips and revenue per month with the change from the previous month present.

    The window runs over one row per month, so its single partition is bounded by the calendar.
    """
    monthly = fact.groupBy("source_month").agg(_trips(), _exact_sum("total_amount").alias("revenue"))
    prev = F.lag("trips").over(Window.orderBy("source_month"))
    return monthly.withColumn("prev_trips", prev).withColumn(
        "trips_change", (F.col("trips") - F.col("prev_trips")).cast("double") / F.col("prev_trips").cast("double")
    )


def running_daily_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue and its running total within the calendar month, over the small daily result."""
    daily = fact.groupBy("pickup_date_key").agg(_exact_sum("total_amount").alias("revenue"))
    month = (F.col("pickup_date_key") / 100).cast("int")
    w = Window.partitionBy(month).orderBy("pickup_date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("month_to_date", F.sum("revenue").over(w).cast(SUM_TYPE))


def daily_zone_rank(fact: DataFrame) -> DataFrame:
    """Trips per day and pickup zone with the dense rank of the zone within its day."""
    counts = fact.groupBy("pickup_date_key", "pickup_location_id").agg(_trips())
    w = Window.partitionBy("pickup_date_key").orderBy(F.col("trips").desc())
    return counts.withColumn("zone_rank", F.dense_rank().over(w).cast("int"))


def cross_borough_share(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per month ending in a different borough than they start, and their share."""
    df = with_dropoff_zone(with_pickup_zone(fact, zones, ["borough"]), zones, ["borough"])
    cross = F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull() & (
        F.col("pickup_borough") != F.col("dropoff_borough")
    )
    return (
        df.groupBy("source_month")
        .agg(_trips(), F.count_if(cross).cast("bigint").alias("cross_trips"))
        .withColumn("share", F.col("cross_trips") / F.col("trips"))
    )


def store_and_forward_rate_by_vendor(fact: DataFrame) -> DataFrame:
    """Trips per vendor split by the store-and-forward flag: true, false and unknown."""
    flag = F.col("is_store_and_forward")
    return fact.groupBy("vendor_id").agg(
        _trips(),
        F.count_if(flag).cast("bigint").alias("forwarded"),
        F.count_if(~flag).cast("bigint").alias("direct"),
        F.count_if(flag.isNull()).cast("bigint").alias("unknown"),
    )


def weekend_vs_weekday_summary(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per month, weekend against weekday trips and their mean fare, distance and duration."""
    df = with_pickup_date(fact, dates, ["is_weekend"], how="inner")
    return df.groupBy("source_month", "is_weekend").agg(
        _trips(),
        F.avg(F.col("fare_amount").cast("double")).alias("avg_fare"),
        F.avg(F.col("trip_distance_miles").cast("double")).alias("avg_distance_miles"),
        F.avg(F.col("trip_duration_minutes").cast("double")).alias("avg_duration_minutes"),
    )


def unknown_code_members(fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Fact rows mapped to the -1 member, by month, role and the Silver code behind them.

    Only fact rows with some -1 key are joined back to Silver, and only the key and code columns
    travel, so the join moves a small fraction of the fact.
    """
    roles = [("vendor", "vendor_id"), ("payment_type", "payment_type_id"), ("rate_code", "rate_code_id")]
    unknown = None
    for _, c in roles:
        cond = F.col(c) == -1
        unknown = cond if unknown is None else unknown | cond
    keys = fact.where(unknown).select("trip_id", "source_month", *[F.col(c).alias(f"fk_{c}") for _, c in roles])
    codes = silver.select("trip_id", *[F.col(c).alias(f"src_{c}") for _, c in roles])
    joined = keys.join(codes, "trip_id")
    stacked = ", ".join(f"'{r}', `fk_{c}`, `src_{c}`" for r, c in roles)
    return (
        joined.selectExpr("source_month", f"stack({len(roles)}, {stacked}) as (code_role, fact_key, source_code)")
        .where(F.col("fact_key") == -1)
        .groupBy("source_month", "code_role", "source_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def charge_reconciliation(fact: DataFrame) -> DataFrame:
    """Per month and vendor, trips whose charges do not add up to their total, and the money unexplained.

    ``excess_amount`` is what totals hold beyond the charges, ``shortfall_amount`` what they lack.
    """
    difference = F.col("total_amount") - F.col("fare_amount")
    for charge in ZERO_DEFAULT_CHARGES:
        difference = difference - F.col(charge)

    def total(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE)

    d = F.col("difference")
    return fact.select("source_month", "vendor_id", difference.alias("difference")).groupBy("source_month", "vendor_id").agg(
        _trips(),
        F.count_if(d != 0).alias("unbalanced_trips"),
        total(F.when(d > 0, d)).alias("excess_amount"),
        total(F.when(d < 0, -d)).alias("shortfall_amount"),
    )


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each day, and the first moment with that many.

    A trip counts from its pickup until just before its dropoff, on each day it touches. Starts and ends
    are summed by moment, then by minute. The running count adds the minutes before to the moments
    within, so that no task sorts a whole day's trips.
    """
    last_day = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL '0.000001' SECOND"))
    days = trips.select(
        "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(F.to_date("pickup_datetime"), last_day)).alias("trip_date")
    )
    start = F.greatest("pickup_datetime", F.col("trip_date").cast("timestamp_ntz"))
    steps = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("step")),
        F.struct(F.when(F.to_date("dropoff_datetime") == F.col("trip_date"), F.col("dropoff_datetime")).alias("at"), F.lit(-1).alias("step")),
    )
    moments = (
        days.select("trip_date", F.inline(steps))
        .where("at is not null")
        .groupBy("trip_date", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    )
    minutes = moments.groupBy("trip_date", "minute").agg(F.sum("step").alias("net"))
    earlier = F.sum("net").over(Window.partitionBy("trip_date").orderBy("minute")) - F.col("net")
    within = F.sum("step").over(Window.partitionBy("trip_date", "minute").orderBy("at"))
    counted = moments.withColumn("within", within).join(
        minutes.select("trip_date", "minute", earlier.alias("earlier")), ["trip_date", "minute"]
    )
    best = F.min(F.struct((-(F.col("earlier") + F.col("within"))).alias("fewest"), "at")).alias("best")
    return counted.groupBy("trip_date").agg(best).select(
        "trip_date", (-F.col("best.fewest")).alias("peak_trips"), F.col("best.at").alias("peak_at")
    )
