"""Approximate summaries meet their error bounds; the fare model beats a constant predictor."""

import os

from pyspark.sql import functions as F

from tripwright.plans import meters, models, sketches
from tripwright.plans.warehouse import TripWarehouse


def _warehouse(spark, data_root, scale="sf0.01"):
    return TripWarehouse.from_tables(spark, os.path.join(data_root, scale))


def test_distinct_trips_within_two_percent(spark, data_root):
    w = _warehouse(spark, data_root)
    est = {r.source_month: r.estimated_trips for r in sketches.approx_distinct_trips_per_month(w.staged).collect()}
    exact = {r.source_month: r["count"] for r in w.silver.groupBy("source_month").count().collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.02 * n


def test_fare_quantiles_rank_error(spark, data_root):
    w = _warehouse(spark, data_root)
    got = sketches.approx_fare_quantiles_by_borough(w.fact, w.dim_zone).collect()
    fares = (
        w.fact.join(w.dim_zone.select(F.col("location_id").alias("pickup_location_id"), "borough"), "pickup_location_id", "left")
        .select("borough", "fare_amount")
        .collect()
    )
    by_borough = {}
    for r in fares:
        by_borough.setdefault(r.borough, []).append(r.fare_amount)
    for row in got:
        values = sorted(by_borough[row.pickup_borough])
        n = len(values)
        assert row.trips == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_top_routes_bounds(spark, data_root):
    w = _warehouse(spark, data_root)
    got = {(r.pickup_location_id, r.dropoff_location_id): r.estimated_trips for r in sketches.approx_top_routes(w.fact).collect()}
    exact = {
        (r.pickup_location_id, r.dropoff_location_id): r["count"]
        for r in w.fact.groupBy("pickup_location_id", "dropoff_location_id").count().collect()
    }
    n = sum(exact.values())
    assert len(got) <= 100
    for pair, c in exact.items():
        if c >= 0.005 * n:
            assert pair in got
    for pair, c in got.items():
        assert abs(c - exact[pair]) <= 0.0005 * n
        assert exact[pair] >= 0.0025 * n


def test_fare_model_halves_constant_error(spark, data_root):
    w = _warehouse(spark, data_root)
    scored = models.fare_estimate(w.fact)
    held_out = w.fact.where(F.col("source_month") >= "2026-01").select("trip_id", "fare_amount")
    mean_fare = w.fact.where(F.col("source_month") < "2026-01").agg(F.avg(F.col("fare_amount").cast("double"))).first()[0]
    joined = held_out.join(scored, "trip_id")
    assert joined.count() == held_out.count()
    row = joined.agg(
        F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount").cast("double"))).alias("model"),
        F.avg(F.abs(F.lit(mean_fare) - F.col("fare_amount").cast("double"))).alias("constant"),
    ).first()
    assert row.model <= 0.5 * row.constant


def test_demand_forecast_beats_the_flat_mean(spark, data_root):
    w = _warehouse(spark, data_root)
    boroughs = w.dim_zone.select(F.col("location_id").alias("pickup_location_id"), "borough")
    trips = w.fact.join(boroughs, "pickup_location_id").withColumn("hour_start", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz"))
    flat = trips.where("source_month < '2026-01'").groupBy("borough").agg((F.count("*") / 8760).alias("flat"))
    actual = trips.groupBy("borough", "hour_start").agg(F.count("*").alias("n"))
    forecast = models.hourly_demand(w.fact, w.dim_zone)
    rows = forecast.join(actual, ["borough", "hour_start"], "left").join(flat, "borough").na.fill(0, ["n"])
    error = rows.agg(
        F.sum((F.col("predicted_trips") - F.col("n")) ** 2).alias("model"),
        F.sum((F.col("flat") - F.col("n")) ** 2).alias("flat"),
        F.count("*").alias("hours"),
        F.min("predicted_trips").alias("least"),
    ).first()
    assert error.model < error.flat and error.least >= 0
    assert error.hours == 243 * 24 * flat.count()


def test_demand_forecast_without_training_trips_is_empty(spark, data_root):
    w = _warehouse(spark, data_root, "sf0.001")
    assert models.hourly_demand(w.fact.where("source_month >= '2026-01'"), w.dim_zone).count() == 0


def test_anomaly_model_flags_planted_trips(spark, data_root):
    fact = _warehouse(spark, data_root, "sf0.001").fact
    one = fact.where("rate_code_id = 1 and trip_distance_miles > 1 and fare_amount > 5").limit(1)
    # Made-up copies of one trip: a fare a dollar too high, and a clock that ran five times too fast.
    dear = one.withColumns({"trip_id": F.lit("dear"), "fare_amount": (F.col("fare_amount") + 1).cast("decimal(12,2)")})
    slow = F.col("trip_duration_minutes") * 5
    charged = (3 + 2.8 * F.col("trip_distance_miles") + 0.7 * slow).cast("decimal(12,2)")
    long = one.withColumns({"trip_id": F.lit("long"), "fare_amount": charged, "trip_duration_minutes": slow.cast("decimal(18,6)")})
    scored = meters.trip_anomalies(fact.unionByName(dear).unionByName(long))
    assert scored.count() == fact.count() + 2
    found = {r.trip_id: r for r in scored.where(F.col("trip_id").isin("dear", "long")).collect()}
    assert found["dear"].is_anomaly and found["dear"].anomaly_reason == "fare"
    assert found["long"].is_anomaly and found["long"].anomaly_reason == "pace"
    assert scored.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0] < 0.02


def test_flags_on_inspected_trips_are_right_and_never_read_the_inspection(spark, data_root):
    fact = _warehouse(spark, data_root).fact
    inspections = spark.read.parquet(f"{data_root}/sf0.01/meter_inspections.parquet")
    rows = meters.judged_inspections(fact, inspections).collect()
    assert len(rows) == inspections.count() and all(r.is_flagged is not None for r in rows)
    known = [r for r in rows if r.is_mismetered is not None]
    caught = sum(r.is_flagged and r.is_mismetered for r in known)
    assert caught >= 0.8 * sum(r.is_flagged for r in known) and caught >= 0.8 * sum(r.is_mismetered for r in known)
    blind = meters.judged_inspections(fact, inspections.withColumn("inspected_fare_amount", F.lit(None).cast("double"))).collect()
    assert {r.inspection_id: r.is_flagged for r in blind} == {r.inspection_id: r.is_flagged for r in rows}


def test_without_valid_trips_nothing_is_flagged(spark, data_root):
    fact = _warehouse(spark, data_root, "sf0.001").fact
    inspections = spark.read.parquet(f"{data_root}/sf0.001/meter_inspections.parquet")
    assert meters.judged_inspections(fact.limit(0), inspections).where("is_flagged or is_flagged is null").count() == 0
