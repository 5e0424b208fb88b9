"""Models over the trip fact: a fare estimator with Spark ML gradient-boosted trees, and a demand forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.plans.reports import with_pickup_zone
from tripwright.sources.tables import computed_once

FARE_FEATURES = [
    "trip_distance_miles",
    "trip_duration_minutes",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_hour",
    "pickup_weekday",
    "rate_code_id",
    "vendor_id",
]


def fare_features(fact: DataFrame) -> DataFrame:
    """Numeric model inputs; trees split on ids and codes directly, so no encoding is needed."""
    return fact.select(
        "trip_id",
        "source_month",
        F.col("fare_amount").cast("double").alias("label"),
        F.col("trip_distance_miles").cast("double").alias("trip_distance_miles"),
        F.col("trip_duration_minutes").cast("double").alias("trip_duration_minutes"),
        F.col("pickup_location_id").cast("double").alias("pickup_location_id"),
        F.col("dropoff_location_id").cast("double").alias("dropoff_location_id"),
        F.hour("pickup_datetime").cast("double").alias("pickup_hour"),
        (F.weekday(F.to_date("pickup_datetime")) + 1).cast("double").alias("pickup_weekday"),
        F.col("rate_code_id").cast("double").alias("rate_code_id"),
        F.col("vendor_id").cast("double").alias("vendor_id"),
    )


def fare_estimate(fact: DataFrame, split_month: str = "2026-01", max_iter: int = 40, seed: int = 7) -> DataFrame:
    """Train on trips before ``split_month``, predict the fare of trips from it on."""
    rows = computed_once(fare_features(fact))
    train = rows.where(F.col("source_month") < split_month)
    score = rows.where(F.col("source_month") >= split_month)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FARE_FEATURES, outputCol="features", handleInvalid="keep"),
            GBTRegressor(
                featuresCol="features",
                labelCol="label",
                maxIter=max_iter,
                maxDepth=5,
                lossType="absolute",
                seed=seed,
            ),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(score).select("trip_id", F.col("prediction").cast("double").alias("predicted_fare"))


def hourly_demand(
    fact: DataFrame,
    zones: DataFrame,
    start: str = "2026-01-01",
    end: str = "2026-09-01",
    trained_from: str = "2025-01-01",
    prior_trips: float = 200.0,
) -> DataFrame:
    """Expected trips per pickup borough and hour from ``start`` until ``end``, learned from earlier months.

    A borough's mean per hour is scaled by its profile over the day and by the common profile over the
    week. Boroughs with few trips lean on the common day profile, which counts as ``prior_trips`` trips.
    Trips without a zone row are left out; without training trips the forecast is empty.
    """
    trips = with_pickup_zone(fact.where(F.col("source_month") < start[:7]), zones, ["borough"]).where("pickup_borough is not null")
    hour, weekday = F.hour("pickup_datetime").alias("hour"), F.weekday(F.to_date("pickup_datetime")).alias("weekday")
    counts = computed_once(trips.groupBy(F.col("pickup_borough").alias("borough"), hour, weekday).agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1

    def summed(name: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("n").alias(name))

    hours = F.expr(f"explode(sequence(timestamp_ntz'{start}', timestamp_ntz'{end}' - interval 1 hour, interval 1 hour))")
    grid = summed("in_borough", "borough").select("borough", "in_borough", hours.alias("hour_start"))
    grid = grid.withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday(F.to_date("hour_start"))})
    known = (
        grid.join(summed("in_hour", "hour"), "hour", "left")
        .join(summed("in_weekday", "weekday"), "weekday", "left")
        .join(summed("in_both", "borough", "hour"), ["borough", "hour"], "left")
        .na.fill(0, ["in_hour", "in_weekday", "in_both"])
    )
    trained_days = F.datediff(F.lit(start).cast("date"), F.lit(trained_from).cast("date"))
    of_day = (F.col("in_both") + prior_trips * F.col("in_hour") / total) / (F.col("in_borough") + prior_trips)
    of_week = 7 * F.col("in_weekday") / total
    return known.select("borough", "hour_start", (F.col("in_borough") / trained_days * of_day * of_week).alias("predicted_trips"))
