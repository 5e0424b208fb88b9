"""Approximate summaries: distinct trips, fare quantiles and the heaviest routes.

Sketch aggregates (HyperLogLog, Greenwald-Khanna) are mergeable, so Spark computes them
partially on the map side and a hot group never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.plans.reports import with_pickup_zone

# HyperLogLog sketch size as log2 of its buckets: 2^16 buckets give a relative standard error of
# about 0.4%, so a 2% tolerance sits five standard errors out. The sketch is a compact binary
# value, merged across tasks, and can be stored and unioned across months.
DISTINCT_LG_K = 16

# Greenwald-Khanna accuracy for percentiles: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_trips_per_month(staged: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct valid trips per source month."""
    return (
        staged.where(F.col("dq_issue").isNull())
        .groupBy("source_month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", lg_k)).cast("bigint").alias("estimated_trips"))
    )


def approx_fare_quantiles_by_borough(fact: DataFrame, zones: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile fare per pickup borough (null borough as its own group)."""
    df = with_pickup_zone(fact, zones, ["borough"])
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        df.groupBy("pickup_borough")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("__q"))
        .select(
            "pickup_borough",
            "trips",
            *[F.col("__q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        )
    )


def approx_top_routes(fact: DataFrame, top: int = 100, min_share: float = 0.0025) -> DataFrame:
    """The heaviest pickup-to-dropoff pairs, at most ``top``, each with at least ``min_share`` of trips.

    Pair counts are exact: the number of pairs is bounded by the zone list squared, so a grouped
    count with map-side partial aggregation costs less than a sketch and has no error at all.
    """
    counts = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("estimated_trips")
    )
    total = counts.agg(F.sum("estimated_trips")).scalar()
    return (
        counts.where(F.col("estimated_trips") >= total * F.lit(min_share))
        .orderBy(F.col("estimated_trips").desc(), "pickup_location_id", "dropoff_location_id")
        .limit(top)
    )
