"""Refunds and voids against the trips they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.config import SUM_TYPE

# A refund repeats these of the trip that it cancels; its total is the opposite.
SAME_TRIP = ["source_month", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]


def refund_rows(rejected: DataFrame) -> DataFrame:
    """Rejected rows that give money back."""
    return rejected.where("dq_issue = 'negative_amount' and total_amount < 0")


def revenue_after_refunds(trips: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per month, revenue before and after refunds; each refund cancels at most one trip.

    Trips alike in all that a refund repeats are worth the same money, so it is enough to count both sides of each
    such group: the smaller count is cancelled. Null vendors match each other. Refunds without a trip change nothing.
    """
    sides = trips.select(*SAME_TRIP, F.col("total_amount").alias("money"), F.lit(1).alias("trip")).unionByName(
        refunds.select(*SAME_TRIP, (-F.col("total_amount")).cast("decimal(12,2)").alias("money"), F.lit(0).alias("trip"))
    )
    alike = sides.groupBy(*SAME_TRIP, "money").agg(F.sum("trip").alias("trips"), F.sum(1 - F.col("trip")).alias("refunds"))
    alike = alike.withColumn("cancelled", F.least("trips", "refunds"))

    def revenue(count) -> F.Column:
        return F.sum(F.col("money") * count.cast("decimal(20,0)")).cast(SUM_TYPE)

    return alike.groupBy("source_month").agg(
        F.sum("trips").alias("trips"),
        F.sum("refunds").alias("refunds"),
        F.sum("cancelled").alias("cancelled_trips"),
        revenue(F.col("trips")).alias("gross_revenue"),
        revenue(F.col("trips") - F.col("cancelled")).alias("net_revenue"),
    )
