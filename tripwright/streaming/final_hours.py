"""Trips and revenue per hour of pickup, published once, when the hour is final.

Trips arrive in loads. After each load the mark is the latest pickup so far less the delay that is allowed, and
hours that end by then are closed. A closed hour's figures are sent and forgotten. Trips that a later load brings
for it are late and counted apart.

Spark's own watermark drops late rows without a count, so each micro-batch keeps its books itself: the figures of
open hours in one folder, what it sends in another, both named for the batch. A batch that is run again after a
stop starts from the books of the batch before it and replaces its own, so nothing is sent twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripwright.config import SUM_TYPE
from tripwright.operators.lookup import bounded_broadcast
from tripwright.sources.tables import computed_once, read_or_empty

SENT = "hour_start timestamp_ntz, is_late boolean, trips bigint, revenue decimal(22,2)"
OPEN = f"{SENT}, latest_pickup timestamp_ntz"
HOUR = dt.timedelta(hours=1)


def summed(rows: DataFrame) -> DataFrame:
    """Figures added up per hour, late trips apart."""
    return rows.groupBy("hour_start", "is_late").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_TYPE).alias("revenue")
    )


def closed_by(mark: Column) -> Column:
    """Whether the row's hour ends at or before ``mark``; false without a mark."""
    return F.coalesce(F.col("hour_start") + F.lit(HOUR) <= mark, F.lit(False))


def settled(trips: DataFrame, books: DataFrame, max_delay: dt.timedelta) -> tuple[DataFrame, DataFrame]:
    """What to send after ``trips``, and the new books of open hours.

    ``trips`` holds one or more whole loads, told apart by ``loaded_at`` and taken in its order.
    """
    known = books.agg(F.max("latest_pickup")).first()[0]
    loads = trips.groupBy("loaded_at").agg(F.max("pickup_datetime").alias("latest"))
    # One row for each load of the batch.
    earlier = F.max("latest").over(Window.partitionBy(F.lit(0)).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest(earlier, F.lit(known).cast("timestamp_ntz"))
    loads = computed_once(loads.select("loaded_at", "latest", before.alias("before")))
    latest = max(t for t in (known, loads.agg(F.max("latest")).first()[0]) if t is not None)

    hour = F.window("pickup_datetime", "1 hour")["start"]
    arrived = trips.join(bounded_broadcast(loads), "loaded_at").select("before", hour.alias("hour_start"), "total_amount")
    late = closed_by(F.col("before") - F.lit(max_delay))
    new = arrived.groupBy("hour_start", late.alias("is_late")).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    figures = computed_once(summed(new.unionByName(books.drop("latest_pickup"))))
    sent = F.col("is_late") | closed_by(F.lit(latest - max_delay).cast("timestamp_ntz"))
    return figures.where(sent), figures.where(~sent).withColumn("latest_pickup", F.lit(latest).cast("timestamp_ntz"))


def start_final_hours(
    spark: SparkSession,
    loads_dir: str,
    schema: str,
    result_dir: str,
    checkpoint_path: str,
    max_delay: dt.timedelta = dt.timedelta(days=1),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow the trips in ``loads_dir``, one file for each load, and publish final hours under ``result_dir``.

    Read what was published with :func:`final_hours`. Trips need ``pickup_datetime``, ``loaded_at`` and
    ``total_amount``.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def settle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        trips = computed_once(batch.select("pickup_datetime", "loaded_at", "total_amount"))
        books = read_or_empty(session, f"{result_dir}/open/batch={batch_id - 1}", StructType.fromDDL(OPEN))
        if trips.isEmpty():
            sent, still_open = books.drop("latest_pickup").limit(0), books
        else:
            sent, still_open = settled(trips, books, max_delay)
        still_open.coalesce(1).write.mode("overwrite").parquet(f"{result_dir}/open/batch={batch_id}")
        sent.coalesce(1).write.mode("overwrite").parquet(f"{result_dir}/sent/batch={batch_id}")

    writer = reader.parquet(loads_dir).writeStream.foreachBatch(settle).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def final_hours(spark: SparkSession, result_dir: str) -> DataFrame:
    """What was published so far: the final figures of each closed hour, and the trips that came too late for it."""
    return summed(read_or_empty(spark, f"{result_dir}/sent", StructType.fromDDL(SENT)))
