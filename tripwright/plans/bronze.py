"""Bronze: re-runnable raw load of landed trip files, one row per source row, with lineage.

A landed row is identified by its position, ``(source_file, file_row_number)``. Deliveries are
taken in ``delivered_at`` order, so the row kept for a position is the one of its earliest
delivery, stamped ``loaded_at = delivered_at``; later copies add only positions not seen before,
even when their content differs. Loading is an anti-join against what Bronze already holds, so
a re-run, or a restart after a stop at any point, neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tripwright.config import BRONZE_COLUMNS, DEFAULT_END_MONTH, DEFAULT_START_MONTH
from tripwright.functions.parsing import epoch_micros_of
from tripwright.operators.dedup import earliest_per_position
from tripwright.operators.incremental import anti_join_new_rows
from tripwright.sources.landing import file_month, month_range, scan_month_range
from tripwright.sources.monthly_files import monthly_file_rows
from tripwright.sources.tables import PARTITION_COLUMN, append_partitioned, new_workspace, read_or_empty, table_exists

POSITION = ["source_file", "file_row_number"]


BRONZE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("file_row_number", LongType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("raw_record", StringType()),
        StructField("source_month", StringType()),
    ]
)


def landed_rows(landed: DataFrame, start: str, end: str) -> DataFrame:
    """Bronze rows for every position in the month range, each from its earliest delivery.

    The month range is validated before any read. The record text is kept untouched: keys keep
    their case and unknown keys stay.
    """
    return positions_of(scan_month_range(landed, start, end))


def positions_of(landed: DataFrame) -> DataFrame:
    """Bronze rows, one per position from its earliest delivery, of landed rows.

    The month comes from the file name after the grouping, so counts per month read no record text.
    """
    rows = landed.select(*POSITION, F.col("delivered_at").alias("loaded_at"), F.col("record").alias("raw_record"))
    earliest = earliest_per_position(rows, POSITION, "loaded_at")
    return earliest.withColumn("source_month", file_month(F.col("source_file"))).select(*BRONZE_COLUMNS)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The Bronze table at ``path`` in its column order (empty when not written yet)."""
    return read_or_empty(spark, path, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def append_new_positions(spark: SparkSession, rows: DataFrame, bronze_path: str, months: list[str]) -> DataFrame:
    """Append the rows whose position Bronze does not hold yet; returns the appended rows.

    Only the Bronze months of the batch are read, and only their key columns.
    """
    existing = read_bronze(spark, bronze_path).where(F.col(PARTITION_COLUMN).isin(months))
    new_rows = anti_join_new_rows(rows, existing, POSITION)
    append_partitioned(new_rows, bronze_path)
    return new_rows


def load_bronze(
    spark: SparkSession,
    landed: DataFrame,
    bronze_path: str,
    start: str = DEFAULT_START_MONTH,
    end: str = DEFAULT_END_MONTH,
) -> DataFrame:
    """Load an inclusive month range into the Bronze table at ``bronze_path``; returns Bronze.

    Safe to repeat: a second run over the same months appends nothing.
    """
    months = month_range(start, end)
    append_new_positions(spark, landed_rows(landed, start, end), bronze_path, months)
    return read_bronze(spark, bronze_path)


def load_monthly_files(
    spark: SparkSession,
    folder: str,
    bronze_path: str,
    start: str = DEFAULT_START_MONTH,
    end: str = DEFAULT_END_MONTH,
) -> DataFrame:
    """Load the typed Parquet files of a month range into Bronze, one append per month; returns Bronze.

    Months without files are passed over. All rows of a run carry the same load time, and a second run
    over the same files appends nothing.
    """
    loaded_at = str(spark.sql("SELECT localtimestamp()").first()[0])
    for month in month_range(start, end):
        if table_exists(spark, f"{folder.rstrip('/')}/{month}"):
            append_new_positions(spark, monthly_file_rows(spark, folder, month, loaded_at), bronze_path, [month])
    return read_bronze(spark, bronze_path)


def delivery_times(landed: DataFrame) -> list:
    """Distinct delivery times in order (one per landed delivery; bounded by the load calendar)."""
    return [r[0] for r in landed.select("delivered_at").distinct().orderBy("delivered_at").collect()]


def deliveries_apart(landed: DataFrame) -> DataFrame:
    """``landed`` written into a folder for each ``month`` and ``delivery``, so that reading one reads no other.

    Loading deliveries one by one from the landed table itself would read all of it every time.
    """
    path = new_workspace(landed.sparkSession, "deliveries")
    folders = {"month": file_month(F.col("source_file")), "delivery": epoch_micros_of(F.col("delivered_at").cast("timestamp_ntz"))}
    rows = landed.select("source_file", "file_row_number", "delivered_at", "record").withColumns(folders)
    rows.write.partitionBy(*folders).parquet(path)
    return landed.sparkSession.read.schema(rows.schema).parquet(path)


def load_deliveries_in_order(
    spark: SparkSession,
    landed: DataFrame,
    bronze_path: str,
    after_each: Callable[[object], None] | None = None,
) -> list:
    """Load each delivery (one ``delivered_at`` value) in time order, one append per delivery.

    This is how files arrive in production; the result equals a one-shot ``load_bronze``.
    ``after_each(delivered_at)`` runs after every append, e.g. the incremental builds.
    Returns the delivery times processed.
    """
    return load_apart(spark, deliveries_apart(landed), bronze_path, after_each)


def load_apart(spark: SparkSession, apart: DataFrame, bronze_path: str, after_each: Callable[[object], None] | None = None) -> list:
    """``load_deliveries_in_order`` for rows, or some months of them, from ``deliveries_apart``."""
    plan = apart.select("delivered_at", "month", "delivery").distinct().orderBy("delivered_at", "month").collect()
    months_of: dict = {}
    for r in plan:
        months_of.setdefault((r["delivered_at"], r["delivery"]), []).append(r["month"])
    for (t, delivery), months in months_of.items():
        batch = apart.where((F.col("delivery") == delivery) & (F.col("delivered_at") == F.lit(t)))
        rows = landed_rows(batch, months[0], months[-1])
        append_new_positions(spark, rows, bronze_path, months)
        if after_each is not None:
            after_each(t)
    return [t for t, _ in months_of]


def source_inventory(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per landed file: month, Bronze rows, row-number range, first load and delivery count."""
    deliveries = landed.groupBy("source_file").agg(
        F.min("delivered_at").alias("first_loaded_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.count_distinct("delivered_at").alias("deliveries"),
    )
    loaded = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.min("file_row_number").alias("min_row"),
        F.max("file_row_number").alias("max_row"),
    )
    return deliveries.join(loaded, "source_file", "left").select(
        "source_file",
        F.substring("source_file", 1, 7).alias("source_month"),
        F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        "min_row",
        "max_row",
        "first_loaded_at",
        "last_delivered_at",
        F.col("deliveries").cast("bigint"),
    )


def reissued_positions(landed: DataFrame) -> DataFrame:
    """Rows that later deliveries of a file add: positions its first delivery did not carry.

    Each comes from the earliest delivery carrying it. Files delivered once contribute nothing.
    """
    first_delivery = landed.groupBy("source_file").agg(F.min("delivered_at").alias("__first_delivery"))
    rows = positions_of(landed)
    return (
        rows.join(first_delivery, "source_file")
        .where(F.col("loaded_at") > F.col("__first_delivery"))
        .select(*BRONZE_COLUMNS)
    )


def corrected_month(landed: DataFrame, month: str) -> DataFrame:
    """Bronze rows of one month rebuilt from the latest delivery of each of its files.

    One row per position of that delivery (exact repeats once), stamped with its delivery time.
    """
    rows = scan_month_range(landed, month, month)
    latest = rows.groupBy("source_file").agg(F.max("delivered_at").alias("__latest"))
    chosen = rows.join(latest, "source_file").where(F.col("delivered_at") == F.col("__latest"))
    return positions_of(chosen)


def rows_per_month(bronze: DataFrame) -> DataFrame:
    """Bronze rows per source month, in month order."""
    return (
        bronze.groupBy("source_month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .orderBy("source_month")
    )
