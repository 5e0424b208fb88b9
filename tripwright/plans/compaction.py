"""Compaction of the stored trips: few files per month, each a tile of pickup times and pickup zones.

Incremental loads leave a month in many small files that each span all zones. Here a month is cut into tiles of
about equal size along a Z-order curve, which takes time and zone by turns, and each tile becomes one file, sorted
along the same curve. A read by day, by zone or by both then skips most files and row groups by their statistics.

The new files are written beside the table first. Then each month's folder changes places with its new one. A stop
between the two renames leaves that month beside the table, complete, and ``finish_compaction`` moves it in. No
file is deleted: the replaced folders stay beside the table until the storage's own rules expire them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.lookup import bounded_broadcast
from tripwright.sources.tables import PARTITION_COLUMN, computed_once, folder_names, move_folder

#: Each dimension of the curve has this many bits: 64 steps of equal numbers of trips.
BITS = 6


def steps(values: Column) -> Column:
    """The inner borders of 64 parts with about equal numbers of rows."""
    return F.percentile_approx(values, F.lit([i / 2**BITS for i in range(1, 2**BITS)]), 10_000)


def z_order(first: Column, second: Column) -> Column:
    """The bits of two numbers by turns, the first number's ahead."""
    place = F.lit(0)
    for bit in range(BITS):
        for number, shift in ((first, 2 * bit + 1), (second, 2 * bit)):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), shift))
    return place


def tiled(trips: DataFrame, tiles: DataFrame) -> DataFrame:
    """``trips`` dealt and sorted so that each of a month's tiles is written as one file.

    ``tiles`` has for each month a number of tiles (a power of two) and the number ``first`` of its first one.
    """
    when = F.unix_micros(F.col("pickup_datetime").cast("timestamp"))
    # Trips of one zone are told apart by time, so that a busy zone fills as many tiles as it needs.
    where = F.col("pickup_location_id") + F.pmod(when, F.lit(31 * 86_400_000_000)) / F.lit(32 * 86_400_000_000.0)
    borders = trips.groupBy(PARTITION_COLUMN).agg(steps(when).alias("__times"), steps(where).alias("__zones"))
    placed = trips.join(bounded_broadcast(computed_once(borders.join(tiles, PARTITION_COLUMN))), PARTITION_COLUMN)

    def step(borders: str, value: Column) -> Column:
        return F.size(F.filter(borders, lambda b: b < value))

    curve = placed.withColumn("__place", z_order(step("__times", when), step("__zones", where)))
    tile = (F.col("first") + F.shiftright(F.col("__place") * F.col("tiles"), 2 * BITS)).cast("int")
    count = tiles.agg(F.sum("tiles")).first()[0]
    return curve.repartitionById(int(count), tile).sortWithinPartitions(PARTITION_COLUMN, "__place", "pickup_datetime").select(*trips.columns)


def planned_tiles(trips: DataFrame, tile_bytes: int) -> DataFrame:
    """Per month, as many tiles as its bytes need, but at most as many as it has files, rounded down to a power of two."""
    files = trips.select(PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size").distinct().groupBy(PARTITION_COLUMN)
    sizes = files.agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")).orderBy(PARTITION_COLUMN).collect()
    rows, first = [], 0
    for month, count, size in sizes:
        tiles = 1 << (min(count, max(1, -(-size // tile_bytes))).bit_length() - 1)
        rows.append((month, tiles, first))
        first += tiles
    return trips.sparkSession.createDataFrame(rows, f"{PARTITION_COLUMN} string, tiles int, first int")


def finish_compaction(spark: SparkSession, path: str) -> None:
    """Move in any month of the table at ``path`` that a stopped compaction left beside it."""
    for run in folder_names(spark, f"{path}-replaced"):
        taken_out = set(folder_names(spark, f"{path}-replaced/{run}")) - set(folder_names(spark, path))
        for month in taken_out & set(folder_names(spark, f"{path}-compacted/{run}")):
            move_folder(spark, f"{path}-compacted/{run}/{month}", f"{path}/{month}")


def compact(spark: SparkSession, path: str, schema: str, tile_bytes: int = 128 << 20) -> None:
    """Rewrite the trips stored at ``path`` in tiles of about ``tile_bytes``, without changing any."""
    finish_compaction(spark, path)
    trips = spark.read.schema(schema).parquet(path)
    run = uuid.uuid4().hex
    new, old = f"{path}-compacted/{run}", f"{path}-replaced/{run}"
    tiles = planned_tiles(trips, tile_bytes)
    if tiles.isEmpty():
        return
    tiled(trips, tiles).write.partitionBy(PARTITION_COLUMN).parquet(new)
    for month in folder_names(spark, new, f"{PARTITION_COLUMN}="):
        move_folder(spark, f"{path}/{month}", f"{old}/{month}")
        move_folder(spark, f"{new}/{month}", f"{path}/{month}")
