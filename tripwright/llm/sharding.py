"""Sharding by k-d tree: neighbours in metadata share a shard, and all shards have nearly equal bytes.

Starting from the whole table, each node is cut in two at a weighted median along the dimension in
which its documents spread widest, until a leaf has the target number of bytes.

A median is found by digits. Documents get a place of three digits: a bin along the chosen dimension,
then two from a hash that breaks ties. The bytes of each bin of the first digit are summed, the bin that
holds the median is found from those few thousand sums, and the next digit searches inside it. Each
search is one grouped sum with partial aggregation, so a value shared by many documents does no harm.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripwright.llm.frames import frozen, packed
from tripwright.operators.lookup import bounded_broadcast

BINS = 4096


def ranks(values: DataFrame) -> DataFrame:
    """The distinct texts in the column ``value``, each with its ``rank`` from 0 in their order; null has none.

    Sorted in parts, each of which starts where the one before it ends.
    """
    apart = values.where("value is not null").distinct().repartitionByRange("value").sortWithinPartitions("value")
    # The lower 33 bits of these numbers count the rows of a part.
    placed = frozen(apart.select("value", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")))
    # One row per part.
    counts = placed.groupBy("part").count()
    starts = counts.select("part", (F.sum("count").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("count")).alias("start"))
    return frozen(placed.join(bounded_broadcast(starts), "part").select("value", (F.col("start") + F.col("at")).alias("rank")))


def with_coordinates(docs: DataFrame, dimensions: Sequence[str], keep: Sequence[Column]) -> DataFrame:
    """The columns ``keep`` and ``x``, the metadata as numbers that keep its order: null lowest, text by its rank."""

    def is_number(name: str) -> bool:
        return isinstance(docs.schema[name].dataType, NumericType)

    values = [docs[f"`{d}`"] if is_number(d) else docs[f"`{d}`"].cast("string") for d in dimensions]
    rows = docs.select(F.struct(*keep).alias("kept"), *[v.alias(f"x{i}") for i, v in enumerate(values)])
    x = []
    for i, name in enumerate(dimensions):
        value = F.col(f"x{i}")
        if is_number(name):
            value = value.cast("double")
            x.append(F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(F.signum(value) * F.log1p(F.abs(value))))
        else:
            ranked = ranks(docs.select(values[i].alias("value"))).select(F.col("value").alias(f"v{i}"), F.col("rank").alias(f"r{i}"))
            rows = rows.join(bounded_broadcast(ranked), value == F.col(f"v{i}"), "left")
            x.append(F.coalesce(F.col(f"r{i}").cast("double"), F.lit(-1.0)))
    return rows.select("kept.*", F.array(*x).alias("x"))


def cut_points(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``cut``, the place in three digits up to which a node's rows go left."""
    found = nodes.withColumn("cut", F.array().cast("array<long>"))
    for digit in range(3):
        inside = rows.join(bounded_broadcast(found), "node").withColumn("place", place(F.col("dim"), F.col("low"), F.col("high")))
        for earlier in range(digit):
            inside = inside.where(F.get("place", F.lit(earlier)) == F.get("cut", F.lit(earlier)))
        sums = inside.groupBy("node", F.get("place", F.lit(digit)).alias("bin")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        reached = sums.withColumn("until", running).join(found.select("node", "wanted"), "node").where("until >= wanted")
        chosen = reached.groupBy("node").agg(F.min_by(F.struct("bin", "until", "size"), "bin").alias("hit"))
        left = F.col("wanted") - (F.col("hit.until") - F.col("hit.size"))
        # The last bin goes to the side that brings the cut nearer to the median.
        last = F.col("hit.bin") - F.when(F.lit(digit == 2) & (left < F.col("hit.size") / 2), 1).otherwise(0)
        columns = ["node", "dim", "low", "high", left.alias("wanted"), F.concat("cut", F.array(last)).alias("cut")]
        found = frozen(found.join(chosen, "node").select(*columns))
    return found


def place(dim: Column, low: Column, high: Column) -> Column:
    """Three digits that order a node's rows along a dimension, ties in random order."""
    share = F.when(high > low, (F.get("x", dim) - low) / (high - low)).otherwise(F.lit(0.0))
    first = F.floor(share * (BINS - 1)).cast("long")
    return F.array(first, F.pmod("tie", F.lit(BINS)), F.pmod(F.shiftright("tie", 12), F.lit(BINS)))


def sharded(
    docs: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    carry: Sequence[str] | None = None,
    key: str = "doc_id",
    text: str = "text",
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Every document with ``size`` (UTF-8 bytes and one more), ``shard`` and ``slot``.

    Give either the number of ``shards`` or their ``target_bytes``. Returns ``document`` (a struct of the
    columns in ``carry``, default all) and the three. Slots count from 0 in each shard without gaps.

    Null texts have no bytes, null metadata comes lowest, rows equal in id and text stay together, and
    an empty table gives an empty result.
    """
    body = docs[f"`{text}`"]
    size = (F.coalesce(F.octet_length(body), F.lit(0)) + 1).cast("long")
    tie = F.shiftrightunsigned(F.xxhash64(docs[f"`{key}`"], F.crc32(F.coalesce(body, F.lit("")).cast("binary"))), 8)
    rows = frozen(with_coordinates(docs, dimensions, [packed(docs, carry).alias("document"), size.alias("size"), tie.alias("tie")]))
    n = len(dimensions)
    whole = rows.agg(F.sum("size"), F.count("*"), *[f(F.get("x", F.lit(i))) for i in range(n) for f in (F.min, F.max)]).first()
    leaves = shards or max(1, math.ceil((whole[0] or 0) / target_bytes))
    scale = [max((whole[3 + 2 * i] or 0) - (whole[2 + 2 * i] or 0), 1e-12) for i in range(n)]
    rows = rows.withColumn("node", F.lit(0)).withColumn("leaves", F.lit(leaves))
    half = F.floor(F.col("leaves") / 2).cast("int")
    for _ in range(math.ceil(math.log2(leaves))):
        spans = []
        for i in range(n):
            x = F.get("x", F.lit(i))
            width = (F.max(x) - F.min(x)) / scale[i]
            spans.append(F.struct(width.alias("width"), F.lit(-i).alias("first"), F.min(x).alias("low"), F.max(x).alias("high")))
        nodes = rows.where("leaves > 1").groupBy("node", "leaves").agg(F.sum("size").alias("bytes"), F.array_max(F.array(*spans)).alias("widest"))
        wanted = F.col("bytes") * half / F.col("leaves")
        nodes = frozen(nodes.select("node", (-F.col("widest.first")).alias("dim"), "widest.low", "widest.high", wanted.alias("wanted")))
        cuts = cut_points(rows.drop("leaves"), nodes).drop("wanted")
        goes_right = place(F.col("dim"), F.col("low"), F.col("high")) > F.col("cut")
        to = (
            F.when(F.col("leaves") == 1, F.struct("node", "leaves"))
            .when(goes_right, F.struct((F.col("node") + half).alias("node"), (F.col("leaves") - half).alias("leaves")))
            .otherwise(F.struct("node", half.alias("leaves")))
        )
        moved = rows.join(bounded_broadcast(cuts), "node", "left").select("document", "size", "tie", "x", to.alias("to"))
        rows = frozen(moved.select("document", "size", "tie", "x", "to.*"))
    return numbered(rows.select("document", "size", "tie", F.col("node").alias("shard")), whole[1])


def numbered(rows: DataFrame, count: int, per_task: int = 20_000) -> DataFrame:
    """``rows`` with a gapless ``slot`` in each shard, numbered in parts of about ``per_task`` rows."""
    part = F.pmod("tie", F.lit(math.ceil(count / per_task) or 1))
    rows = rows.withColumn("part", part)
    counts = rows.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    offsets = bounded_broadcast(frozen(counts.select("shard", "part", before.alias("before"))))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie")) - 1
    return rows.withColumn("within", within).join(offsets, ["shard", "part"]).select(
        "document", "size", "shard", (F.col("before") + F.col("within")).alias("slot")
    )
