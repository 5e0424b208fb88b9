"""Mixing sources to target weights by Poisson replication.

Each source gets a rate: how often its average document should appear so that the source fills its
share of the mixture. Each document draws its own number of copies from a Poisson distribution with
that mean, by inverting the distribution at a number that the hash of its id seeds (documents without an
id are numbered for this). The draws need no
coordination between documents, are the same on every run and survive the loss of an executor, and
the mixture is put in random order by a second hash.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import frozen, packed, stored
from tripwright.operators.lookup import bounded_broadcast


def uniform(*key: Column) -> Column:
    """A number in [0, 1) that the hash of ``key`` fixes."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def poisson_table(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, as far as a double can tell it from 1.

    Sums logarithms, so that large rates do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        total = F.element_at(state["table"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["table"], F.array(total)).alias("table"))

    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("table"))
    table = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["table"])
    return F.when(rate > 0, table).otherwise(F.array(F.lit(1.0)))


def source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    source: str = "source",
    text: str = "text",
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """(source, rate): the mean number of copies that brings every source to its target share.

    Shares are of text bytes. ``weights`` names them, in any unit, and sources it leaves out get none;
    without it a source weighs its size to the power ``smoothing``, which lifts small sources. The
    mixture has ``epochs`` times the bytes of ``docs``. Documents without a source form one of their own.
    """
    size = F.coalesce(F.octet_length(docs[f"`{text}`"]), F.lit(0)).cast("double") + 1
    sizes = docs.groupBy(docs[f"`{source}`"].alias("source")).agg(F.sum(size).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    weighed = frozen(sizes.select("source", "size", weight.alias("weight")))
    whole = weighed.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * whole[0] / whole[1] if whole[1] else 0.0
    return weighed.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def mixed(docs: DataFrame, rates: DataFrame, *, source: str = "source", key: str = "doc_id", copy: str | None = "copy", seed: int = 17) -> DataFrame:
    """The mixture: each document as many times as it drew, in random order over the whole table.

    Adds the column ``copy`` (1, 2, ...), in place of any column of that name; None adds none. A source
    that ``rates`` does not name is left out. Rows that repeat an id draw alike. Rows with a null id draw
    each for itself: they are written down once with a number, so that the result does not change when it
    is read again, but another call may number them differently. An empty table gives an empty mixture.
    """
    tables = frozen(rates.select(F.struct("source").alias("of"), poisson_table(F.col("rate")).alias("table")))
    rows = docs.select(packed(docs).alias("document"), F.struct(docs[f"`{source}`"].alias("source")).alias("of"), docs[f"`{key}`"].alias("id"))
    number = F.xxhash64(F.lit("without an id"), F.monotonically_increasing_id())
    unnamed = stored(rows.where("id is null").withColumn("number", number), "unnamed")
    rows = rows.where("id is not null").withColumn("number", F.lit(None).cast("long")).unionByName(unnamed)
    drawn = uniform(F.col("id"), F.col("number"), F.lit(seed))  # a hash passes over nulls
    copies = rows.join(bounded_broadcast(tables), "of").select(
        "document", "id", "number", F.size(F.filter("table", lambda p: p <= drawn)).alias("copies")
    )
    every = copies.select("document", "id", "number", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))).alias("copy"))
    order = F.xxhash64("id", "number", "copy", F.lit(seed + 1))
    shuffled = every.withColumn("place", order).repartition("place").sortWithinPartitions("place")
    names = [F.col("document")[c].alias(c) for c in docs.columns if c != copy]
    return shuffled.select(*names, *([F.col("copy").alias(copy)] if copy else []))
