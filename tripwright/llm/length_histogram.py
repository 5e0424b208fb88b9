"""Token counts by an exact length histogram.

Documents are counted by encoded length once. Suffix sums over the lengths then answer, without the
corpus, how many tokens there are, which length any share of documents stays under, and how many
tokens are left when texts are cut at a context limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.frames import frozen

#: Lengths that are summed together before the running sums.
BLOCK = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, from a DataFrame with the single column of lengths.

    ``documents`` have exactly ``n_tokens`` tokens, ``documents_from`` have as many or more and hold
    ``tokens_from`` tokens; ``truncated_tokens`` is what the whole corpus has left when every document
    is cut to ``n_tokens``, and ``share_within`` is the share of documents that need no cut there.

    Null lengths are left out and an empty table gives an empty histogram. Running sums go first over
    blocks of lengths and then within each block, so no task sees all lengths.
    """
    counts = lengths.toDF("n_tokens").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    counts = frozen(counts.select(F.col("n_tokens").cast("long").alias("n_tokens"), "documents", F.floor(F.col("n_tokens") / BLOCK).alias("block")))
    # Only after the checkpoint: a filter moved below the count would compute the lengths twice.
    counts = counts.where("n_tokens is not null")
    tokens = F.col("n_tokens") * F.col("documents")
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    above = Window.orderBy(F.desc("block"))
    totals = {"all_d": F.sum("d").over(Window.partitionBy()), "all_t": F.sum("t").over(Window.partitionBy())}
    blocks = blocks.select("block", (F.sum("d").over(above) - F.col("d")).alias("d"), (F.sum("t").over(above) - F.col("t")).alias("t"), *[c.alias(n) for n, c in totals.items()])
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    summed = counts.select("n_tokens", "documents", "block", F.sum("documents").over(within).alias("d_in"), F.sum(tokens).over(within).alias("t_in"))
    joined = summed.join(blocks, "block").select(
        "n_tokens", "documents", (F.col("d") + F.col("d_in")).alias("documents_from"), (F.col("t") + F.col("t_in")).alias("tokens_from"), "all_d", "all_t"
    )
    return joined.select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        (F.col("all_t") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("all_d")).alias("share_within"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """Tokens left in the corpus when every document is cut to each of ``limits``."""

    def left(limit: int) -> Column:
        # Between two lengths that occur, the total moves by the documents above it.
        longer = F.min_by(F.when(F.col("n_tokens") >= limit, F.struct("truncated_tokens", "n_tokens", "documents_from")), F.when(F.col("n_tokens") >= limit, F.col("n_tokens")))
        cut = longer["truncated_tokens"] - (longer["n_tokens"] - limit) * longer["documents_from"]
        return F.coalesce(cut, F.max("truncated_tokens"), F.lit(0)).alias(str(limit))

    row = histogram.agg(*map(left, limits)).first()
    return dict(zip(limits, row))


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The least length that at least ``share`` of the documents do not exceed; None without documents."""
    return histogram.where(F.col("share_within") >= share - 1e-12).agg(F.min("n_tokens")).first()[0]
